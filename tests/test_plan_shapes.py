"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from offermill.plans import discover_jobs
from offermill.session import use_default_settings

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, typical_dir, capsys):
    def explain(name: str) -> str:
        JOBS[name](spark, typical_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in post-order (inputs first)."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("parse_events", 0),
        ("encode_payload", 0),
        ("repair_offers", 0),
        ("price_by_hour", 0),
        ("custom_fault", 0),
        ("fault_missing_fields", 0),
        ("topic_minute_stats", 1),
        ("dedupe_offers", 1),
        ("batch_preview", 1),
        ("top_products", 2),
        ("unique_sessions", 2),
        ("reconcile_deliveries", 2),
    ],
)
def test_jobs_have_expected_shuffle_count_and_no_python_udfs(plan_of, name, shuffles):
    plan = plan_of(name)
    assert get_plan_operators(plan).count("Exchange") == shuffles
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_messages_are_parsed_once_with_pruned_schema(plan_of):
    plan = plan_of("topic_minute_stats")
    assert plan.count("StructField(data_quality") == 1
    assert "product_name" not in plan
    assert "ReadSchema: struct<msg_value:binary>" in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("minute_stats")
    assert re.search(r"PushedFilters: .*EqualTo\(data_quality,normal\)", plan)
    assert "product_name" not in plan


@pytest.mark.parametrize("name", ["top_products", "batch_preview"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert "WindowGroupLimit Exchange" in " ".join(get_plan_operators(plan_of(name)))


@pytest.mark.parametrize(
    "name", ["last_normal_record", "fault_duplicate", "first_n_emitted"]
)
def test_only_slice_aggregates_are_shuffled_to_single_partition(plan_of, name):
    nodes = re.split(r"^\(\d+\) ", plan_of(name), flags=re.MULTILINE)
    shuffle_inputs = [
        child for child, node in zip(nodes, nodes[1:]) if "SinglePartition" in node
    ]
    assert shuffle_inputs
    assert all(re.search(r"Keys \[1\]: \[_slice", node) for node in shuffle_inputs)


def test_small_price_model_is_broadcast_regardless_of_size_estimate(spark, plan_of):
    with use_default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        operators = get_plan_operators(plan_of("price_outlier_scores"))
    assert operators.count("BroadcastHashJoin") == 2 and "Exchange" not in operators
