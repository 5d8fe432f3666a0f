"""Inject faults: sample a fault per row, copy source values into duplicates, and apply rules."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.faults.profile import DUPLICATE_RULE, GAP, KEEP, FaultProfile
from offermill.faults.rules import FaultRule
from offermill.functions.draws import SeededRandom
from offermill.functions.labels import is_gap
from offermill.functions.literals import literal_array
from offermill.functions.reuse import memoize
from offermill.operators.encoding import (
    ENVELOPE_DEFAULTS,
    nullify_absent_fields,
    with_envelope,
)
from offermill.operators.ordering import SlicedOrdering, first_before, last_before
from offermill.schemas import NORMAL


def drop_gap_rows(df: DataFrame, id_col: str = "counter") -> DataFrame:
    """Drop every thousandth counter without renumbering, leaving gaps in the sequence."""
    return df.filter(~is_gap(id_col))


def assign_faults(
    df: DataFrame,
    profile: FaultProfile,
    draws: SeededRandom = SeededRandom(),
    gaps: bool = False,
) -> DataFrame:
    """Sample each row's ``fault`` and ``fault_rule``. With ``gaps``, also label planned gaps."""
    return df.withColumns(_sample_fault_columns(profile, draws, gaps))


def is_original() -> Column:
    """Return whether a row has no fault and can therefore be the source of a duplicate."""
    return F.col("fault") == NORMAL


def is_duplicate() -> Column:
    return F.col("fault_rule") == DUPLICATE_RULE


def copy_from_previous_normal_row(
    assigned_df: DataFrame,
    columns: Sequence[str],
    id_col: str = "counter",
    ordering: SlicedOrdering | None = None,
) -> DataFrame:
    """Copy ``columns`` into each duplicate from the nearest normal row with a smaller id.

    ``source_<id_col>`` holds the source row's id, or null if nothing was copied. A duplicate with
    no source row is relabelled as normal and can be the source of later duplicates.
    """
    row_values = F.struct(id_col, *columns)
    with_sources_df = (ordering or SlicedOrdering(assigned_df, [id_col])).running(
        assigned_df,
        _last_normal=last_before(F.when(is_original(), row_values)),
        _first_copy=first_before(F.when(is_duplicate(), row_values)),
    )
    # If no normal row precedes, fall back to the first duplicate, which is relabelled as normal.
    source = F.when(is_duplicate(), F.coalesce("_last_normal", "_first_copy"))
    is_orphan = is_duplicate() & source.isNull()
    updates = {
        "fault": F.when(is_orphan, NORMAL).otherwise(F.col("fault")),
        "fault_rule": F.when(is_orphan, KEEP).otherwise(F.col("fault_rule")),
        f"source_{id_col}": source[id_col],
        "_values": F.coalesce(source, row_values),
    }
    return (
        with_sources_df.withColumns(updates)
        .withColumns({name: F.col("_values")[name] for name in columns})
        .drop("_last_normal", "_first_copy", "_values")
    )


def apply_fault_rules(
    assigned_df: DataFrame,
    profile: FaultProfile,
    rules: Mapping[str, FaultRule],
    draws: SeededRandom = SeededRandom(),
) -> DataFrame:
    """Apply each row's ``fault_rule`` and write its fault label to ``data_quality``."""
    active_rules = dict.fromkeys(
        entry.rule for entry in profile.entries if entry.rule != KEEP
    )
    if unknown_rules := [name for name in active_rules if name not in rules]:
        raise ValueError(f"unknown fault rule: {', '.join(unknown_rules)}")
    branches = defaultdict(list)
    for name in active_rules:
        matches_rule = F.col("fault_rule") == name
        for column, value in rules[name](draws, assigned_df.schema).items():
            branches[column].append((matches_rule, value))

    updates = {"data_quality": F.col("fault")}
    for column, (first_branch, *other_branches) in branches.items():
        case_expr = F.when(*first_branch)
        for branch in other_branches:
            case_expr = case_expr.when(*branch)
        updates[column] = case_expr.otherwise(F.col(column))
    envelope_cols = [name for name in ENVELOPE_DEFAULTS if name in updates]
    injected_df = with_envelope(assigned_df, envelope_cols).withColumns(updates)
    if "absent_fields" not in updates:
        return injected_df
    metadata_cols = {draws.row_id, "fault", "fault_rule", *ENVELOPE_DEFAULTS}
    return nullify_absent_fields(
        injected_df, [name for name in injected_df.columns if name not in metadata_cols]
    )


def inject_faults(
    df: DataFrame,
    profile: FaultProfile,
    rules: Mapping[str, FaultRule],
    draws: SeededRandom = SeededRandom(),
    gaps: bool = False,
    preserved_cols: Sequence[str] = ("clock",),
) -> DataFrame:
    """Inject faults into a seeded sample of any DataFrame whose ``draws.row_id`` is unique.

    No rows are added or removed, and ``fault`` holds each row's label. Duplicates keep their own
    id and ``preserved_cols``. Only profiles that include duplicates require a shuffle.
    """
    assigned_df = assign_faults(df, profile, draws, gaps)
    if profile.has_duplicates:
        copied_cols = [
            name for name in df.columns if name not in (draws.row_id, *preserved_cols)
        ]
        assigned_df = copy_from_previous_normal_row(
            assigned_df, copied_cols, draws.row_id
        )
    return apply_fault_rules(assigned_df, profile, rules, draws).drop("fault_rule")


@memoize
def _sample_fault_columns(
    profile: FaultProfile, draws: SeededRandom, gaps: bool
) -> dict[str, Column]:
    outcomes = [(entry.name, entry.rule) for entry in profile.entries]
    normal_index = len(outcomes)
    gap_index = len(outcomes) + 1
    # Salt the hash with the fault names so that different profiles do not select the same rows.
    random_value = draws.fraction(
        "fault among " + ",".join(name for name, _ in outcomes)
    )
    outcome_index = F.when(is_gap(draws.row_id) if gaps else F.lit(False), gap_index)
    for index, cumulative_weight in enumerate(
        accumulate(entry.weight for entry in profile.entries)
    ):
        outcome_index = outcome_index.when(random_value < cumulative_weight, index)
    outcome_lookup = literal_array(
        [*outcomes, (NORMAL, KEEP), (GAP, KEEP)],
        {"fault": "string", "fault_rule": "string"},
    )
    outcome = F.get(outcome_lookup, outcome_index.otherwise(normal_index))
    return {name: outcome[name] for name in ("fault", "fault_rule")}
