"""Tests for scratch data locations and restoring session configuration."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from offermill.session import use_default_settings
from offermill.sources.tables import MAX_CONFIG_ROWS, collect_config_rows
from offermill.workspace import materialize, new_scratch_path, get_shared_dir


def mock_session_without_directory(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_scratch_path(spark, "job")).parent == checkpoint_dir
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints


def test_shared_dir_is_required_outside_local_mode():
    assert Path(get_shared_dir(mock_session_without_directory("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_session_without_directory("yarn"))


def test_defaults_do_not_override_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    time_zone = spark.conf.get(configured_key)
    with use_default_settings(spark, {configured_key: "UTC", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            time_zone,
            "5",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        time_zone,
        None,
    )


def test_config_table_exceeding_row_limit_is_rejected(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_config_rows(spark.range(MAX_CONFIG_ROWS + 1))
