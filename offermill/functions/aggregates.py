"""Aggregate expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def rollup_level(level_names: Sequence[str]) -> Column:
    """Return a rollup row's level name, given names ordered from finest grain to grand total."""
    return F.get(F.lit(list(level_names)), F.bit_count(F.grouping_id()))
