"""Running aggregates over ordered data that is too large for a single task.

An unpartitioned window, or one over a skewed key that holds a third of the table, runs in a single
task. This module range-partitions the rows into slices of about equal size, using sampled sort keys
as boundaries, and evaluates the window for each slice in its own task. The carry-over from earlier
slices comes from a summary of at most two rows per slice. The rows are shuffled once, and the
result matches that of a plain window.

The boundaries are literals in the plan, so slice assignment is deterministic across task retries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offermill.functions.literals import literal_array
from offermill.schemas import quoted

MAX_SLICES = 32_768
_MIN_ROWS_PER_SLICE = 1_000
_MAX_ROWS_PER_SLICE = 5_000_000
_SAMPLES_PER_SLICE = 32
_KEY = "_sort_key"
_SLICE = "_slice"
_TASK = "_task"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows, excluding the current row.

    ``fold`` aggregates ordered values, and ``summarize`` aggregates unordered values using their
    sort keys. ``fold_summaries``, which defaults to ``fold``, aggregates the summaries of
    successive slices. ``merge`` combines an earlier result, which may be null, with a later one.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    fold_summaries: Callable[[Column], Column] | None = None


def count_before(condition: Column) -> RunningAggregate:
    """Count the preceding rows that satisfy the condition."""
    return RunningAggregate(
        F.when(condition, 1),
        fold=F.count,
        summarize=lambda value, _: F.count(value),
        merge=lambda earlier, later: F.coalesce(earlier, F.lit(0)) + later,
        fold_summaries=F.sum,
    )


def sum_before(value: Column) -> RunningAggregate:
    """Sum over the preceding rows. The result is null if none of them has a value."""
    return RunningAggregate(
        value,
        fold=F.sum,
        summarize=lambda value, _: F.sum(value),
        merge=lambda earlier, later: F.coalesce(earlier + later, earlier, later),
    )


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, lambda value, _: F.max(value), F.greatest)


def first_before(value: Column) -> RunningAggregate:
    """Take the first non-null value among the preceding rows."""
    return RunningAggregate(
        value,
        fold=lambda value: F.first(value, ignorenulls=True),
        summarize=lambda value, key: F.min_by(value, F.when(value.isNotNull(), key)),
        merge=F.coalesce,
    )


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null value among the preceding rows."""
    return RunningAggregate(
        value,
        fold=lambda value: F.last(value, ignorenulls=True),
        summarize=lambda value, key: F.max_by(value, F.when(value.isNotNull(), key)),
        merge=lambda earlier, later: F.coalesce(later, earlier),
    )


class SlicedOrdering:
    """An ascending ordering by ``order_by`` per ``within`` group, range-partitioned into slices.

    Slice boundaries are sampled from ``df``. They only affect load balancing, so the ordering can
    be applied to any DataFrame with the same sort columns: sample a cheap scan, then apply the
    result to an expensive DataFrame derived from it. Sort columns must be integers, booleans,
    strings or timestamps, and should have no ties. Pass known boundaries as ``cuts``, an ascending
    sequence of sort key tuples, to skip the count and the sampling.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        within: Sequence[str] = (),
        slices: int | None = None,
        cuts: Sequence[tuple] | None = None,
    ):
        self._order_by = list(order_by)
        self._within = list(within)
        self._place = [*within, _SLICE]
        dtypes = dict(df.dtypes)
        key_cols = [F.xxhash64(*within)] if within else []
        key_cols += [
            F.unix_micros(c) if dtypes[c] == "timestamp" else F.col(c) for c in order_by
        ]
        self._key = [col.alias(f"key_{index}") for index, col in enumerate(key_cols)]
        self._keys = df.select(*self._key)
        self._key_types = dict(self._keys.dtypes)
        self._cuts = (
            _sample_slice_boundaries(self._keys, self.row_count, slices)
            if cuts is None
            else cuts
        )

    @cached_property
    def row_count(self) -> int:
        return self._keys.count()

    def sliced(self, df: DataFrame, name: str) -> DataFrame:
        """Add each row's zero-based slice ID, which is non-decreasing in sort order.

        Runs a binary search over the boundaries, with one projection per bit of the ID.
        """
        df = df.withColumns({name: F.lit(0), _KEY: F.struct(*self._key)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivots = literal_array(
                self._cuts[2**bit - 1 :: 2 ** (bit + 1)], self._key_types
            )
            bit_value = F.when(F.get(pivots, name) <= F.col(_KEY), 1).otherwise(0)
            df = df.withColumn(name, F.col(name) * 2 + bit_value)
        return df.drop(_KEY)

    def running(self, df: DataFrame, **totals: RunningAggregate) -> DataFrame:
        """Add one column for each running aggregate."""
        sliced_df = self.sliced(df, _SLICE)
        return self._accumulate(sliced_df, self._carry(sliced_df, totals), totals)

    def numbered(self, df: DataFrame, name: str, first: int | None = None) -> DataFrame:
        """Add a row number starting at 1.

        If ``first`` is set, keep only that many rows and prune later slices before the shuffle.
        """
        totals = {name: count_before(F.lit(True))}
        sliced_df = self.sliced(df, _SLICE)
        carry_df = self._carry(sliced_df, totals)
        if first is not None and carry_df is not None:
            within_limit = F.coalesce(_carry_column_name(name), F.lit(0)) < first
            sliced_df = (
                self._join(sliced_df, carry_df)
                .filter(within_limit)
                .select(*sliced_df.columns)
            )
        numbered_df = self._accumulate(sliced_df, carry_df, totals).withColumn(
            name, F.col(name) + 1
        )
        return (
            numbered_df if first is None else numbered_df.filter(F.col(name) <= first)
        )

    def _carry(
        self, sliced_df: DataFrame, totals: Mapping[str, RunningAggregate]
    ) -> DataFrame | None:
        """Compute each slice's carry-over from the preceding slices of the same group."""
        if not self._cuts:
            return None
        if self._within:
            # Only a group that contains a boundary can span multiple slices.
            boundary_hashes = ", ".join(
                dict.fromkeys(f"{boundary[0]}L" for boundary in self._cuts)
            )
            group_cols_sql = ", ".join(map(quoted, self._within))
            sliced_df = sliced_df.filter(
                f"xxhash64({group_cols_sql}) IN ({boundary_hashes})"
            )
        sort_key = F.struct(*self._key)
        summary_df = sliced_df.groupBy(*self._place).agg(
            *[
                agg.summarize(agg.value, sort_key).alias(name)
                for name, agg in totals.items()
            ]
        )
        preceding_slices = _preceding_rows_window([_TASK, *self._within], [_SLICE])
        folds = {name: agg.fold_summaries or agg.fold for name, agg in totals.items()}
        carry_df = _to_single_partition(summary_df, _TASK).select(
            *self._place,
            *[fold(F.col(name)).over(preceding_slices) for name, fold in folds.items()],
        )
        return carry_df.toDF(*map(_carry_column_name, summary_df.columns))

    def _accumulate(
        self,
        sliced_df: DataFrame,
        carry_df: DataFrame | None,
        totals: Mapping[str, RunningAggregate],
    ) -> DataFrame:
        preceding_rows = _preceding_rows_window(self._place, self._order_by)
        # Repartition first so the aggregate inputs, which often duplicate whole rows, are not shuffled.
        if self._cuts:
            partitioned_df = sliced_df.repartitionById(len(self._cuts) + 1, _SLICE)
        else:
            partitioned_df = _to_single_partition(sliced_df, _SLICE)
        partial_df = partitioned_df.withColumns(
            {
                name: agg.fold(agg.value).over(preceding_rows)
                for name, agg in totals.items()
            }
        )
        if carry_df is None:
            return partial_df.drop(_SLICE)
        merged_cols = {
            name: agg.merge(F.col(_carry_column_name(name)), F.col(name))
            for name, agg in totals.items()
        }
        return (
            self._join(partial_df, carry_df)
            .withColumns(merged_cols)
            .drop(_SLICE, *carry_df.columns)
        )

    def _join(self, sliced_df: DataFrame, carry_df: DataFrame) -> DataFrame:
        join_condition = [
            F.col(name).eqNullSafe(F.col(_carry_column_name(name)))
            for name in self._place
        ]
        # Safe to broadcast: carry_df has at most 2 * MAX_SLICES rows, regardless of table size.
        return sliced_df.join(F.broadcast(carry_df), join_condition, "left")


def _sample_slice_boundaries(
    keys_df: DataFrame, row_count: int, slices: int | None
) -> list[tuple]:
    """Return ascending sort keys that split the rows evenly, using a fixed sample size per slice."""
    if slices is None:
        shuffle_partitions = int(
            keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        slices = min(shuffle_partitions, math.ceil(row_count / _MIN_ROWS_PER_SLICE))
        slices = max(slices, math.ceil(row_count / _MAX_ROWS_PER_SLICE))
    slices = min(slices, row_count, MAX_SLICES)
    if slices < 2:
        return []
    fraction = min(1.0, slices * _SAMPLES_PER_SLICE / row_count)
    sample = keys_df.sample(fraction, seed=0).collect()
    sample.sort(key=lambda key: [(part is not None, part) for part in key])
    slice_ids = range(1, slices) if sample else ()
    return list(
        dict.fromkeys(tuple(sample[len(sample) * i // slices]) for i in slice_ids)
    )


def _to_single_partition(small_df: DataFrame, name: str) -> DataFrame:
    """Move a single slice, or the slice summaries, to one partition and add a window partition key.

    An unpartitioned window would do the same, but would log a performance warning on every run.
    """
    return small_df.repartition(1).withColumn(name, F.spark_partition_id())


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"
