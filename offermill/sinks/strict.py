"""Load tables that enforce constraints, isolating rejected rows from the rest of the batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offermill.functions.literals import create_literal_df
from offermill.functions.times import SECOND, periods_since_epoch
from offermill.schemas import TableSpec
from offermill.sinks.split import write_split
from offermill.workspace import materialize

INSERT_BATCH_ROWS = 1000

# A strict store uses unsigned 32-bit epoch seconds, which end at 2106-02-07 06:28:15 UTC.
_MAX_EPOCH_SECONDS = 2**32 - 1


class RowsRejectedError(Exception):
    """Raised when a write fails because of invalid rows rather than a failure of the target."""


def flag_rejected_rows(
    df: DataFrame, table: TableSpec, required_cols: Sequence[str] | None = None
) -> DataFrame:
    """Add ``refused_column``, naming the first column with a null or out-of-range timestamp.

    If ``required_cols`` is given, only those columns are checked, and only for nulls.
    """

    def is_valid(name: str) -> Column:
        if required_cols is None and table.columns[name] == "timestamp":
            return F.isnotnull(name) & periods_since_epoch(name, SECOND).between(
                0, _MAX_EPOCH_SECONDS
            )
        return F.isnotnull(name)

    violations = [
        F.when(~is_valid(name), name) for name in required_cols or table.columns
    ]
    return df.withColumn("refused_column", F.coalesce(*violations))


def load_with_constraints(
    df: DataFrame, table: TableSpec, path: str
) -> dict[str, DataFrame]:
    """Write rows that meet the strict constraints to ``stored``, and the rest to ``rejects``."""
    flagged_df = flag_rejected_rows(df, table)
    status = F.when(F.isnull("refused_column"), "stored").otherwise("rejects")
    return write_split(
        flagged_df, status, {"stored": df.columns, "rejects": flagged_df.columns}, path
    )


def write_with_fallback(
    df: DataFrame,
    commit_id: str,
    write: Callable[[DataFrame, str], None],
    rollback: Callable[[str], None],
) -> DataFrame | None:
    """Write to a target with unknown constraints. Return any rejected rows with a ``reason``.

    If ``write`` raises ``RowsRejectedError``, it is rolled back and the batch is bisected and
    retried, under the IDs ``<commit_id>.0`` and ``<commit_id>.1``, until the bad rows are isolated.
    One bad row in 1000 costs about 20 small jobs, so filter out known violations beforehand.
    """
    try:
        return write(df, commit_id)
    except RowsRejectedError as error:
        first_reason = str(error)
    indexed_df = materialize(df.withColumn("_number", F.monotonically_increasing_id()))
    reasons = {}

    def bisect_and_retry(failed_df: DataFrame, attempt_id: str, reason: str) -> None:
        rollback(attempt_id)
        low, high = failed_df.agg(F.min("_number"), F.max("_number")).first()
        if low == high:
            reasons[low] = reason
            return
        middle = (low + high) // 2
        for i, bounds in enumerate([(low, middle), (middle + 1, high)]):
            half_df = indexed_df.filter(F.col("_number").between(*bounds))
            try:
                write(half_df.drop("_number"), f"{attempt_id}.{i}")
            except RowsRejectedError as retry_error:
                bisect_and_retry(half_df, f"{attempt_id}.{i}", str(retry_error))
        # A task from the failed job may still have been running during the first rollback.
        rollback(attempt_id)

    bisect_and_retry(indexed_df, commit_id, first_reason)
    column_types = {"_number": "long", "reason": "string"}
    reasons_df = create_literal_df(df.sparkSession, reasons.items(), column_types)
    return indexed_df.join(reasons_df, "_number").drop("_number")
