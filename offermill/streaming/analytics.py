"""The analytics application: streams one topic to three result tables and the console."""

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from offermill.functions.aggregates import sum_or_zero
from offermill.functions.times import hour_start, format_utc_seconds
from offermill.operators.parsing import parse_offers
from offermill.schemas import (
    ANOMALIES,
    HOURLY_TRENDS,
    MINUTE_STATS,
    RESULT_TABLES,
    TableSpec,
)
from offermill.sinks.stores import Store
from offermill.streaming import transforms
from offermill.streaming.landing import LandingTable
from offermill.streaming.runner import BatchContext, BatchWriter, await_all, start
from offermill.workspace import cached

CONSOLE, LANDING = "console", "landing"

OUTPUTS = {
    MINUTE_STATS.name: transforms.minute_stats,
    HOURLY_TRENDS.name: transforms.hourly_trends,
    ANOMALIES.name: transforms.anomalies,
    CONSOLE: transforms.minute_stats,
}

# Trigger interval for each query in live mode.
LIVE_TRIGGER_INTERVALS = {
    MINUTE_STATS.name: "30 seconds",
    HOURLY_TRENDS.name: "5 minutes",
    ANOMALIES.name: "10 seconds",
    CONSOLE: "1 minute",
    LANDING: "10 seconds",
}

# All fields required by the output queries.
_LANDED_FIELDS = (
    "timestamp",
    "data_quality",
    "category",
    "marketplace",
    "price_rub",
    "session_id",
    "product_name",
)


def run_analytics(
    messages_df: DataFrame,
    store: Store,
    checkpoint_dir: str,
    live: bool = False,
    outputs: Collection[str] = tuple(OUTPUTS),
    landing: LandingTable | None = None,
    console_rows: int | None = None,
) -> None:
    """Run the output queries indefinitely if ``live``, otherwise until the backlog is processed.

    If any query fails, the others are stopped and the error is raised.
    """
    intervals = LIVE_TRIGGER_INTERVALS if live else {}
    query_args = intervals, outputs, landing, console_rows
    await_all(*start_analytics(messages_df, store, checkpoint_dir, *query_args))
    if landing is not None:
        landing.remove_passed()


def start_analytics(
    messages_df: DataFrame,
    store: Store,
    checkpoint_dir: str,
    intervals: Mapping[str, str],
    outputs: Collection[str] = tuple(OUTPUTS),
    landing: LandingTable | None = None,
    console_rows: int | None = None,
) -> list[StreamingQuery]:
    """Set up the store and, only if that succeeds, start one query per output.

    Each query has its own trigger interval and checkpoint, so a slow output does not block the
    others, and each reads and parses the topic independently. With ``landing``, the topic is parsed
    once into a landing table that the outputs stream from, which halves the work. This setting and
    ``outputs`` must not change for the lifetime of the checkpoints. The console prints every
    finalized minute window, unless limited by ``console_rows``.
    """
    tables = [table for table in RESULT_TABLES if table.name in outputs]
    store.set_up(tables)
    writers = {table.name: _make_store_writer(store, table) for table in tables}
    writers[CONSOLE] = partial(print_minutes, limit=console_rows)
    queries = []
    try:
        if landing is not None:
            parsed_df = parse_offers(messages_df, _LANDED_FIELDS).select(
                "defect", *_LANDED_FIELDS
            )
            interval = intervals.get(LANDING)
            queries.append(
                start(
                    parsed_df, landing.append, f"{checkpoint_dir}/{LANDING}", interval
                )
            )
            if interval is None:
                queries[0].awaitTermination()
            messages_df = landing.stream(parsed_df.schema)
        for name in outputs:
            result_df, checkpoint = (
                OUTPUTS[name](messages_df),
                f"{checkpoint_dir}/{name}",
            )
            queries.append(
                start(result_df, writers[name], checkpoint, intervals.get(name))
            )
        if landing is not None:
            landing.followers = queries[1:]
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries


def print_minutes(
    minutes: DataFrame, batch: BatchContext, limit: int | None = None
) -> None:
    """Print the minute windows finalized in a micro-batch, newest first, without truncation.

    Rows are fetched one partition at a time, whereas Spark's console sink collects them all.
    """
    print(f"Minutes closed in batch {batch.number}\n|{'|'.join(minutes.columns)}|")
    cells = [
        format_utc_seconds(name) if name == "event_time" else name
        for name in minutes.columns
    ]
    line = F.format_string("|%s" * len(cells) + "|", *cells)
    with cached(minutes):
        sorted_df = minutes.orderBy(F.desc("event_time"), "category", "marketplace")
        display_df = sorted_df if limit is None else sorted_df.limit(limit)
        for (text,) in display_df.select(line).toLocalIterator():
            print(text)


def summarize_store(store: Store) -> DataFrame:
    """Return the row count, offer count, total amount and time range of each result table."""

    def summarize_table(
        table: TableSpec,
        offers_col: Column | str,
        amount_col: str,
        time_col: Column | str,
    ) -> DataFrame:
        return store.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            sum_or_zero(offers_col).alias("offers"),
            sum_or_zero(amount_col).alias("amount"),
            F.min(time_col).alias("first_time"),
            F.max(time_col).alias("last_time"),
        )

    summaries = [
        summarize_table(MINUTE_STATS, "transactions", "revenue", "event_time"),
        summarize_table(
            HOURLY_TRENDS,
            "transactions_count",
            "total_revenue",
            hour_start("date", "hour"),
        ),
        summarize_table(ANOMALIES, F.lit(1), "price", "timestamp"),
    ]
    return reduce(DataFrame.unionByName, summaries)


def _make_store_writer(store: Store, table: TableSpec) -> BatchWriter:
    return lambda df, batch: store.append(table, df, batch.commit_id)
