"""Schemas for offers and the result tables. Schemas are declared, never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass

NORMAL = "normal"
DUPLICATE_SUFFIX = "_dup"

# Consumer-side offer schema.
OFFER_FIELDS = {
    "record_id": "string",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "price_rub": "int",
    "stock": "int",
    "seller_rating": "double",
    "timestamp": "timestamp",
    "marketplace": "string",
    "session_id": "string",
    "user_region": "string",
    "data_quality": "string",
}

# In stored tables, the event time column is named ``event_ts``.
STORED_OFFER_FIELDS = {
    "event_ts" if name == "timestamp" else name: dtype
    for name, dtype in OFFER_FIELDS.items()
}

# Producer-side offer schema, in serialization order. The timestamp is a string and the price is
# a bigint, so that corrupted values in either are preserved.
RECORD_FIELDS = {
    "record_id": "string",
    "timestamp": "string",
    "_metadata": "struct<generation_time: string, version: string>",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "price_rub": "bigint",
    "stock": "int",
    "marketplace": "string",
    "seller_rating": "double",
    "user_region": "string",
    "session_id": "string",
    "data_quality": "string",
}

# Product catalog schema. Each range is a [min, max] pair.
CATALOG_FIELDS = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "price_range": "array<int>",
    "stock_range": "array<int>",
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """Definition of a result table: its name, column types and sort key.

    Data is partitioned by the UTC date of the ``filed_by`` column, or by write date if it is unset.
    """

    name: str
    columns: Mapping[str, str]
    sort_by: tuple[str, ...]
    filed_by: str | None = None

    @property
    def ddl(self) -> str:
        return ddl(self.columns)


MINUTE_STATS = TableSpec(
    "minute_stats",
    {
        "event_time": "timestamp",
        "category": "string",
        "marketplace": "string",
        "transactions": "bigint",
        "revenue": "double",
        "avg_price": "double",
        "anomalies_count": "bigint",
    },
    sort_by=("event_time", "category"),
    filed_by="event_time",
)

HOURLY_TRENDS = TableSpec(
    "hourly_trends",
    {
        "date": "date",
        "hour": "int",
        "category": "string",
        "avg_price": "double",
        "total_revenue": "double",
        "transactions_count": "bigint",
        "unique_sessions": "bigint",
    },
    sort_by=("date", "hour", "category"),
    filed_by="date",
)

# Partitioned by arrival date, since the event times of anomalies span ten years.
ANOMALIES = TableSpec(
    "anomalies",
    {
        "timestamp": "timestamp",
        "anomaly_type": "string",
        "product_name": "string",
        "price": "double",
        "category": "string",
    },
    sort_by=("timestamp",),
)

RESULT_TABLES = (MINUTE_STATS, HOURLY_TRENDS, ANOMALIES)
