"""Format values as SQL literals for dialects that use backslash escaping."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampType,
)

from offermill.functions.json_text import finite_or_null
from offermill.functions.times import format_utc_seconds
from offermill.schemas import quoted


def sql_literal(value: Column, data_type: DataType) -> Column:
    """Format a value as a SQL literal, quoting and escaping all but numbers and booleans.

    Timestamps are truncated to seconds. Null, NaN and infinite values become ``NULL``.
    """
    if isinstance(data_type, (FloatType, DoubleType)):
        literal = finite_or_null(value).cast("string")
    elif isinstance(data_type, (NumericType, BooleanType)):
        literal = value.cast("string")
    else:
        text = (
            format_utc_seconds(value)
            if isinstance(data_type, TimestampType)
            else value.cast("string")
        )
        literal = F.concat(
            F.lit("'"), F.regexp_replace(text, r"[\\']", r"\\$0"), F.lit("'")
        )
    return F.coalesce(literal, F.lit("NULL"))


def sql_tuple(fields: list[StructField]) -> Column:
    """Format the given columns as one parenthesised row of a ``VALUES`` clause."""
    literals = [
        sql_literal(F.col(quoted(field.name)), field.dataType) for field in fields
    ]
    return F.concat(F.lit("("), F.concat_ws(", ", *literals), F.lit(")"))
