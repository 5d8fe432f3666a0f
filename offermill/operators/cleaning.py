"""Generic column cleaning for any table, based on data type."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from offermill.functions.text import remove_invalid_utf8, remove_disallowed_chars
from offermill.functions.times import SECOND, period_start
from offermill.schemas import TableSpec, quoted


def sanitize_strings(df: DataFrame) -> DataFrame:
    """Keep only whitespace, printable ASCII and Russian letters in every string column."""
    return df.withColumns(
        {
            field.name: remove_disallowed_chars(F.col(quoted(field.name)))
            for field in _get_fields_by_type(df, StringType)
        }
    )


def fill_numeric_nulls(df: DataFrame) -> DataFrame:
    """Replace nulls with 0 in every numeric column. Unlike ``fillna``, this preserves NaN."""
    return df.withColumns(
        {
            field.name: F.coalesce(quoted(field.name), F.lit(0).cast(field.dataType))
            for field in _get_fields_by_type(df, NumericType)
        }
    )


def truncate_timestamps(df: DataFrame) -> DataFrame:
    """Truncate every timestamp column to the second."""
    return df.withColumns(
        {
            field.name: period_start(quoted(field.name), SECOND)
            for field in _get_fields_by_type(df, TimestampType)
        }
    )


def clean_for_store(df: DataFrame) -> DataFrame:
    """Sanitize strings, fill numeric nulls with 0 and truncate timestamps to the second.

    Apply this after aggregation, not before: the filled zeros would bias averages downwards.
    """
    return truncate_timestamps(fill_numeric_nulls(sanitize_strings(df)))


def conform_to_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    """Match columns to the table schema by name and cast them to its types.

    Missing numeric columns default to 0 and other missing columns to null. An unknown column
    raises ``ValueError``, since dropping it would hide a misspelt name.
    """
    input_columns = set(df.columns)
    if unknown_columns := input_columns - set(table.columns):
        raise ValueError(
            f"table {table.name} has no column {', '.join(sorted(unknown_columns))}"
        )

    def column_or_default(field: StructField) -> Column:
        if field.name in input_columns:
            return F.col(quoted(field.name))
        return F.lit(0 if isinstance(field.dataType, NumericType) else None)

    schema = StructType.fromDDL(table.ddl)
    return df.select(
        *[
            column_or_default(f).cast(table.columns[f.name]).alias(f.name)
            for f in schema
        ]
    )


def sanitize_utf8_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove invalid UTF-8 from the columns, recursing into structs. Binary becomes string."""

    def sanitize(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, (StringType, BinaryType)):
            return remove_invalid_utf8(value)
        if isinstance(data_type, StructType):
            nested_fields = [
                sanitize(value[f.name], f.dataType).alias(f.name) for f in data_type
            ]
            return F.when(value.isNotNull(), F.struct(*nested_fields))
        return value

    return df.withColumns(
        {
            name: sanitize(F.col(quoted(name)), df.schema[name].dataType)
            for name in columns
        }
    )


def _get_fields_by_type(df: DataFrame, data_type: type[DataType]) -> list[StructField]:
    return [field for field in df.schema if isinstance(field.dataType, data_type)]
