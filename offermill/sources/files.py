"""Read offers from export files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.aggregates import sum_or_zero
from offermill.functions.times import utc_date
from offermill.operators.parsing import parse_json
from offermill.schemas import OFFER_FIELDS, RECORD_FIELDS
from offermill.sinks.exports import CSV_HEADER, PAGE_SCHEMA, PARQUET_SCHEMA
from offermill.sinks.split import write_split


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a ``line`` column. Only LF ends a line; CR is treated as data."""
    return spark.read.text(path, lineSep="\n").toDF("line")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read offers from unquoted CSV files. Quotes are treated as data, and empty cells as null."""
    field_indexes = {name: index for index, name in enumerate(RECORD_FIELDS)}
    return (
        read_lines(spark, path)
        .filter(F.col("line") != CSV_HEADER)
        .select(F.split("line", ",").alias("cells"))
        .selectExpr(
            *[
                f"CAST(nullif(cells[{field_indexes[name]}], '') AS {RECORD_FIELDS[name]}) AS {name}"
                for name in OFFER_FIELDS
            ]
        )
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PARQUET_SCHEMA).parquet(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per exported page, with its ``document`` as a JSON string."""
    return spark.read.schema(PAGE_SCHEMA).json(path, mode="FAILFAST")


READERS = {
    "jsonl": read_lines,
    "csv": read_csv,
    "parquet": read_parquet,
    "json": read_pages,
}


def count_exported(spark: SparkSession, file_format: str, path: str) -> int:
    """Return the number of records in an export."""
    df = READERS[file_format](spark, path)
    if file_format == "json":
        return df.agg(F.sum("record_count")).first()[0] or 0
    return df.count()


def load_jsonl(
    spark: SparkSession, source_path: str, target_path: str
) -> dict[str, DataFrame]:
    """Load JSON lines into ``loaded``, and quarantine invalid lines unchanged in ``set_aside``."""
    parsed_df = parse_json(read_lines(spark, source_path), "line", OFFER_FIELDS)
    status = F.when(F.isnull("defect"), "loaded").otherwise("set_aside")
    table_columns = {"loaded": list(OFFER_FIELDS), "set_aside": ["line", "defect"]}
    return write_split(parsed_df, status, table_columns, target_path)


def summarize_load(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return control totals (line count, price sum) by status, event date and quality label."""
    loaded_df = tables["loaded"].withColumn("status", F.lit("loaded"))
    quarantined_df = tables["set_aside"].select(F.lit("set_aside").alias("status"))
    return (
        loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy("status", utc_date("timestamp").alias("event_date"), "data_quality")
        .agg(F.count("*").alias("lines"), sum_or_zero("price_rub").alias("price_total"))
    )
