"""File export writers for sanitized records. Existing directories are never overwritten."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offermill.folders import Folder
from offermill.operators import encoding
from offermill.schemas import OFFER_FIELDS, RECORD_FIELDS, ddl

CSV_HEADER = ",".join(RECORD_FIELDS)
PARQUET_SCHEMA = (
    f"counter bigint, {ddl({name: RECORD_FIELDS[name] for name in OFFER_FIELDS})},"
    " generation_time string, version string"
)
PAGE_SCHEMA = "page_no bigint, record_count int, first_counter bigint, last_counter bigint, document string"

# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROWS_PER_TASK = 2**33


def write_jsonl(records: DataFrame, path: str) -> None:
    encoding.to_json_lines(records).select("line").write.text(path)


def write_csv(records: DataFrame, path: str) -> None:
    """Write unquoted CSV with a header in every file.

    Spark's CSV writer quotes any field containing CR regardless of its options, so the lines are
    written as text, and each task prepends the header to its first line.
    """
    is_first_row = F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
    text = F.concat_ws("\n", F.when(is_first_row, CSV_HEADER), "line")
    encoding.to_csv_lines(records).select(text).write.option(
        "maxRecordsPerFile", 0
    ).text(path)
    # Only the first task writes a file when it has no rows; that empty file still needs a header.
    folder = Folder(records.sparkSession, path)
    for name in folder.names("part-00000-*"):
        if folder.size_of(name) == 0:
            folder.write_text(name, CSV_HEADER + "\n")


def write_parquet(records: DataFrame, path: str) -> None:
    encoding.to_typed_rows(records).write.parquet(path)


def write_pages(
    records: DataFrame, path: str, page_size: int = encoding.PAGE_SIZE
) -> None:
    """Write one JSON line per page with its number, counters and content (``document``)."""
    pages = encoding.to_json_pages(records, page_size)
    json_fields = [
        F.concat(F.lit(f'"{name}":'), F.col(name).cast("string"))
        for name in pages.columns
    ]
    pages.select(
        F.concat(F.lit("{"), F.concat_ws(",", *json_fields), F.lit("}"))
    ).write.text(path)


WRITERS = {
    "jsonl": write_jsonl,
    "csv": write_csv,
    "parquet": write_parquet,
    "json": write_pages,
}
