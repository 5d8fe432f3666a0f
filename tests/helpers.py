"""Helpers for collecting results as plain Python values and comparing them."""

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offermill.sources.tables import SCHEMAS

NAN = "NaN"


def normalize_value(value):
    """Convert timestamps to naive UTC, and NaN to a sentinel that compares equal to itself."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return NAN
    if isinstance(value, dict):
        return {key: normalize_value(item) for key, item in value.items()}
    return value


def collect_rows(df: DataFrame) -> list[dict]:
    return [normalize_value(row) for row in df.toArrow().to_pylist()]


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return [
        normalize_value(row)
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def create_df(spark, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Naive timestamps are UTC; missing keys are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def index_by(key: str, rows: list[dict]) -> dict:
    """Index rows by a key column, asserting that the key is unique."""
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(table_name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert df.columns == expected.column_names
    assert_same_rows(
        collect_rows(df), [normalize_value(row) for row in expected.to_pylist()]
    )


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""

    def sort_key(row):
        values = [row[name] for name in sorted(row)]
        non_floats = [repr(value) for value in values if not isinstance(value, float)]
        return non_floats, [
            float(f"{value:.9g}") for value in values if isinstance(value, float)
        ]

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{actual_row} != {expected_row}"
        for name, value in expected_row.items():
            if isinstance(value, float) and isinstance(actual_row[name], float):
                assert math.isclose(
                    actual_row[name], value, abs_tol=1e-12
                ), f"{actual_row} != {expected_row}"
            else:
                assert (type(actual_row[name]), actual_row[name]) == (
                    type(value),
                    value,
                ), f"{actual_row} != {expected_row}"


def assert_near(count: int, expected: float, deviations: int = 4) -> None:
    tolerance = deviations * math.sqrt(expected) + 2
    assert abs(count - expected) <= tolerance, f"{count} is too far from {expected}"


def assert_uniform(values, categories) -> None:
    """Assert that only the given categories occur, with roughly equal frequency."""
    counts = Counter(values)
    categories = list(categories)
    assert set(counts) <= set(categories), set(counts) - set(categories)
    for category in categories:
        assert_near(counts[category], counts.total() / len(categories), deviations=5)


def data_files(directory) -> list[Path]:
    return sorted(Path(directory).rglob("part-*"))


def read_file_lines(path: Path) -> list[str]:
    *lines, trailing_text = path.read_bytes().decode().split("\n")
    assert trailing_text == "", "the last line has no LF"
    return lines
