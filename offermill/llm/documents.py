"""Helpers for reading the documents table and joining results back to its rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_KEY_COLUMNS = ["doc_key", "text_hash"]
NULL_ID_SENTINEL = 2**63 - 1

# Word separators. In Spark regexes, \s matches only space and tab through carriage return.
SPACE, NON_SPACE = r"\s", r"\S"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    """Add ``DOC_KEY_COLUMNS`` and nest the input columns in a ``row`` struct to avoid name clashes.

    The key is never null, sorts like ``doc_id`` with nulls last, and distinguishes different texts
    with the same id. Duplicate texts with different ids get different keys, avoiding join skew.
    """
    return docs.select(
        F.coalesce(doc_id(), F.lit(NULL_ID_SENTINEL)).alias("doc_key"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.struct("*").alias("row"),
    )


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join documents to narrow result rows, which must be unique on ``DOC_KEY_COLUMNS``.

    The results grow with the corpus, so they are never broadcast. A shuffle hash join builds its
    hash table from each partition of the results and streams the texts without sorting them.
    """
    return docs.join(results.hint("shuffle_hash"), DOC_KEY_COLUMNS, how)


def unwrap_with_new_text(wrapped_docs: DataFrame, new_text: Column) -> DataFrame:
    """Undo ``wrap_with_doc_key``, updating ``text`` and ``n_chars`` where ``new_text`` is not null."""
    row_schema = wrapped_docs.schema["row"].dataType
    row = F.col("row").withField("text", F.coalesce("new_text", "row.text"))
    if "n_chars" in row_schema.names:
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return (
        wrapped_docs.select("row", new_text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )
