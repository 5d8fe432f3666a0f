"""Export a table as multi-row ``INSERT`` statements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offermill.functions.sql_text import sql_tuple
from offermill.schemas import quoted

ROWS_PER_STATEMENT = 1000


def write_inserts(
    df: DataFrame,
    table_name: str,
    path: str,
    id_col: str = "row_id",
    rows_per_statement: int = ROWS_PER_STATEMENT,
) -> DataFrame:
    """Dump all columns except ``id_col``; return each row's ``tuple_text`` and ``statement_id``.

    Rows are hashed by ID into buckets (``lane``) and numbered within each bucket. This takes one
    shuffle and is deterministic across retries. Only a bucket's last statement can have fewer than
    ``rows_per_statement`` rows.
    """
    fields = [field for field in df.schema if field.name != id_col]
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tuples_df = (
        df.select(
            id_col,
            sql_tuple(fields).alias("tuple_text"),
            F.pmod(F.xxhash64(id_col), num_buckets).cast("int").alias("lane"),
        )
        .repartitionById(num_buckets, "lane")
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lane").orderBy(id_col)) - 1
        )
        .withColumn(
            "statement_id",
            F.expr(f"(place div {rows_per_statement}) * {num_buckets} + lane"),
        )
    )
    prefix = f"INSERT INTO {table_name} ({', '.join(quoted(field.name) for field in fields)}) VALUES "
    statement = F.concat(
        F.lit(prefix), F.array_join(F.collect_list("tuple_text"), ", ")
    )
    statements_df = tuples_df.groupBy("lane", "statement_id").agg(
        statement.alias("statement")
    )
    statements_df.select("statement").write.text(path, lineSep=";\n")
    return tuples_df.select(id_col, "tuple_text", "statement_id")
