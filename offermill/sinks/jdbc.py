"""A store backed by an external database. Rows are written by the executors, never the driver."""

from collections.abc import Iterator, Mapping
from contextlib import closing

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offermill.functions.literals import create_literal_df
from offermill.schemas import TableSpec
from offermill.sinks.sorted_files import sort_by_range
from offermill.sinks.stores import Store
from offermill.sinks.strict import INSERT_BATCH_ROWS, RowsRejectedError

COMMIT_ID_COLUMN = "commit_id"

# SQLSTATE classes for row-level errors: data exceptions and constraint violations.
_REJECTION_SQLSTATE_CLASSES = ("22", "23")


class JdbcStore(Store):
    """A JDBC store that writes in batches of 1000 rows and tags each row with its ``commit_id``.

    JDBC transactions cannot span tasks, so if a commit may be a retry, its rows are deleted first.
    Tables live in ``database``, which is created if missing, or else in the URL's default database.
    ``table_options`` is appended to each ``CREATE TABLE`` and may use the sort key, as in ``ENGINE =
    MergeTree ORDER BY ({sort_by})``. ``options``, such as ``user``, are passed to the connector.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table_options: str = "",
        max_connections: int = 8,
        options: Mapping[str, str] | None = None,
        rejects: str | None = None,
        strict: bool = False,
        database: str | None = None,
    ):
        super().__init__(spark, rejects, strict)
        if database is not None and not database.isidentifier():
            raise ValueError(f"not a plain name: {database}")
        self._url = url
        self._database = database
        self._properties = dict(options or {})
        self._table_options = table_options
        self._connections = max_connections
        self._options = {"url": url, "batchsize": INSERT_BATCH_ROWS, **self._properties}
        self._newest_commits: dict[str, str] = {}

    def read(self, table: TableSpec) -> DataFrame:
        """Read the table over parallel connections, range-partitioned on its first sort column."""
        partition_col = table.sort_by[0]
        table_name = self._name(table)
        bounds_query = f'SELECT min("{partition_col}") AS low, max("{partition_col}") AS high FROM {table_name}'
        low, high = (
            self._load(query=bounds_query)
            .selectExpr("string(low)", "string(high)")
            .first()
        )
        partition_options = (
            {"partitionColumn": partition_col, "lowerBound": low, "upperBound": high}
            if low
            else {}
        )
        stored_df = self._load(
            dbtable=table_name, numPartitions=self._connections, **partition_options
        )
        return stored_df.select(*table.columns)

    def execute(self, statement: str, *params: str) -> None:
        """Execute a prepared statement, binding ``params`` to its ``?`` placeholders."""
        with self._connect() as connection:
            prepared = connection.prepareStatement(statement)
            for index, value in enumerate(params, 1):
                prepared.setString(index, value)
            prepared.execute()

    def _create(self, table: TableSpec) -> None:
        if (
            self._database is not None
            and self._database.lower() not in self._databases()
        ):
            create_clause = (
                "DATABASE IF NOT EXISTS" if ":clickhouse:" in self._url else "SCHEMA"
            )
            self.execute(f"CREATE {create_clause} {self._database}")
        empty_df = create_literal_df(
            self.spark, [], {**table.columns, COMMIT_ID_COLUMN: "string"}
        )
        self._writer(table, empty_df).options(
            createTableOptions=self._table_options.format(
                sort_by=", ".join(table.sort_by)
            ),
            createTableColumnTypes=f"{COMMIT_ID_COLUMN} varchar(255)",
        ).save(mode="ignore")

    def _missing_columns(self, table: TableSpec) -> set[str]:
        return {*table.columns, COMMIT_ID_COLUMN} - set(
            self._load(dbtable=self._name(table)).columns
        )

    def _required_columns(self, table: TableSpec) -> list[str]:
        with self._connect() as connection:
            schema_query = f"SELECT * FROM {self._name(table)} WHERE 1 = 0"
            metadata = (
                connection.createStatement().executeQuery(schema_query).getMetaData()
            )
            col_indexes = range(1, metadata.getColumnCount() + 1)
            required = {
                metadata.getColumnName(i)
                for i in col_indexes
                if metadata.isNullable(i) == 0
            }
        return [name for name in table.columns if name in required]

    def _write(
        self, table: TableSpec, num_tasks: int, df: DataFrame, commit_id: str
    ) -> None:
        if "%" in commit_id or "_" in commit_id:
            raise ValueError(f"a commit id may hold no wildcard: {commit_id}")
        # Commit ids increase, so only a run's first id or a non-increasing one can be a retry.
        if commit_id <= self._newest_commits.setdefault(table.name, commit_id):
            commit_filter = f'"{COMMIT_ID_COLUMN}" = ? OR "{COMMIT_ID_COLUMN}" LIKE ?'
            self._delete(table, commit_filter, commit_id, f"{commit_id}.%")
        self._newest_commits[table.name] = max(
            commit_id, self._newest_commits[table.name]
        )
        sorted_df = sort_by_range(df, table.sort_by, min(num_tasks, self._connections))
        try:
            self._writer(
                table, sorted_df.withColumn(COMMIT_ID_COLUMN, F.lit(commit_id))
            ).save(mode="append")
        except Py4JJavaError as error:
            for sql_state, message in self._sql_errors(error.java_exception):
                if sql_state.startswith(_REJECTION_SQLSTATE_CLASSES):
                    raise RowsRejectedError(message) from error
            raise

    def _undo(self, table: TableSpec, commit_id: str) -> None:
        self._delete(table, f'"{COMMIT_ID_COLUMN}" = ?', commit_id)

    def _delete(self, table: TableSpec, condition: str, *params: str) -> None:
        self.execute(f"DELETE FROM {self._name(table)} WHERE {condition}", *params)

    def _databases(self) -> set[str]:
        """Return lowercase schema and catalog names. Some vendors expose databases as catalogs."""
        names = set()
        with self._connect() as connection:
            metadata = connection.getMetaData()
            for list_namespaces in (metadata.getSchemas, metadata.getCatalogs):
                result_set = list_namespaces()
                while result_set.next():
                    names.add(result_set.getString(1).lower())
        return names

    def _sql_errors(self, error) -> Iterator[tuple[str, str]]:
        """Yield the SQLSTATE and message of each SQLException in the exception chain."""
        while error is not None:
            next_error = None
            if is_instance_of(
                self.spark.sparkContext._gateway, error, "java.sql.SQLException"
            ):
                yield error.getSQLState() or "", error.getMessage()
                next_error = error.getNextException()
            error = error.getCause() or next_error

    def _connect(self) -> closing:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, str(value))
        return closing(jvm.java.sql.DriverManager.getConnection(self._url, properties))

    def _load(self, **options) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options | options).load()

    def _writer(self, table: TableSpec, df: DataFrame):
        return df.write.format("jdbc").options(
            **self._options, dbtable=self._name(table)
        )

    def _name(self, table: TableSpec) -> str:
        return f"{self._database}.{table.name}" if self._database else table.name
