"""Broker and store configuration for the analytics service, read from the Spark session.

All settings are prefixed with ``spark.offermill.``:

==========================================  ====================================================
``kafka.servers``, ``kafka.topic``          Kafka source; the topic defaults to ``offers``
``jdbc.url``, ``jdbc.tableOptions``         use a JDBC database as the store
``store.path``                              use a Parquet directory as the store
``store.database``, ``store.strict``        the store's database, and ``true`` to disallow nulls
``kafka.option.*``, ``jdbc.option.*``       pass-through connector options, such as credentials
==========================================  ====================================================
"""

from pyspark.sql import SparkSession

from offermill.sinks.jdbc import JdbcStore
from offermill.sinks.stores import ParquetStore, Store
from offermill.sources.topics import KafkaTopic

CONFIG_PREFIX = "spark.offermill."

_KAFKA_OPTION = "kafka.option."
_JDBC_OPTION = "jdbc.option."
_KNOWN_SETTINGS = {
    "kafka.servers",
    "kafka.topic",
    "jdbc.url",
    "jdbc.tableOptions",
    "store.path",
    "store.database",
    "store.strict",
}


class ServiceSettings:
    """The session's service settings. Unknown keys are rejected, as a typo would misroute data."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._values = _extract_prefixed_settings(CONFIG_PREFIX, spark.conf.getAll)
        service_keys = {
            key
            for key in self._values
            if not key.startswith((_KAFKA_OPTION, _JDBC_OPTION))
        }
        if unknown_keys := sorted(service_keys - _KNOWN_SETTINGS):
            raise ValueError(
                f"unknown setting: {', '.join(CONFIG_PREFIX + name for name in unknown_keys)}"
            )
        self.names_store = bool(service_keys & {"jdbc.url", "store.path"})

    def topic(self) -> KafkaTopic | None:
        if "kafka.servers" not in self._values:
            return None
        name = self._values.get("kafka.topic", "offers")
        options = _extract_prefixed_settings(_KAFKA_OPTION, self._values)
        return KafkaTopic(self._spark, self._values["kafka.servers"], name, options)

    def store(self, output_dir: str) -> Store:
        """Return the configured store, or Parquet in ``output_dir``, where rejects always go."""
        store_kwargs = {
            "database": self._values.get("store.database"),
            "rejects": f"{output_dir}/rejects",
            "strict": self._values.get("store.strict", "false").lower() == "true",
        }
        if url := self._values.get("jdbc.url"):
            table_options = self._values.get("jdbc.tableOptions", "")
            options = _extract_prefixed_settings(_JDBC_OPTION, self._values)
            return JdbcStore(
                self._spark, url, table_options, options=options, **store_kwargs
            )
        path = self._values.get("store.path", f"{output_dir}/store")
        return ParquetStore(self._spark, path, **store_kwargs)


def _extract_prefixed_settings(prefix: str, settings: dict[str, str]) -> dict[str, str]:
    return {
        k.removeprefix(prefix): value
        for k, value in settings.items()
        if k.startswith(prefix)
    }
