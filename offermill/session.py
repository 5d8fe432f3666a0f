"""SparkSession setup tuned for these jobs. None of the settings affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger generated methods, so they run several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site triples the time it takes to build an expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` threads, or on the master set by spark-submit."""
    builder = SparkSession.builder.appName("offermill").config(map=_DEFAULT_SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.driver.memory", "4g")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.sql.files.openCostInBytes", "1m")
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
