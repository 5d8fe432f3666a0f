"""Scratch storage, checkpointing and caching for intermediate results."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from offermill.folders import Folder

_contexts_with_library = WeakSet()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="offermill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so they can import it without installing it."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "code")).qualified()
    zip_name = f"{Path(folder.path).name}.zip"
    folder.write_bytes(zip_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile((folder / zip_name).path)
    _contexts_with_library.add(spark.sparkContext)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
