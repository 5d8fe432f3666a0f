"""Predefined jobs that run on a directory of tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also take an
``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``, and return the
data read back from it.

Where a job can be expressed in plain SQL, ``sql/`` contains the equivalent DuckDB query, which the
tests use as a reference implementation.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

_SQL_DIR = resources.files(__name__) / "sql"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions in this package's modules returning a DataFrame."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__, prefix=f"{__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_local_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if (
                is_local_function
                and name[0] != "_"
                and member.__annotations__["return"] is DataFrame
            ):
                jobs[name] = member
    return jobs


def load_equivalent_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, expanding each ``{other}`` into ``sql/other.sql`` as a subquery."""
    statement = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{load_equivalent_sql(match[1])})",
        statement,
    )
