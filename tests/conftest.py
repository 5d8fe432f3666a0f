import os
import uuid

import pytest

from offermill.session import build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session whose time zone has a DST transition within the test data's range.

    All jobs are expected to use UTC, so the session time zone must not affect their results.
    """
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def jdbc_url(spark):
    """Return the URL of an embedded in-memory database, using the Derby jar bundled with Spark."""
    spark.sparkContext.setSystemProperty("derby.stream.error.file", os.devnull)
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def typical_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, typical_dir):
    return awkward_tables.write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), typical_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, typical_dir):
    return awkward_tables.write_empty_tables(
        tmp_path_factory.mktemp("empty"), typical_dir
    )


@pytest.fixture(params=["typical", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the typical, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
