import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_empty_tables, write_odd_tables
from txnlake import Lake
from txnlake.streaming.runs import StreamRun


@pytest.fixture(scope="session")
def spark():
    """Create a non-UTC Spark session to verify that results do not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def data_dir(request, spark, tmp_path_factory):
    """Return the input directory for the shared sample, handwritten edge cases or empty tables."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    tables_dir = tmp_path_factory.mktemp(request.param)
    {"odd": write_odd_tables, "empty": write_empty_tables}[request.param](tables_dir)
    return str(tables_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def mirror(spark, tmp_path):
    return Lake.at(spark, str(tmp_path / "mirror"))


@pytest.fixture
def unwritable(spark, tmp_path):
    """Return a lake that cannot be created because its parent path is a regular file."""
    (tmp_path / "blocked").write_text("")
    return Lake.at(spark, str(tmp_path / "blocked" / "lake"))


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"), drain=True)
