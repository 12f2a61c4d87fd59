import os
import uuid
from pathlib import Path

import hypothesis
import pytest

from keywharf.session import build_session
from tests.awkward_tables import build_edge_case_rows, write_tables

# Each example runs Spark jobs, so use few examples with many rows each.
hypothesis.settings.register_profile(
    "spark", max_examples=5, deadline=None, database=None, derandomize=True
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving to expose any time zone dependence."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the test tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> Path:
    """Write the small edge-case source tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> Path:
    """Write empty source tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def database_url(spark) -> str:
    """Return the JDBC URL of a new in-memory Derby database in the Spark JVM, with no server or log file."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
