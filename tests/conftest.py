"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pyarrow.parquet as pq
import pytest

from tallyforge.operators.partitioning import HOT_GROUP_SETTING
from tallyforge.session import build_session, settings
from tallyforge.sources.tables import TABLE_SCHEMAS, table_path
from tests.awkward import generate_edge_case_tables
from tests.support import make_table_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            # Use fast JIT compilation and small buffers, as tests run many short jobs on few rows.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def unusual_session(spark):
    """Yield a non-UTC session that splits even small hot groups and disables auto-broadcast."""
    overrides = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_GROUP_SETTING: "0",
    }
    with settings(spark, overrides):
        yield spark


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def write_tables(spark, tmp_path_factory):
    """Return a factory that writes rows by table name to a directory; omitted tables are empty."""

    def write(**rows_by_table):
        data_dir = str(tmp_path_factory.mktemp("tables"))
        for name in TABLE_SCHEMAS:
            df = make_table_df(spark, name, rows_by_table.get(name, []))
            pq.write_table(df.toArrow(), table_path(data_dir, name))
        return data_dir

    return write


@pytest.fixture(scope="session")
def awkward_dir(write_tables, request):
    return write_tables(
        **generate_edge_case_tables(request.config.getoption("--awkward-seed"))
    )


@pytest.fixture(scope="session")
def empty_dir(write_tables):
    return write_tables()


def pytest_addoption(parser):
    parser.addoption(
        "--awkward-seed", type=int, default=1, help="draw other awkward tables"
    )
