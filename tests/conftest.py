import os
from pathlib import Path

import pytest

from lanewise import JobConfig
from lanewise.operators.hotspots import MAX_GROUP_ROWS
from lanewise.session import build_session, temporary_settings
from lanewise.sources.files import Location
from lanewise.sources.schemas import TABLE_SCHEMAS
from tests.tables import append_rows, make_arrow_table, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "lanewise tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # A fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded():
    """Return a folder of realistic traffic data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a folder of traffic data that covers the edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a folder of empty tables."""
    return append_rows(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture(scope="module", params=["recorded", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the realistic, edge-case and empty data folders."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_groups(spark):
    """Lower the hot key threshold to 12 rows so that small tables trigger skew splitting."""
    with temporary_settings(spark, {MAX_GROUP_ROWS: 12}):
        yield


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows using the named table's schema."""
    return lambda rows, table="positions": spark.createDataFrame(
        make_arrow_table(table, rows)
    )


@pytest.fixture
def folder(spark, tmp_path):
    """Return an output folder that does not exist yet."""
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def config(folder):
    """Return a config with a fixed output folder, so each run resumes from the previous one."""
    return JobConfig(output=folder.path)
