import os

import pytest

from carestrata.schema import DECLARED_TABLES
from carestrata.session import build_session
from carestrata.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.helpers import LARGE_DATA_SETTINGS, write_parquet_table, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession with a shared checkpoint directory and task retries, as on a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def large_data(spark):
    """Force every operator to use its code path for large, skewed tables."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small_route", "large_route"])
def either_route(request):
    if request.param == "large_route":
        request.getfixturevalue("large_data")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    awkward_tables.write_input_tables(output_dir)
    return output_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, awkward_dir):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in os.listdir(awkward_dir):
        write_parquet_table(
            output_dir / name, DECLARED_TABLES[name.removesuffix(".parquet")], []
        )
    return str(output_dir)
