import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from farehouse.session import build_session
from farehouse.sources.exports import export_csv
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.warehouse import Warehouse
from tests import awkward, rows


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Use a time zone with DST to expose wall-clock arithmetic that depends on the session time zone.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), small_dir, awkward.tables()
    )


@pytest.fixture(scope="session")
def tripless_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    tables = awkward.tables() | dict.fromkeys(awkward.TRIP_TABLES, [])
    return awkward.write_tables(tmp_path_factory.mktemp("tripless"), small_dir, tables)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lakehouse:
    """Create a lakehouse containing only the zone lookup."""
    lakehouse = Lakehouse.under(spark, str(tmp_path))
    export_csv(rows.zones(spark), lakehouse.lookup_csv)
    return lakehouse


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
