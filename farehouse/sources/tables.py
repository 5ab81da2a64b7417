"""Source tables for the named queries.

``data_dir`` is either a directory with one ``<table>.parquet`` per table, or the root of a lakehouse, whose landed
feeds and zone lookup are exposed as tables.
"""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.services import (
    SERVICE_CONTRACTS,
    accepted_cab_trips,
    unify_services,
)
from farehouse.operators.silver import curate_trips
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.months import Month, file_months
from farehouse.sources.storage import Storage


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``. Raises ``FileNotFoundError`` if it does not exist."""
    if Storage(spark).exists(table_path(data_dir, table)):
        return spark.read.parquet(table_path(data_dir, table))
    lake = Lakehouse.under(spark, data_dir)
    service = table.removesuffix("_trips")
    if table == "taxi_zones":
        return lake.zones()
    if service not in SERVICE_CONTRACTS or not lake.raw.months(service):
        raise FileNotFoundError(f"{data_dir} has no table {table}")
    trips = lake.raw.read(service)
    return trips.toDF(*map(str.lower, trips.columns))


def yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw yellow cab records, including each record's source file month."""
    return read_table(spark, data_dir, "yellow_trips")


def yellow_months(spark: SparkSession, data_dir: str) -> list[Month]:
    """Return the months that have a yellow trip file, oldest first."""
    return file_months(yellow_trips(spark, data_dir))


def late_yellow_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yellow trip files published after the initial build. Each is a full month, corrected or new."""
    return read_table(spark, data_dir, "yellow_late_files")


def taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup: ``locationid``, ``borough``, ``zone`` and ``service_zone``."""
    return read_table(spark, data_dir, "taxi_zones")


def accepted_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow trips that satisfy the row contract; see :func:`accepted_cab_trips` for the schema."""
    return accepted_cab_trips(yellow_trips(spark, data_dir))


def curated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted yellow trips with the clean table's schema, excluding the key."""
    return curate_trips(yellow_trips(spark, data_dir))


def service_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the raw yellow, green and for-hire records by service. For a lakehouse, only landed feeds are included."""
    raw = Lakehouse.under(spark, data_dir).raw
    services = [
        service for service in SERVICE_CONTRACTS if raw.months(service)
    ] or SERVICE_CONTRACTS
    return {
        service: read_table(spark, data_dir, f"{service}_trips") for service in services
    }


def all_service_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all yellow, green and for-hire records into a common schema."""
    return unify_services(service_feeds(spark, data_dir))
