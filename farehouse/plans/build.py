"""Full build of the bronze, silver and gold layers and CSV exports from raw monthly files and the zone lookup.

A build overwrites its tables atomically, so reruns are idempotent, no rows from a replaced file remain, and a failed
build changes nothing. Silver is partitioned by ``load_no``, so that :mod:`farehouse.plans.loads` can append to it, and
by source file month.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators import marts
from farehouse.operators.contract import YELLOW_CONTRACT, quarantine_trips
from farehouse.operators.gates import (
    AIRPORT_MART,
    HOURLY_MART,
    ZONE_MART,
    ReconciliationError,
)
from farehouse.operators.silver import clean_trips, require_contracted_fields
from farehouse.session import run_concurrently
from farehouse.sources.exports import export_csv
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.months import FILE_MONTH
from farehouse.sources.scratch import materialized
from farehouse.sources.warehouse import Warehouse

BRONZE_TRIPS = "bronze.yellow_trips"
ZONES = "bronze.taxi_zones"
CLEAN = "silver.yellow_trips_clean"
REJECTED = "silver.yellow_trips_rejected"
MARTS = (HOURLY_MART, ZONE_MART, AIRPORT_MART)
RUN_SUMMARY = "gold.pipeline_run_summary"


def build(
    lake: Lakehouse, export: bool = True, pattern: str | None = None
) -> DataFrame:
    """Build every layer and return the stored run summary. Fails before writing if an input is missing.

    ``pattern`` is a glob that selects raw folders or files, such as ``year=2024``. Later quality checks reconcile
    against the same files.
    """
    summary = build_tables(lake.warehouse, *read_inputs(lake, pattern), pattern)
    if export:
        export_gold(lake)
    return summary


def read_inputs(lake: Lakehouse, pattern: str | None = None) -> list[DataFrame]:
    """Read the raw yellow trips and the zone lookup. Raises ``FileNotFoundError`` if either is missing."""
    return run_concurrently(
        lake.spark, [partial(lake.raw.read, "yellow", pattern), lake.zones]
    )


def raw_rows(lake: Lakehouse) -> DataFrame:
    """Return one placeholder row per record currently in the warehouse's raw source files, for row counts."""
    return lake.raw.unread_rows("yellow", lake.warehouse.read_tag(CLEAN, "raw-pattern"))


def build_tables(
    warehouse: Warehouse,
    bronze: DataFrame,
    zones: DataFrame,
    pattern: str | None = None,
) -> DataFrame:
    """Overwrite the zone lookup, silver and gold tables, and return the run summary.

    Nothing is committed unless every write succeeds and the row counts reconcile.
    """
    with warehouse.replacing() as txn:
        build_silver(txn, bronze)
        summary = build_gold(txn, bronze, zones).first()
        if summary.raw_rows != summary.clean_rows + summary.rejected_rows:
            raise ReconciliationError(f"Rows were lost or doubled: {summary.asDict()}")
        if pattern:
            txn.write_tag(CLEAN, "raw-pattern", pattern)
    return warehouse.read(RUN_SUMMARY)


def build_silver(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Split raw trips into the clean and quarantine tables. If either write fails, neither is committed."""
    with warehouse.replacing() as txn:
        require_contracted_fields(bronze)
        write_tasks = [
            lambda: write_initial_load(txn, CLEAN, clean_trips(bronze, FILE_MONTH)),
            lambda: write_initial_load(
                txn, REJECTED, quarantine_trips(bronze, YELLOW_CONTRACT.rules())
            ),
        ]
        run_concurrently(warehouse.spark, write_tasks)


def write_initial_load(warehouse: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Overwrite a silver table with ``df`` as load 1, and return the stored rows."""
    partition_by = ["load_no", *(name for name in FILE_MONTH if name in df.columns)]
    return warehouse.replace(
        table, df.withColumn("load_no", F.lit(1)), partition_by
    ).drop("load_no")


def gold_marts(
    clean: DataFrame, zones: DataFrame, group_by: tuple[str, ...] = ()
) -> dict[str, DataFrame]:
    """Return the three gold marts, keyed by table name."""
    return {
        HOURLY_MART: marts.hourly_demand(clean, group_by),
        ZONE_MART: marts.zone_revenue(clean, zones, group_by),
        AIRPORT_MART: marts.airport_daily(clean, group_by),
    }


def build_gold(warehouse: Warehouse, bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Rebuild gold from stored silver, with one scan per mart, and return the run summary."""
    clean = warehouse.read(CLEAN)
    totals = (
        marts.hourly_totals(clean),
        marts.location_totals(clean),
        marts.airport_totals(clean),
    )
    return write_gold(warehouse, *totals, bronze, zones)


def write_gold(
    warehouse: Warehouse,
    hourly: DataFrame,
    by_zone: DataFrame,
    airport: DataFrame,
    bronze: DataFrame,
    zones: DataFrame,
) -> DataFrame:
    """Overwrite the marts from their totals, along with the zone lookup and run summary. Return the summary."""

    def write_zone_mart_and_summary(txn: Warehouse) -> None:
        with materialized(by_zone) as totals:
            summary = marts.run_summary_from_totals(
                bronze, totals, warehouse.read(REJECTED)
            )
            final_summary = summary.withColumn("completed_at", F.current_timestamp())
            txn.replace_all(
                {
                    ZONE_MART: marts.named_zone_measures(totals, zones),
                    RUN_SUMMARY: final_summary,
                }
            )

    tables = {
        ZONES: zones,
        HOURLY_MART: marts.hourly_measures(hourly),
        AIRPORT_MART: marts.airport_measures(airport),
    }
    with warehouse.replacing() as txn:
        run_concurrently(
            warehouse.spark,
            [
                partial(write_zone_mart_and_summary, txn),
                partial(txn.replace_all, tables),
            ],
        )
    return warehouse.read(RUN_SUMMARY)


def export_gold(lake: Lakehouse) -> None:
    """Export the marts and the run summary as CSV files."""
    run_concurrently(
        lake.spark,
        (partial(export_table, lake, table) for table in (*MARTS, RUN_SUMMARY)),
    )


def export_table(lake: Lakehouse, table: str) -> str:
    """Export one gold table as a CSV file, sorted if it is a mart, and return the file path."""
    df = lake.warehouse.read(table)
    path = f"{lake.export_dir}/{csv_name(table)}"
    export_csv(df, path, marts.export_sort_order(df) if table in MARTS else ())
    return path


def csv_name(table: str) -> str:
    """Return the file name of a table's CSV export."""
    return f"{table.partition('.')[2]}.csv"
