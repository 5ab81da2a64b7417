"""Release each month independently, so that one bad file does not block the others."""

import uuid
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.contract import YELLOW_CONTRACT, quarantine_trips
from farehouse.operators.gates import (
    HOURLY_MART,
    quality_report,
    release_counts,
    get_reported_failures,
)
from farehouse.operators.marts import export_sort_order, run_summary
from farehouse.operators.silver import clean_trips
from farehouse.plans.build import CLEAN, REJECTED, csv_name, gold_marts
from farehouse.plans.quality import JSON_REPORT
from farehouse.session import run_concurrently
from farehouse.sources.exports import export_by_month
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.months import FILE_MONTH, Month, file_months, file_month_filter
from farehouse.sources.storage import Storage
from farehouse.sources.warehouse import Warehouse

LAYER = "candidate"
REPORTS = f"{LAYER}.quality_reports"


def release_months(lake: Lakehouse, bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Build and validate each file month independently, publish those that pass, and return one row per month.

    All months share the same few Spark jobs, with the month as a grouping column. Their tables are staged in the
    ``candidate`` layer. Every month gets a report, but only passing months are exported as CSV. If a previously
    published month now fails, its exports are moved to a sibling of the export directory suffixed ``_withdrawn``.
    """
    warehouse = lake.warehouse
    silver = {
        CLEAN: clean_trips(bronze, FILE_MONTH),
        REJECTED: quarantine_trips(bronze, YELLOW_CONTRACT.rules()),
    }
    clean, rejected = _write_candidates(warehouse, silver).values()
    candidate_marts = _write_candidates(warehouse, gold_marts(clean, zones, FILE_MONTH))

    counts = release_counts(bronze, clean, rejected, candidate_marts, FILE_MONTH)
    summary = run_summary(bronze, clean, rejected, FILE_MONTH)
    reports = warehouse.replace(REPORTS, quality_report(counts, summary, FILE_MONTH))
    export_by_month(reports, lake.report_dir, JSON_REPORT)

    blocked_months = file_months(reports.filter(F.col("status") != "PASS"))
    _unpublish_months(lake, blocked_months)
    passed_gates = ~file_month_filter(blocked_months)
    export_tasks = (
        partial(
            export_by_month,
            mart.filter(passed_gates),
            lake.export_dir,
            csv_name(table),
            export_sort_order(mart),
        )
        for table, mart in candidate_marts.items()
    )
    run_concurrently(lake.spark, export_tasks)
    return _release_decisions(reports)


def _unpublish_months(lake: Lakehouse, months: Iterable[Month]) -> None:
    storage = Storage(lake.spark)
    export_dir = lake.export_dir.rstrip("/")
    for month in months:
        if storage.exists(month_dir := f"{export_dir}/{month.folder}"):
            storage.move_folder(
                month_dir, f"{export_dir}_withdrawn/{month}-{uuid.uuid4().hex}"
            )


def _write_candidates(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Stage tables in the candidate layer instead of their target layer, and return them keyed by original name."""
    staged = warehouse.replace_all(
        {f"{LAYER}.{table.partition('.')[2]}": df for table, df in tables.items()}
    )
    return dict(zip(tables, staged.values(), strict=True))


def _release_decisions(reports: DataFrame) -> DataFrame:
    is_released = F.col("status") == "PASS"
    return reports.select(
        *FILE_MONTH,
        "metrics.clean_rows",
        get_reported_failures("valid_trip_duration").alias("zero_duration_trips"),
        get_reported_failures("pickup_zones_resolved").alias("unknown_zone_rows"),
        "metrics.airport_trips",
        F.when(is_released, "released").otherwise("blocked").alias("status"),
        F.when(is_released, F.col("mart_row_counts")[HOURLY_MART])
        .otherwise(0)
        .alias("published_hourly_rows"),
    )
