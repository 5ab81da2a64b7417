"""The streaming jobs as named queries: each replays the yellow trips in several batches, with a restart midway."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farehouse.sources.lakehouse import create_scratch_lakehouse
from farehouse.sources.tables import late_yellow_files, taxi_zones, yellow_trips
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming import records, totals
from farehouse.streaming.corrections import MonthCorrectionJob
from farehouse.streaming.job import StreamJob
from farehouse.streaming.replay import land_in_chunks, replay


def stream_validate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split incoming trips into clean and quarantined rows, and aggregate both by source file."""
    return _run_replay(spark, data_dir, records.ValidationJob)


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming records."""
    return _run_replay(spark, data_dir, records.DeduplicationJob)


def stream_reversal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join refunds to their charges, regardless of arrival order."""
    return _run_replay(spark, data_dir, records.RefundMatchingJob)


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly demand mart."""
    return _run_replay(spark, data_dir, totals.HourlyDemandJob)


def stream_zone_revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the zone revenue mart."""
    return _run_replay(
        spark,
        data_dir,
        partial(totals.ZoneRevenueJob, zones=taxi_zones(spark, data_dir)),
    )


def stream_airport_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airport pickups over sliding one-hour windows."""
    return _run_replay(spark, data_dir, totals.AirportWindowsJob)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each vendor's daily acceptance rate."""
    return _run_replay(spark, data_dir, totals.QualityAlertsJob)


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each zone's pickups into periods of continuous activity."""
    return _run_replay(spark, data_dir, totals.ZoneSessionizationJob)


def stream_late_trip_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route late-arriving trips to a side table so that revenue for closed days does not change."""
    return _run_replay(spark, data_dir, totals.LateTripRoutingJob)


def stream_corrected_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the original files and then the late ones, retracting the previous contribution of republished months."""
    lake = create_scratch_lakehouse(spark, "stream")
    job = MonthCorrectionJob(lake.warehouse, lake.raw)
    for trips_df in (yellow_trips(spark, data_dir), late_yellow_files(spark, data_dir)):
        for files_per_batch in land_in_chunks(trips_df, lake.raw, sittings=1):
            job.catch_up(files_per_batch)
    return job.result()


def _run_replay(
    spark: SparkSession, data_dir: str, job_factory: Callable[[Warehouse], StreamJob]
) -> DataFrame:
    lake = create_scratch_lakehouse(spark, "stream")
    return replay(job_factory(lake.warehouse), yellow_trips(spark, data_dir), lake.raw)
