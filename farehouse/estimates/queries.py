"""Named queries that compute estimates over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.estimates import sample, sketches
from farehouse.sources.lakehouse import create_scratch_warehouse
from farehouse.sources.tables import accepted_trips, all_service_trips, taxi_zones


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and merge them to estimate distinct routes and trips by month and overall."""
    daily_sketches = sketches.daily_sketches(accepted_trips(spark, data_dir))
    return sketches.merge_sketches(
        create_scratch_warehouse(spark, "sketches").replace(
            sketches.DAILY_SKETCHES_TABLE, daily_sketches
        )
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the billed total by borough and citywide."""
    return sketches.estimate_ticket_quantiles(
        accepted_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.1% of records across all three services."""
    return sketches.find_frequent_routes(all_service_trips(spark, data_dir))


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sample stratified by borough and estimate revenue from it."""
    sampled_trips = sample.sample_by_borough(
        accepted_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )
    return sample.estimate_revenue(
        create_scratch_warehouse(spark, "sample").replace(
            sample.SAMPLE_TABLE, sampled_trips
        )
    )
