"""Named queries that run each report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.reports import competition, demand, fleet, revenue, routes
from farehouse.sources.tables import (
    accepted_trips,
    all_service_trips,
    read_table,
    taxi_zones,
    yellow_months,
)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and all-time revenue with subtotals by zone, borough and city."""
    return revenue.rollup_by_location(
        accepted_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue by borough, with month-to-date total, seven-day mean and week-over-week ratio."""
    months = yellow_months(spark, data_dir)
    return revenue.daily_trend(
        accepted_trips(spark, data_dir), taxi_zones(spark, data_dir), months
    )


def zone_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pickup zones by monthly revenue, with cumulative share and month-over-month change."""
    return revenue.zone_ranking(accepted_trips(spark, data_dir))


def payment_tipping_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment method counts and card tip metrics by month and borough."""
    return revenue.payment_mix(
        accepted_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def route_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin-destination matrix, including each route's reverse flow."""
    return routes.flow_matrix(
        accepted_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def top_routes_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by revenue for each pickup borough and month."""
    return routes.top_routes(
        accepted_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact p50, p90 and p99 travel times for each route, for peak and off-peak hours."""
    return routes.travel_time_percentiles(accepted_trips(spark, data_dir))


def borough_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average speed of intra-borough trips by hour, as a measure of congestion."""
    return routes.speed_within_boroughs(
        accepted_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average demand by borough, weekday and hour, including hours with no trips."""
    months = yellow_months(spark, data_dir)
    return demand.weekly_profile(
        accepted_trips(spark, data_dir), taxi_zones(spark, data_dir), months
    )


def airport_direction_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic to and from each airport, by borough and hour of day."""
    return demand.airport_flows(
        accepted_trips(spark, data_dir), taxi_zones(spark, data_dir)
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips in each hour."""
    return fleet.concurrency(accepted_trips(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's hourly net flow (dropoffs minus pickups)."""
    return fleet.net_flow(accepted_trips(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean wait from a dropoff to the next pickup in the same zone."""
    return fleet.wait_for_next_fare(accepted_trips(spark, data_dir))


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count small-party trips that could have shared a cab, by pickup zone."""
    return fleet.pooling_potential(accepted_trips(spark, data_dir))


def service_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's share of pickups by zone and month."""
    return competition.market_share(all_service_trips(spark, data_dir))


def hire_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return for-hire passenger wait times, with and without a wheelchair request."""
    return competition.passenger_waits(
        read_table(spark, data_dir, "fhvhv_trips"), taxi_zones(spark, data_dir)
    )


def hire_vs_taxi_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare for-hire fares with the latest cab fare on the same route."""
    return competition.compare_hire_to_cab_fares(
        read_table(spark, data_dir, "fhvhv_trips"), accepted_trips(spark, data_dir)
    )
