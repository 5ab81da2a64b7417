"""Route volume and travel time reports. A route is an ordered pair of pickup and dropoff locations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum, round_money, safe_divide
from farehouse.functions.clock import elapsed_seconds, is_weekend
from farehouse.operators.enrich import join_pickup_dropoff_zones, join_zone
from farehouse.operators.marts import trip_and_revenue_aggs
from farehouse.operators.quantiles import values_at_ranks
from farehouse.operators.services import ROUTE_KEYS

PEAK_HOURS = (7, 8, 9, 16, 17, 18)
PERCENTILES = (50, 90, 99)


def flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each route's volume, revenue, mean distance, share of its origin's trips and reverse flow."""
    totals = trips.groupBy(*ROUTE_KEYS).agg(
        *trip_and_revenue_aggs(), exact_sum("trip_distance").alias("miles")
    )
    bidirectional_trips = F.sum("trips").over(
        Window.partitionBy(F.least(*ROUTE_KEYS), F.greatest(*ROUTE_KEYS))
    )
    outbound_trips = F.when(
        F.col("pulocationid") == F.col("dolocationid"), 0
    ).otherwise(F.col("trips"))
    return join_pickup_dropoff_zones(totals, zones).select(
        *ROUTE_KEYS,
        "pickup_zone",
        "dropoff_zone",
        "trips",
        round_money("revenue").alias("gross_revenue"),
        safe_divide("miles", "trips").alias("avg_trip_distance"),
        safe_divide(
            "trips", F.sum("trips").over(Window.partitionBy("pulocationid"))
        ).alias("share_of_origin"),
        (bidirectional_trips - outbound_trips).alias("return_trips"),
    )


def top_routes(trips: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes by revenue per pickup borough and month, breaking ties by lowest location IDs."""
    totals = trips.groupBy("pickup_month", *ROUTE_KEYS).agg(*trip_and_revenue_aggs())
    rank_window = Window.partitionBy("pickup_month", "pickup_borough").orderBy(
        F.desc("gross_revenue"), *ROUTE_KEYS
    )
    return (
        join_zone(
            totals.withColumn("gross_revenue", round_money("revenue")),
            zones,
            "pulocationid",
            "pickup",
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "pickup_month",
            "pickup_borough",
            "position",
            *ROUTE_KEYS,
            "trips",
            "gross_revenue",
        )
    )


def travel_time_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact, linearly interpolated travel time percentiles per route, for weekday peak and off-peak periods."""
    is_peak = F.col("pickup_hour").isin(*PEAK_HOURS) & ~is_weekend("pickup_date")
    durations = trips.select(
        *ROUTE_KEYS,
        F.when(is_peak, "peak").otherwise("off_peak").alias("period"),
        elapsed_seconds("pickup_at", "dropoff_at").alias("seconds"),
    )

    def fractional_rank(percent: int, size: Column) -> Column:
        return (size - 1) * percent / 100 + 1

    def make_rank_fn(
        percent: int, round_fn: Callable[[Column], Column]
    ) -> Callable[[Column], Column]:
        return lambda size: round_fn(fractional_rank(percent, size))

    def interpolate(percent: int) -> Column:
        lower = F.col(f"below_{percent}")
        upper = F.col(f"above_{percent}")
        return (
            lower + (upper - lower) * (fractional_rank(percent, F.col("size")) % 1)
        ).alias(f"p{percent}_seconds")

    rounding = {"below": F.floor, "above": F.ceil}
    ranks = {
        f"{side}_{percent}": make_rank_fn(percent, rounding[side])
        for percent in PERCENTILES
        for side in rounding
    }
    bounds = values_at_ranks(
        durations, [*ROUTE_KEYS, "period"], "seconds", ranks, band_width=60
    )
    return bounds.select(
        *ROUTE_KEYS,
        "period",
        F.col("size").alias("trips"),
        *map(interpolate, PERCENTILES),
    )


def speed_within_boroughs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute intra-borough trip speed by weekend flag and hour, in mph and relative to the borough average."""
    totals = (
        join_pickup_dropoff_zones(trips, zones)
        .filter(F.col("pickup_borough") == F.col("dropoff_borough"))
        .groupBy(
            F.col("pickup_borough").alias("borough"),
            is_weekend("pickup_date").alias("is_weekend"),
            "pickup_hour",
        )
        .agg(
            F.count("*").alias("trips"),
            exact_sum("trip_distance").alias("miles"),
            exact_sum(elapsed_seconds("pickup_at", "dropoff_at")).alias("seconds"),
        )
    )
    borough_window = Window.partitionBy("borough")
    speed = safe_divide("miles", "seconds")
    baseline_speed = safe_divide(
        F.sum("miles").over(borough_window), F.sum("seconds").over(borough_window)
    )
    return totals.withColumns(
        {"mph": speed * 3600, "speed_index": speed / baseline_speed}
    ).drop("miles", "seconds")
