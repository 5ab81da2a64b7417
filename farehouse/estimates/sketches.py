"""Fixed-size summaries for distinct counts, quantiles and frequent routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import month_start
from farehouse.operators.enrich import join_zone
from farehouse.operators.services import ROUTE_KEYS, TRIP_NATURAL_KEY
from farehouse.sources.scratch import materialize

DAILY_SKETCHES_TABLE = "gold.daily_sketches"

# 2**14 registers take about 16 KB and have a standard error of 0.8%.
SKETCH_PRECISION = 14

PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of a reported percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000


def daily_sketches(trips: DataFrame) -> DataFrame:
    """Compute the trip count and HyperLogLog sketches of routes and trips for each pickup date."""
    return trips.groupBy("pickup_date").agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_KEYS), SKETCH_PRECISION).alias("routes"),
        F.hll_sketch_agg(F.xxhash64(*TRIP_NATURAL_KEY), SKETCH_PRECISION).alias(
            "unique_trips"
        ),
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes and trips per month and overall (null month), without rescanning the trips."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("routes", "unique_trips")
    )
    monthly_rollup = sketches.withColumn(
        "pickup_month", month_start("pickup_date")
    ).rollup("pickup_month")
    return monthly_rollup.agg(F.sum("trips").alias("trips"), *estimates)


def estimate_ticket_quantiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate percentiles of ``total_amount`` per borough and citywide (null borough)."""
    quantiles = F.percentile_approx(
        "total_amount", [percentile / 100 for percentile in PERCENTILES], RANK_ACCURACY
    )
    return (
        join_zone(trips, zones, "pulocationid", "pickup")
        .rollup("pickup_borough")
        .agg(
            F.count("*").alias("trips"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles).alias("tickets"),
        )
        .select(
            "pickup_borough",
            "trips",
            F.explode("tickets").alias("percentile", "ticket"),
        )
        .select("pickup_borough", "percentile", "trips", "ticket")
    )


def find_frequent_routes(
    trips: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return routes that account for at least ``1 / support_denominator`` of the records with a non-null route.

    Each task needs at most one counter per zone pair, which takes no more memory than a frequency sketch.
    The counts are therefore computed exactly.
    """
    routed_trips = trips.dropna(subset=list(ROUTE_KEYS))
    route_counts = materialize(
        routed_trips.groupBy(*ROUTE_KEYS).agg(F.count("*").alias("approx_trips"))
    )
    with_total = route_counts.withColumn(
        "total_trips", route_counts.agg(F.sum("approx_trips")).scalar()
    )
    return with_total.filter(
        F.col("approx_trips") * support_denominator >= F.col("total_trips")
    )
