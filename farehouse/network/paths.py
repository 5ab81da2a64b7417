"""All-pairs shortest paths between zones, weighted by travel times on observed routes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.combine import union_by_name
from farehouse.operators.joins import lookup_join
from farehouse.operators.quantiles import quantile_rank, values_at_ranks
from farehouse.sources.scratch import materialize

ZONE_PAIR_KEYS = ["from_id", "to_id"]

STEPS_PER_PASS = 4

# A path's cost packs its seconds into the high bits and its leg count into these low bits, so a single min finds the
# fastest path and breaks ties by fewest legs.
_LEG_BITS = 20


def compute_leg_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the lower median travel time, ``direct_seconds``, per inter-zone route with at least ``min_trips``."""
    seconds = (F.col("dropoff_at") - F.col("pickup_at")).cast("long")
    durations = (
        trips.select("pulocationid", "dolocationid", seconds)
        .toDF(*ZONE_PAIR_KEYS, "seconds")
        .filter("from_id <> to_id")
    )
    medians = values_at_ranks(
        durations,
        ZONE_PAIR_KEYS,
        "seconds",
        {"direct_seconds": quantile_rank(1, 2)},
        band_width=600,
    )
    return medians.filter(F.col("size") >= min_trips).drop("size")


def find_fastest_paths(legs: DataFrame) -> DataFrame:
    """Find the minimum travel time between every pair of connected zones, over any number of legs.

    Runs Bellman-Ford from all origins at once. Only paths that improved in the previous step are extended; the
    rest are carried forward by a zero-cost self-loop.
    """
    legs = materialize(legs)
    cost = F.shiftleft("direct_seconds", _LEG_BITS) + 1
    zero_cost = F.lit(0).cast("long")
    edges = [
        legs.select("from_id", F.lit(True), "to_id", cost),
        legs.select("to_id")
        .distinct()
        .select("to_id", F.explode(F.lit([True, False])), "to_id", zero_cost),
    ]
    edges = materialize(
        union_by_name(df.toDF("to_id", "improved", "next_id", "extra") for df in edges)
    )

    def relax_edges(paths: DataFrame) -> DataFrame:
        best_cost = F.min(F.col("cost") + F.col("extra"))
        prev_cost = F.min(F.when(F.col("extra") == 0, F.col("cost")))
        candidates = lookup_join(paths, edges, ["to_id", "improved"], "inner").filter(
            "from_id <> next_id"
        )
        return (
            candidates.groupBy("from_id", "next_id")
            .agg(best_cost, ~best_cost.eqNullSafe(prev_cost))
            .toDF(*paths.columns)
        )

    best_paths = legs.select(
        *ZONE_PAIR_KEYS, cost.alias("cost"), F.lit(True).alias("improved")
    )
    while not best_paths.filter("improved").isEmpty():
        for _ in range(STEPS_PER_PASS):
            best_paths = relax_edges(best_paths)
        best_paths = materialize(best_paths)
    return best_paths.join(legs, ZONE_PAIR_KEYS, "left").select(
        *ZONE_PAIR_KEYS,
        F.shiftright("cost", _LEG_BITS).alias("best_seconds"),
        (F.col("cost") % 2**_LEG_BITS).cast("int").alias("legs"),
        "direct_seconds",
    )
