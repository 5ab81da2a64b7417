"""Anomaly scoring for accepted trips: detours, stuck meters, and unusual fares, tips or extras.

Each signal is scored as a robust z-score against a peer group of similar trips. Baselines use medians and deciles
because the training data contains the outliers being detected.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import tip_rate
from farehouse.functions.clock import elapsed_seconds
from farehouse.functions.columns import sum_columns, zero_if_null
from farehouse.learning.features import log_bucket
from farehouse.operators.combine import explode_variants
from farehouse.operators.enrich import join_pickup_dropoff_zones
from farehouse.operators.joins import lookup_join
from farehouse.operators.services import ROUTE_KEYS

BASELINES_TABLE = "gold.trip_norms"

MIN_PEER_GROUP_SIZE = 20
ANOMALY_THRESHOLD = 6.0

# Interdecile range of a normal distribution, in standard deviations.
NORMAL_INTERDECILE_RANGE = 2.563
# Signals are quantised in steps of STEP times their minimum spread, and clipped to +/- MAX_STEPS.
STEP, MAX_STEPS = 0.2, 5000

BOROUGH_COLUMNS = ("pickup_borough", "dropoff_borough")


class Signal(NamedTuple):
    """``peers`` lists the peer group keys, most specific first. ``least_spread`` is a lower bound on the spread."""

    peers: tuple[tuple[str, ...], ...]
    least_spread: float


SIGNALS = {
    "distance": Signal((ROUTE_KEYS, BOROUGH_COLUMNS), 0.15),
    "pace": Signal(
        (("pickup_borough", "distance_band", "pickup_hour"), ("distance_band",)), 0.15
    ),
    "fare": Signal((("ratecodeid", "distance_band"), ("distance_band",)), 0.1),
    "tip": Signal((("payment_type",),), 0.05),
    "extras": Signal((BOROUGH_COLUMNS,), 2.0),
}


def fit_baselines(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each signal's ``median`` and ``spread`` per peer group in one pass, dropping undersized groups."""
    observations = explode_variants(
        {
            "comparison": F.lit(comparison_id),
            "peer_group": F.xxhash64(*peer_keys),
            "steps": F.rint(_quantise_signal(name)),
        }
        for comparison_id, (name, peer_keys) in enumerate(_signal_peer_groups())
    )
    group_keys = ["comparison", "peer_group"]
    histograms = (
        _with_signals(trips, zones)
        .select(observations)
        .groupBy(*group_keys, "steps")
        .count()
    )
    deciles = histograms.groupBy(*group_keys).agg(
        F.sum("count").alias("peers"),
        F.percentile("steps", [0.1, 0.5, 0.9], F.col("count")).alias("deciles"),
    )
    p10, median, p90 = (F.col("deciles")[index] for index in range(3))
    spread = F.greatest((p90 - p10) / NORMAL_INTERDECILE_RANGE, F.lit(1 / STEP))
    baselines = deciles.select(
        *group_keys, "peers", median.alias("median"), spread.alias("spread")
    )
    return baselines.filter(F.col("peers") >= MIN_PEER_GROUP_SIZE)


def score_trips(trips: DataFrame, zones: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add each signal's deviation, the combined ``anomaly_score``, ``main_signal`` and ``is_suspicious``.

    The deviation is 0 if the signal is null or its peer group is too small at every level.
    """
    null_double = F.lit(None).cast("double")
    scored = _with_signals(trips, zones).withColumns(
        {f"{name}_deviation": null_double for name in SIGNALS}
    )
    for comparison_id, (name, peer_keys) in enumerate(_signal_peer_groups()):
        baseline = baselines.filter(F.col("comparison") == comparison_id).select(
            "peer_group", "median", "spread"
        )
        deviation = F.coalesce(
            f"{name}_deviation",
            (_quantise_signal(name) - F.col("median")) / F.col("spread"),
        )
        scored = lookup_join(
            scored.withColumn("peer_group", F.xxhash64(*peer_keys)),
            baseline,
            ["peer_group"],
        )
        scored = scored.withColumn(f"{name}_deviation", deviation).drop(
            *baseline.columns
        )

    deviations = {name: zero_if_null(f"{name}_deviation") for name in SIGNALS}
    score = F.sqrt(
        sum_columns(deviation * deviation for deviation in deviations.values())
    )
    max_deviation = F.greatest(*map(F.abs, deviations.values()))
    return scored.select(
        *trips.columns,
        *(
            deviation.alias(f"{name}_deviation")
            for name, deviation in deviations.items()
        ),
        score.alias("anomaly_score"),
        F.coalesce(
            *(
                F.when(F.abs(value) == max_deviation, name)
                for name, value in deviations.items()
            )
        ).alias("main_signal"),
        (score > ANOMALY_THRESHOLD).alias("is_suspicious"),
    )


def _signal_peer_groups() -> list[tuple[str, tuple[str, ...]]]:
    return [
        (name, peer_keys)
        for name, signal in SIGNALS.items()
        for peer_keys in signal.peers
    ]


def _quantise_signal(name: str) -> Column:
    steps = F.col(f"_{name}") / (SIGNALS[name].least_spread * STEP)
    return (
        F.when(steps > MAX_STEPS, MAX_STEPS)
        .when(steps < -MAX_STEPS, -MAX_STEPS)
        .otherwise(steps)
    )


def _with_signals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return join_pickup_dropoff_zones(trips, zones).withColumns(
        {
            "distance_band": log_bucket("trip_distance", 3),
            "_distance": F.log("trip_distance"),
            "_pace": F.log(
                elapsed_seconds("pickup_at", "dropoff_at") / F.col("trip_distance")
            ),
            "_fare": F.log1p("fare_amount"),
            "_tip": tip_rate(),
            "_extras": F.col("total_amount")
            - F.col("fare_amount")
            - zero_if_null("tip_amount"),
        }
    )
