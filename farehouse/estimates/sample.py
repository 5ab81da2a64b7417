"""Weighted stratified sampling of trips for exploratory analysis, with small boroughs oversampled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum, safe_divide
from farehouse.operators.enrich import join_zone
from farehouse.operators.joins import bloom_prefilter
from farehouse.operators.sampling import (
    number_duplicates,
    hash_row,
    stratified_sample_large,
)
from farehouse.sources.scratch import materialize

SAMPLE_TABLE = "gold.trip_sample"


def sample_by_borough(
    trips: DataFrame,
    zones: DataFrame,
    rate_denominator: int = 100,
    at_least: int = 1000,
) -> DataFrame:
    """Sample ``1 / rate_denominator`` of each borough's trips, with a minimum of ``at_least``, and add ``weight``.

    Trips have no ID, so sampling is keyed on a row hash and the row's index among its duplicates. The sample is thus
    deterministic regardless of file layout. Only the keys and the sampled rows are shuffled.
    """
    join_keys = ["digest", "pickup_at", "pulocationid"]
    hashed_trips = trips.withColumn("digest", hash_row(trips))
    candidate_keys = materialize(number_duplicates(hashed_trips.select(*join_keys)))
    sampled = stratified_sample_large(
        join_zone(candidate_keys, zones, "pulocationid", "pickup"),
        strata=["pickup_borough"],
        identity=[*join_keys, "copy_no"],
        size=lambda row_count: F.greatest(
            F.ceil(row_count / rate_denominator), F.lit(at_least)
        ),
    )
    sampled_keys = materialize(sampled)
    prefiltered = bloom_prefilter(hashed_trips, sampled_keys, join_keys).distinct()
    return sampled_keys.join(prefiltered, join_keys).select(
        *trips.columns, "pickup_borough", "pickup_zone", "stratum_rows", "weight"
    )


def estimate_revenue(sample: DataFrame) -> DataFrame:
    """Estimate each borough's average billed total and revenue from the sample."""
    avg_total_amount = safe_divide(exact_sum("total_amount"), F.count("*"))
    return sample.groupBy("pickup_borough").agg(
        F.max("stratum_rows").alias("trips"),
        F.count("*").alias("sampled_trips"),
        avg_total_amount.alias("estimated_avg_ticket"),
        (avg_total_amount * F.max("stratum_rows")).alias("estimated_revenue"),
    )
