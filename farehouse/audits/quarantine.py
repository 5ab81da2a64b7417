"""Audits of quarantined rows: rule violations by vendor, review samples and repair suggestions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import sum_columns
from farehouse.operators.contract import (
    YELLOW_CONTRACT,
    filter_valid_trips,
    quarantine_trips,
)
from farehouse.operators.joins import null_safe_join, lookup_join
from farehouse.operators.marts import count_rows
from farehouse.operators.quantiles import quantile_rank, values_at_ranks
from farehouse.operators.sampling import stratified_sample_small
from farehouse.operators.services import ROUTE_KEYS, normalize_time_columns
from farehouse.sources.months import FILE_MONTH
from farehouse.sources.scratch import materialize

VENDOR_FILE_KEYS = (*FILE_MONTH, "vendorid")

# Columns needed to manually review a rejected row.
REVIEW_COLUMNS = (
    "pickup_at",
    "dropoff_at",
    *ROUTE_KEYS,
    "trip_distance",
    "fare_amount",
    "total_amount",
    "rejection_reason",
)


def count_rejections_by_vendor(bronze: DataFrame) -> DataFrame:
    """Count rejected rows per file, vendor and rule. ``sole_reason_rows`` counts rows that fail only that rule."""
    rules = YELLOW_CONTRACT.rules()
    patterns = bronze.groupBy(
        *VENDOR_FILE_KEYS,
        *(rule.broken.cast("int").alias(rule.label) for rule in rules)
    ).count()
    patterns = patterns.withColumn(
        "is_sole", (sum_columns(F.col(rule.label) for rule in rules) == 1).cast("int")
    )
    unpivoted = patterns.unpivot(
        [*VENDOR_FILE_KEYS, "count", "is_sole"], None, "label", "broken"
    )
    rejected_count = F.col("count") * F.col("broken")
    return (
        unpivoted.groupBy(*VENDOR_FILE_KEYS, "label")
        .agg(
            F.sum(rejected_count).alias("rejected_rows"),
            F.sum(rejected_count * F.col("is_sole")).alias("sole_reason_rows"),
            (F.sum(rejected_count) / F.sum("count")).alias("share_of_raw"),
        )
        .filter(F.col("rejected_rows") > 0)
    )


def sample_rejected_rows(bronze: DataFrame, sample_size: int = 20) -> DataFrame:
    """Return a reproducible random sample of rejected rows, stratified by file and vendor."""
    rejected = normalize_time_columns(
        quarantine_trips(bronze, YELLOW_CONTRACT.rules())
    ).select(*VENDOR_FILE_KEYS, *REVIEW_COLUMNS)
    stratum_sizes = count_rows(rejected, "stratum_rows", VENDOR_FILE_KEYS)
    sample = null_safe_join(
        stratified_sample_small(rejected, VENDOR_FILE_KEYS, sample_size),
        stratum_sizes,
        VENDOR_FILE_KEYS,
    )
    return sample.select(
        *VENDOR_FILE_KEYS, "sample_no", "stratum_rows", *REVIEW_COLUMNS
    )


def suggest_distances(bronze: DataFrame, min_route_trips: int = 5) -> DataFrame:
    """For each row rejected only for its distance, suggest the lower median distance of its route's accepted trips.

    The suggestion is null for routes with too few trips. Rows are not modified; applying a fix is up to the feed owner.
    """
    rules = YELLOW_CONTRACT.rules()
    median = {"suggested_distance": quantile_rank(1, 2)}
    route_medians = values_at_ranks(
        filter_valid_trips(bronze, rules),
        ROUTE_KEYS,
        "trip_distance",
        median,
        band_width=1,
    )
    route_medians = route_medians.filter(
        F.col("size") >= min_route_trips
    ).withColumnRenamed("size", "route_trips")
    candidates = normalize_time_columns(quarantine_trips(bronze, rules)).filter(
        "rejection_reason = 'invalid_distance'"
    )
    trip_details = candidates.select(*VENDOR_FILE_KEYS, *REVIEW_COLUMNS).drop(
        "rejection_reason"
    )
    return lookup_join(trip_details, materialize(route_medians), ROUTE_KEYS).select(
        *trip_details.columns, "route_trips", *median
    )
