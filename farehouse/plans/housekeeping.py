"""Tables derived from the valid trips: one deduplicated, and one compacted for efficient date filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import round_money
from farehouse.functions.clock import file_month_start, month_start
from farehouse.operators.contract import YELLOW_CONTRACT, filter_valid_trips
from farehouse.operators.marts import trip_and_revenue_aggs
from farehouse.operators.numbering import range_partition_and_sort
from farehouse.operators.services import TRIP_NATURAL_KEY, accepted_cab_trips
from farehouse.sources.months import FILE_MONTH
from farehouse.sources.warehouse import Warehouse

DEDUPLICATED = "silver.yellow_trips_deduplicated"
BY_PICKUP_MONTH = "silver.yellow_trips_by_pickup_month"

# Among duplicates of a trip, the record that sorts last by these columns is the latest version.
VERSION_ORDER = (*FILE_MONTH, "total_amount", "fare_amount", "tip_amount")


def deduplicate(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Write the latest version of each valid trip, with its source record count in ``records``.

    Uses an aggregate rather than a window, so partial aggregation collapses duplicates before the shuffle.
    """
    # This is a sort-based aggregate, which is fastest when the leading grouping key is nearly unique.
    versions = accepted_cab_trips(bronze).groupBy(
        *sorted(TRIP_NATURAL_KEY, key=lambda name: name != "pickup_at")
    )
    latest = versions.agg(
        F.max(F.struct(*VERSION_ORDER)).alias("final"), F.count("*").alias("records")
    )
    return warehouse.replace(
        DEDUPLICATED, latest.select(*TRIP_NATURAL_KEY, "final.*", "records")
    )


def compact(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Write the valid rows unchanged, partitioned by actual pickup month.

    Range partitioning on pickup time gives evenly sized files, so a busy month gets many and a sparse month gets one.
    Date filters can then skip most files using their min/max statistics.
    """
    pickup = YELLOW_CONTRACT.pickup
    valid_trips = filter_valid_trips(bronze, YELLOW_CONTRACT.rules()).withColumn(
        "pickup_month", month_start(pickup)
    )
    sorted_trips = range_partition_and_sort(valid_trips, ["pickup_month", pickup])
    return warehouse.replace(
        BY_PICKUP_MONTH, sorted_trips, ["pickup_month"], presorted=True
    )


def compaction_manifest(compacted: DataFrame) -> DataFrame:
    """Summarize each pickup month partition, including how many trips came from other months' files."""
    pickup = YELLOW_CONTRACT.pickup
    file_stats = compacted.groupBy("pickup_month", *FILE_MONTH).agg(
        *trip_and_revenue_aggs(),
        F.min(pickup).alias("first"),
        F.max(pickup).alias("last")
    )
    return file_stats.groupBy("pickup_month").agg(
        F.sum("trips").alias("trips"),
        F.count("*").alias("source_files"),
        F.sum(
            F.when(file_month_start() == F.col("pickup_month"), 0).otherwise(
                F.col("trips")
            )
        ).alias("moved_trips"),
        F.min("first").alias("first_pickup_at"),
        F.max("last").alias("last_pickup_at"),
        round_money(F.sum("revenue")).alias("gross_revenue"),
    )
