"""Completeness audits for unresolved zones and gaps in vendor feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import (
    HOUR,
    file_month_start,
    minutes,
    month_start,
    slot_number,
)
from farehouse.operators.combine import sum_totals, explode_variants, union_by_name
from farehouse.operators.enrich import UNKNOWN
from farehouse.operators.joins import lookup_join
from farehouse.operators.services import normalize_time_columns
from farehouse.sources.scratch import materialize

GAP_KEYS = ("vendorid", "gap_start", "gap_end")


def find_unresolved_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickup and dropoff location ids that are missing from the zone lookup, unnamed, or named ``Unknown``."""
    trip_ends = explode_variants(
        {"trip_end": F.lit(end), "locationid": column}
        for end, column in (("pickup", "pulocationid"), ("dropoff", "dolocationid"))
    )
    usage = (
        trips.select("service", "pickup_at", trip_ends)
        .filter(F.isnotnull("locationid"))
        .groupBy("service", "trip_end", "locationid")
        .agg(
            F.count("*").alias("trips"),
            F.min("pickup_at").alias("first_seen_at"),
            F.max("pickup_at").alias("last_seen_at"),
        )
    )
    problem = (
        F.when(F.isnull("listed"), "not_in_lookup")
        .when(F.isnull("zone"), "no_name")
        .when(F.col("zone") == UNKNOWN, "named_unknown")
    )
    return (
        lookup_join(
            usage,
            zones.select("locationid", "zone", F.lit(True).alias("listed")),
            ["locationid"],
        )
        .select(
            "service",
            "trip_end",
            "locationid",
            problem.alias("problem"),
            "trips",
            "first_seen_at",
            "last_seen_at",
        )
        .filter(F.isnotnull("problem"))
    )


def find_feed_gaps(bronze: DataFrame, threshold_hours: int = 3) -> DataFrame:
    """Find gaps between a vendor's consecutive pickups and count other vendors' trips during each gap.

    A gap of an hour or more always runs from the last pickup of one clock hour to the first pickup of a later one, so
    only each vendor's first and last pickups per hour need sorting. Other vendors' trips are counted from hourly
    aggregates, with row-level counting only in a gap's first and last hour.
    """
    if threshold_hours < 1:
        raise ValueError("Only gaps of an hour or more can be found")
    in_file_month = month_start("pickup_at") == file_month_start()
    pickups = normalize_time_columns(bronze).filter(
        F.isnotnull("vendorid") & in_file_month
    )
    pickups = pickups.select(
        "vendorid", "pickup_at", slot_number("pickup_at", HOUR).alias("hour")
    )
    hourly = materialize(
        pickups.groupBy("vendorid", "hour").agg(
            F.count("*").alias("trips"),
            F.min("pickup_at").alias("first"),
            F.max("pickup_at").alias("last"),
        )
    )
    previous_pickup = F.lag("last").over(Window.partitionBy("vendorid").orderBy("hour"))
    gap_duration = F.col("gap_end") - F.col("gap_start")
    candidate_gaps = hourly.select(
        "vendorid", previous_pickup.alias("gap_start"), F.col("first").alias("gap_end")
    )
    gaps = materialize(
        candidate_gaps.filter(gap_duration > minutes(threshold_hours * HOUR))
    )

    first_hour = slot_number("gap_start", HOUR)
    last_hour = slot_number("gap_end", HOUR)
    full_hour_counts = (
        gaps.withColumn("hour", F.explode(F.sequence(first_hour + 1, last_hour)))
        .filter(F.col("hour") < last_hour)
        .join(sum_totals(hourly, ["hour"], ["trips"]), "hour")
    )
    boundary_hours = gaps.withColumn("hour", F.explode(F.array(first_hour, last_hour)))
    is_in_gap = (F.col("pickup_at") > F.col("gap_start")) & (
        F.col("pickup_at") < F.col("gap_end")
    )
    boundary_hour_counts = (
        lookup_join(pickups.drop("vendorid"), boundary_hours, ["hour"], "inner")
        .groupBy(*GAP_KEYS)
        .agg(F.count_if(is_in_gap).alias("trips"))
    )
    gap_totals = sum_totals(
        union_by_name([full_hour_counts, boundary_hour_counts]), GAP_KEYS, ["trips"]
    )
    return gap_totals.select(
        *GAP_KEYS,
        gap_duration.cast("long").alias("gap_seconds"),
        F.col("trips").alias("other_vendor_trips")
    )
