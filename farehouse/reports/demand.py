"""Demand reports: weekly pickup patterns and airport traffic."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum, round_money
from farehouse.functions.clock import DAY_NAMES, HOURS_PER_WEEK
from farehouse.operators.combine import densify, explode_variants
from farehouse.operators.enrich import join_zone
from farehouse.operators.silver import AIRPORT_ZONES
from farehouse.sources.months import Month, pickup_month_filter


def weekly_profile(
    trips: DataFrame, zones: DataFrame, months: Sequence[Month]
) -> DataFrame:
    """Compute mean and maximum pickups per borough for all 168 hours of the week, over every date in ``months``."""
    hourly = (
        join_zone(
            trips.filter(pickup_month_filter(months)), zones, "pulocationid", "pickup"
        )
        .groupBy("pickup_borough", "pickup_date", "pickup_hour")
        .count()
    )
    hour_of_week = (F.weekday("pickup_date") * 24 + F.col("pickup_hour")).alias(
        "hour_of_week"
    )
    weekly = hourly.groupBy("pickup_borough", hour_of_week).agg(
        F.sum("count").alias("trips"), F.max("count").alias("max_trips")
    )
    grid = densify(
        weekly,
        ["pickup_borough"],
        "hour_of_week",
        F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)),
    )

    weekday_counts = Counter(day.weekday() for month in months for day in month.days)
    weekday = F.floor(F.col("hour_of_week") / 24).cast("int")
    day_count = F.lit([weekday_counts[day_index] for day_index in range(7)])[
        weekday
    ].cast("long")
    return grid.fillna(0).select(
        "pickup_borough",
        F.lit(list(DAY_NAMES))[weekday].alias("pickup_day_name"),
        (F.col("hour_of_week") % 24).cast("long").alias("pickup_hour"),
        "trips",
        day_count.alias("days"),
        (F.col("trips") / day_count).alias("avg_trips"),
        "max_trips",
    )


def airport_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips to and from each airport by the borough at the other end and the hour at the airport."""
    airport_trips = trips.filter(
        F.col("pulocationid").isin(*AIRPORT_ZONES)
        | F.col("dolocationid").isin(*AIRPORT_ZONES)
    )
    endpoints = explode_variants(
        {
            "airport_id": airport_col,
            "direction": F.lit(direction),
            "other_id": other_col,
            "at": time_col,
        }
        for direction, airport_col, other_col, time_col in (
            ("from", "pulocationid", "dolocationid", "pickup_at"),
            ("to", "dolocationid", "pulocationid", "dropoff_at"),
        )
    )
    return (
        join_zone(
            airport_trips.select(endpoints, "total_amount", "duration_minutes"),
            zones,
            "other_id",
            "other",
        )
        .filter(F.col("airport_id").isin(*AIRPORT_ZONES))
        .groupBy(
            "airport_id",
            "direction",
            "other_borough",
            F.hour("at").cast("long").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("trips"),
            round_money(exact_sum("total_amount")).alias("gross_revenue"),
            F.avg("duration_minutes").alias("avg_duration_minutes"),
        )
    )
