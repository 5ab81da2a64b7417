"""Week-ahead forecast of hourly pickups per zone."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import (
    HOUR,
    HOURS_PER_WEEK,
    minutes,
    slot_number,
    wall_clock,
)
from farehouse.operators.combine import densify


def forecast_week(trips: DataFrame, history_start: date, week_start: date) -> DataFrame:
    """Forecast the 168 hours from ``week_start`` using earlier pickups, and return forecasts alongside actuals.

    A zone's own hour-of-week mean is unbiased but noisy in low-volume zones. The citywide weekly profile scaled to
    the zone is stable but misses local patterns. James-Stein shrinkage blends the two, weighted by how much of the
    zone's deviation from the citywide profile Poisson noise alone would explain.
    """
    start, cutoff = (
        wall_clock(datetime.combine(day, time())) for day in (history_start, week_start)
    )
    pickup_at = F.col("pickup_at")
    hours_ahead = F.pmod(
        slot_number(pickup_at, HOUR) - slot_number(cutoff, HOUR), F.lit(HOURS_PER_WEEK)
    )
    counts = (
        trips.filter(
            (pickup_at >= start) & (pickup_at < cutoff + minutes(HOURS_PER_WEEK * HOUR))
        )
        .groupBy("pulocationid", hours_ahead.alias("hours_ahead"))
        .agg(
            F.count_if(pickup_at < cutoff).alias("seen"),
            F.count_if(pickup_at >= cutoff).alias("actual_trips"),
        )
    )
    grid = densify(
        counts,
        ["pulocationid"],
        "hours_ahead",
        F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)),
    ).fillna(0)

    zone_window = Window.partitionBy("pulocationid")
    hour_window = Window.partitionBy("hours_ahead")
    observed = F.col("seen")
    expected = F.col("typical")
    city_share = F.sum(observed).over(hour_window) / F.sum("zone_total").over(
        hour_window
    )
    shrinkage = F.least(
        F.try_divide("zone_total", F.sum((observed - expected) ** 2).over(zone_window)),
        F.lit(1.0),
    )
    history_weeks = F.floor(
        ((week_start - history_start).days * 24 + F.col("hours_ahead")) / HOURS_PER_WEEK
    )
    return (
        grid.withColumn("zone_total", F.sum(observed).over(zone_window))
        .filter(F.col("zone_total") > 0)
        .withColumn("typical", F.col("zone_total") * city_share)
        .select(
            "pulocationid",
            (cutoff + minutes(HOUR) * F.col("hours_ahead")).alias("hour_start"),
            "actual_trips",
            (
                (observed + shrinkage * (expected - observed))
                / F.greatest(history_weeks, F.lit(1))
            ).alias("forecast_trips"),
        )
    )
