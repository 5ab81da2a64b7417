"""Audits of distribution drift, demand surges and daylight saving time (DST) transitions."""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import (
    HOUR,
    HOURS_PER_WEEK,
    elapsed_seconds,
    file_month_start,
    minutes,
    slot_number,
    slot_start,
    wall_clock,
)
from farehouse.functions.columns import any_of, zero_if_null
from farehouse.operators.combine import densify, explode_variants
from farehouse.operators.services import ROUTE_KEYS, normalize_time_columns
from farehouse.sources.months import FILE_MONTH

BINS = 20
BIN_WIDTHS = {"trip_distance": 1, "total_amount": 5, "duration_minutes": 5}

HISTORY_WEEKS = 4


class ClockChange(NamedTuple):
    """A DST transition that moves clocks one hour in ``direction`` at wall-clock time ``at``."""

    direction: Literal["forward", "back"]
    at: datetime


CLOCK_CHANGES = (
    ClockChange("back", datetime(2023, 11, 5, 2)),
    ClockChange("forward", datetime(2024, 3, 10, 2)),
)


def compute_distribution_drift(trips: DataFrame) -> DataFrame:
    """Compute each file's month-over-month population stability index (PSI) for distance, total amount and duration.

    The last bin is open-ended. Add-one smoothing gives empty bins a non-zero share.
    """
    binned = explode_variants(
        {
            "measure": F.lit(measure),
            "bin": F.least(F.floor(F.col(measure) / width), F.lit(BINS - 1)),
        }
        for measure, width in BIN_WIDTHS.items()
    )
    counts = (
        trips.select(*FILE_MONTH, binned).groupBy(*FILE_MONTH, "measure", "bin").count()
    )
    histogram_keys = [*FILE_MONTH, "measure"]
    bins = (
        densify(counts, histogram_keys, "bin", F.sequence(F.lit(0), F.lit(BINS - 1)))
        .withColumns(
            {
                "month": file_month_start(),
                "trips": F.sum("count").over(Window.partitionBy(*histogram_keys)),
            }
        )
        .withColumn("share", (zero_if_null("count") + 1) / (F.col("trips") + BINS))
    )
    previous = F.lag(F.struct("month", "trips", "share")).over(
        Window.partitionBy("measure", "bin").orderBy("month")
    )
    current_share = F.col("share")
    previous_share = F.col("previous.share")
    return (
        bins.withColumn("previous", previous)
        .filter(F.add_months("previous.month", 1) == F.col("month"))
        .groupBy(
            *histogram_keys, "trips", F.col("previous.trips").alias("previous_trips")
        )
        .agg(
            F.sum(
                (current_share - previous_share) * F.log(current_share / previous_share)
            ).alias("psi")
        )
    )


def detect_demand_surges(
    trips: DataFrame, history_start: Column, threshold: float = 4
) -> DataFrame:
    """Find zone-hours with pickups over ``threshold`` Poisson standard deviations above the trailing four-week mean.

    The first four weeks from the ``history_start`` date are excluded because they have insufficient history.
    """
    hour = slot_number("pickup_at", HOUR).alias("hour")
    hourly = trips.groupBy("pulocationid", hour).agg(F.count("*").alias("trips"))
    history_hours = HISTORY_WEEKS * HOURS_PER_WEEK
    hour_of_week_window = Window.partitionBy(
        "pulocationid", F.pmod("hour", F.lit(HOURS_PER_WEEK))
    ).orderBy("hour")
    expected = (
        zero_if_null(
            F.sum("trips").over(hour_of_week_window.rangeBetween(-history_hours, -1))
        )
        / HISTORY_WEEKS
    )
    score = (F.col("trips") - F.col("expected_trips")) / F.sqrt(
        F.col("expected_trips") + 1
    )
    return (
        hourly.withColumns(
            {"hour_start": slot_start("hour", HOUR), "expected_trips": expected}
        )
        .select(
            "pulocationid",
            "hour_start",
            "trips",
            "expected_trips",
            score.alias("score"),
        )
        .filter(F.col("score") > threshold)
        .filter(
            F.col("hour_start").cast("date")
            >= F.date_add(history_start, HISTORY_WEEKS * 7)
        )
    )


def find_trips_spanning_clock_changes(
    bronze: DataFrame, changes: Sequence[ClockChange] = CLOCK_CHANGES
) -> DataFrame:
    """Return trips, valid or not, whose wall-clock duration is off by an hour, one row per DST transition spanned."""
    change_variants = (
        {
            "change": F.lit(change.direction),
            "correction": F.lit(-3600 if change.direction == "forward" else 3600),
            "spans": _spans_clock_change(change),
        }
        for change in changes
    )
    trips = (
        normalize_time_columns(bronze)
        .select("pickup_at", "dropoff_at", *ROUTE_KEYS)
        .filter(any_of(map(_spans_clock_change, changes)))
    )
    wall_seconds = F.floor(elapsed_seconds("pickup_at", "dropoff_at"))
    return (
        trips.select("*", explode_variants(change_variants))
        .filter("spans")
        .withColumns(
            {
                "wall_seconds": wall_seconds,
                "true_seconds": wall_seconds + F.col("correction"),
            }
        )
        .drop("correction", "spans")
    )


def _spans_clock_change(change: ClockChange) -> Column:
    pickup = F.col("pickup_at")
    dropoff = F.col("dropoff_at")
    change_at = wall_clock(change.at)
    if change.direction == "forward":
        return (pickup < change_at) & (dropoff >= change_at + minutes(HOUR))
    # The hour before the transition occurs twice. A trip within it is only known to span it if dropoff < pickup.
    repeated_hour_start = change_at - minutes(HOUR)
    has_negative_duration = (
        (dropoff >= repeated_hour_start) & (dropoff < pickup) & (pickup < change_at)
    )
    return (
        (pickup < repeated_hour_start) & (dropoff >= change_at)
    ) | has_negative_duration
