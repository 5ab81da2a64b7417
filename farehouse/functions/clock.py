"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``date_format`` convert timezone-naive values through the session time zone,
which shifts them around DST transitions. The functions here avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.functions.columns import as_column

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Time slot widths, in minutes.
MINUTE = 1
QUARTER_HOUR = 15
HOUR = 60
DAY = 24 * HOUR

HOURS_PER_WEEK = 168
MICROS_PER_MINUTE = 60_000_000

EPOCH = datetime(1970, 1, 1)

_MICROSECOND = "INTERVAL '0.000001' SECOND"


def wall_clock(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would interpret the value in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def trip_duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Count the minute boundaries crossed: 10:00:59 to 10:01:00 is 1, and 10:00:01 to 10:00:59 is 0."""
    # Truncating both timestamps to the minute leaves a multiple of 60, apart from fractional seconds.
    aligned_seconds = (
        (as_column(end) - as_column(start)).cast("long")
        + F.second(start)
        - F.second(end)
    )
    return F.rint(aligned_seconds / 60).cast("long")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def minutes(count: int) -> Column:
    """Build an interval of ``count`` minutes to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL '{count}' MINUTE")


def slot_number(timestamp: Column | str, width_minutes: int) -> Column:
    """Return the index of the fixed-width time slot containing ``timestamp``, counted from the Unix epoch."""
    # The cast truncates towards zero, so measure from an instant before any record to keep the interval positive.
    epoch_seconds = (as_column(timestamp) - wall_clock(datetime.min)).cast("long") - (
        EPOCH - datetime.min
    ).total_seconds()
    return F.floor(epoch_seconds / (60 * width_minutes))


def slot_start(slot_index: Column | str, width_minutes: int) -> Column:
    """Return the start timestamp of a slot indexed by :func:`slot_number`."""
    return wall_clock(EPOCH) + minutes(width_minutes) * as_column(slot_index)


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a wall-clock timestamp to epoch microseconds, which makes arithmetic much cheaper."""
    return F.call_function(
        "div", as_column(timestamp) - wall_clock(EPOCH), F.expr(_MICROSECOND)
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a wall-clock timestamp; the inverse of :func:`epoch_micros`."""
    return wall_clock(EPOCH) + F.expr(_MICROSECOND) * micros


def day_name(date: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(date))


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.weekday(date) >= DAY_NAMES.index("Saturday")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a wall-clock timestamp or date to the first day of its month."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def file_month_start() -> Column:
    """Return the first day of the month of the row's source file."""
    return F.make_date("file_year", "file_month", F.lit(1))


def pickup_calendar_parts(pickup_at: Column | str) -> dict[str, Column]:
    """Return the pickup date, hour (0 to 23) and weekday name as a mapping for ``withColumns``."""
    date = as_column(pickup_at).cast("date")
    return {
        "pickup_date": date,
        "pickup_hour": F.hour(pickup_at).cast("long"),
        "pickup_day_name": day_name(date),
    }
