"""Fleet utilization reports: concurrent trips, net flow by zone, wait for the next pickup and pooling potential.

These reports depend on event order. Each one pre-aggregates trips by timestamp and then sorts only within short
time buckets, so a busy zone or timestamp does not skew the work onto a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum, safe_divide
from farehouse.functions.clock import (
    HOUR,
    MICROS_PER_MINUTE,
    epoch_micros,
    from_epoch_micros,
    slot_number,
    slot_start,
)
from farehouse.functions.columns import zero_if_null, hash_prefixed_window
from farehouse.operators.combine import explode_variants
from farehouse.operators.joins import asof_join
from farehouse.operators.services import ROUTE_KEYS

SMALL_PARTY_SIZES = (1, 2)


def concurrency(trips: DataFrame) -> DataFrame:
    """Compute active trips, peak concurrency and total occupied time for each clock hour.

    A trip covers the half-open interval [pickup, dropoff). Trips are split at hour boundaries, so each hour's
    running count starts from zero and is independent of earlier hours.
    """
    start = F.col("start")
    end = F.col("end")
    event_time = F.col("at")
    hour_micros = HOUR * MICROS_PER_MINUTE

    def floor_to_hour(micros: Column) -> Column:
        return micros - F.pmod(micros, F.lit(hour_micros))

    # Emit one row for each hour the trip overlaps, plus one for its end event.
    boundaries = F.explode(
        F.sequence(
            floor_to_hour(start),
            floor_to_hour(end - 1) + hour_micros,
            F.lit(hour_micros),
        )
    )
    is_start = F.col("mark") < end
    deltas = (
        trips.select(
            epoch_micros("pickup_at").alias("start"),
            epoch_micros("dropoff_at").alias("end"),
        )
        .withColumn("mark", boundaries)
        .filter(F.col("mark") != end)
        .groupBy(F.when(is_start, F.greatest(start, "mark")).otherwise(end).alias("at"))
        .agg(
            F.sum(F.when(is_start, 1).otherwise(-1)).alias("change"),
            F.count_if(is_start).alias("starts"),
        )
        .withColumn("hour", floor_to_hour(event_time))
    )
    active_counts = deltas.withColumn(
        "under_way",
        F.sum("change").over(Window.partitionBy("hour").orderBy(event_time)),
    )
    seconds_left = (F.col("hour") + hour_micros - event_time) / 1e6
    hourly = active_counts.groupBy("hour").agg(
        from_epoch_micros(F.col("hour")).alias("hour_start"),
        F.sum("starts").alias("active_trips"),
        F.max("under_way").alias("peak_trips"),
        from_epoch_micros(F.min(F.struct(-F.col("under_way"), event_time))["at"]).alias(
            "peak_at"
        ),
        exact_sum(seconds_left, F.col("change"))
        .cast("double")
        .alias("occupied_seconds"),
    )
    return hourly.drop("hour")


def net_flow(trips: DataFrame) -> DataFrame:
    """Compute hourly dropoffs minus pickups for each zone, with a running total since midnight."""
    endpoints = explode_variants(
        [
            {
                "locationid": "pulocationid",
                "hour": slot_number("pickup_at", HOUR),
                "is_pickup": F.lit(True),
            },
            {
                "locationid": "dolocationid",
                "hour": slot_number("dropoff_at", HOUR),
                "is_pickup": F.lit(False),
            },
        ]
    )
    hourly = (
        trips.select(endpoints)
        .groupBy("locationid", "hour")
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
    )
    net_inflow = F.col("dropoffs") - F.col("pickups")
    day_window = Window.partitionBy("locationid", F.floor(F.col("hour") / 24)).orderBy(
        "hour"
    )
    return hourly.select(
        "locationid",
        slot_start("hour", HOUR).alias("hour_start"),
        "pickups",
        "dropoffs",
        net_inflow.alias("net_flow"),
        F.sum(net_inflow).over(day_window).alias("day_balance"),
    )


def wait_for_next_fare(trips: DataFrame, max_wait_minutes: int = HOUR) -> DataFrame:
    """Compute the mean wait from a dropoff to the next pickup in the same zone, by zone and hour of day.

    Only dropoffs with a later pickup within ``max_wait_minutes`` count as ``followed`` and contribute to the mean.
    """
    dropoffs = trips.groupBy(
        F.col("dolocationid").alias("locationid"), F.col("dropoff_at").alias("at")
    ).count()
    pickups = trips.select(
        F.col("pulocationid").alias("locationid"), F.col("pickup_at").alias("at")
    ).distinct()
    matched_count = F.sum(
        F.when(F.isnotnull("seconds_apart"), F.col("count")).otherwise(0)
    )
    return (
        asof_join(dropoffs, pickups, ["locationid"], "after", max_wait_minutes)
        .groupBy("locationid", F.hour("at").cast("long").alias("dropoff_hour"))
        .agg(
            F.sum("count").alias("dropoffs"),
            matched_count.alias("followed"),
            safe_divide(
                exact_sum("seconds_apart", F.col("count")), matched_count
            ).alias("avg_wait_seconds"),
        )
    )


def pooling_potential(trips: DataFrame, within_minutes: int = 5) -> DataFrame:
    """Count small-party trips that start within ``within_minutes`` of another on the same route, by pickup zone.

    Pairs are counted without a self-join: a trip's match count is the difference of two running totals. Rows near
    an hour boundary are replicated into the adjacent hour, where they count as matches but are not reported.
    """
    departures = (
        trips.filter(F.col("passenger_count").isin(*SMALL_PARTY_SIZES))
        .groupBy(*ROUTE_KEYS, epoch_micros("pickup_at").alias("at"))
        .agg(F.count("*").alias("parties"), F.sum("trip_distance").alias("miles"))
    )
    ts = F.col("at")
    parties = F.col("parties")
    tolerance = within_minutes * MICROS_PER_MINUTE

    def hour_bucket(micros: Column) -> Column:
        return F.floor(micros / (HOUR * MICROS_PER_MINUTE))

    route_window = hash_prefixed_window(*ROUTE_KEYS, "hour").orderBy(ts)
    total_through_range = F.sum(parties).over(
        route_window.rangeBetween(Window.unboundedPreceding, tolerance)
    )
    total_before_range = F.sum(parties).over(
        route_window.rangeBetween(Window.unboundedPreceding, -tolerance - 1)
    )

    is_poolable = F.col("partners") > 0
    return (
        departures.withColumn(
            "hour",
            F.explode(
                F.sequence(hour_bucket(ts - tolerance), hour_bucket(ts + tolerance))
            ),
        )
        .withColumn(
            "partners", total_through_range - zero_if_null(total_before_range) - 1
        )
        .filter(F.col("hour") == hour_bucket(ts))
        .groupBy("pulocationid")
        .agg(
            F.sum(parties).alias("candidates"),
            zero_if_null(F.sum(F.when(is_poolable, parties))).alias("poolable_trips"),
            F.expr("sum(parties * partners) div 2").alias("pairs"),
            zero_if_null(exact_sum(F.when(is_poolable, F.col("miles"))))
            .cast("double")
            .alias("poolable_miles"),
        )
    )
