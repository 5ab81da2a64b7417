"""Streaming jobs that maintain running aggregates. A late-arriving trip updates the aggregate row for its key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.amounts import exact_sum, round_money
from farehouse.functions.clock import (
    QUARTER_HOUR,
    file_month_start,
    minutes,
    slot_number,
)
from farehouse.operators import marts
from farehouse.operators.combine import join_aggregates
from farehouse.operators.contract import YELLOW_CONTRACT, is_accepted
from farehouse.operators.enrich import join_zone
from farehouse.operators.services import accepted_cab_trips
from farehouse.operators.silver import AIRPORT_ZONES, curate_trips
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.job import STATE_PARTITIONS, StreamingAggregationJob, StreamJob


class HourlyDemandJob(StreamingAggregationJob):
    """Maintains the hourly demand mart."""

    table = "live.mart_hourly_demand"
    keys = marts.HOURLY_KEYS

    def totals(self, trips_df: DataFrame) -> DataFrame:
        return marts.hourly_demand(curate_trips(trips_df))


class ZoneRevenueJob(StreamingAggregationJob):
    """Maintains the zone revenue mart. The zone lookup must not change for the lifetime of the checkpoint."""

    table = "live.mart_zone_revenue"
    keys = marts.ZONE_KEYS

    def __init__(self, warehouse: Warehouse, zones: DataFrame):
        super().__init__(warehouse)
        self.zones = zones

    def totals(self, trips_df: DataFrame) -> DataFrame:
        return marts.enriched_zone_revenue(
            join_zone(
                accepted_cab_trips(trips_df), self.zones, "pulocationid", "pickup"
            )
        )


class AirportWindowsJob(StreamingAggregationJob):
    """Aggregates pickups per airport over one-hour windows that slide every 15 minutes."""

    table = "live.airport_windows"
    keys = ("airport_id", "window_start")

    def totals(self, trips_df: DataFrame) -> DataFrame:
        return (
            accepted_cab_trips(trips_df)
            .filter(F.col("pulocationid").isin(*AIRPORT_ZONES))
            .groupBy("pulocationid", F.window("pickup_at", "60 minutes", "15 minutes"))
            .agg(
                *marts.trip_and_revenue_aggs(),
                F.sum("passenger_count").alias("passengers")
            )
            .select(
                "pulocationid",
                "window.start",
                "window.end",
                "trips",
                "passengers",
                round_money("revenue"),
            )
            .toDF(
                "airport_id",
                "window_start",
                "window_end",
                "trips",
                "passengers",
                "gross_revenue",
            )
        )


class QualityAlertsJob(StreamingAggregationJob):
    """Tracks each vendor's daily acceptance rate. An alert is active below 95% and clears when the rate recovers."""

    table = "live.vendor_quality"
    keys = ("vendorid", "pickup_date")
    min_rows = 10
    tolerated_one_in = 20

    def totals(self, trips_df: DataFrame) -> DataFrame:
        raw_count = F.count("*")
        rejected_count = F.count_if(~is_accepted(YELLOW_CONTRACT.rules()))
        return trips_df.groupBy(
            "vendorid", F.col(YELLOW_CONTRACT.pickup).cast("date").alias("pickup_date")
        ).agg(
            raw_count.alias("raw_rows"),
            rejected_count.alias("rejected_rows"),
            (100 * (raw_count - rejected_count) / raw_count).alias(
                "acceptance_rate_pct"
            ),
            (
                (raw_count >= self.min_rows)
                & (rejected_count * self.tolerated_one_in > raw_count)
            ).alias("is_alert"),
        )


class ZoneSessionizationJob(StreamJob):
    """Sessionizes pickups per zone, starting a new session after a gap of more than 15 minutes.

    Each batch writes its own partial sessions per zone and day. On read, these are merged across batches by day, and
    only sessions near midnight are then merged across days. Unlike a session window, this avoids skew by spreading
    a hot zone over all tasks, and needs no retraction when a late trip bridges two sessions.
    """

    table = "live.zone_stretches"

    def sinks(self, trips_df: DataFrame) -> list[DataStreamWriter]:
        return [self.each_batch(trips_df, self.table, self.store)]

    def store(self, trips_df: DataFrame, batch_id: int) -> None:
        by_slot = accepted_cab_trips(trips_df).groupBy(
            "pulocationid", slot_number("pickup_at", QUARTER_HOUR)
        )
        bounds = F.min("pickup_at").alias("first"), F.max("pickup_at").alias("last")
        sessions_df = _merge_adjacent_sessions(
            by_slot.agg(*bounds, *marts.trip_and_revenue_aggs()),
            F.col("first").cast("date"),
        )
        self.warehouse.replace_partition(
            self.table, sessions_df, {"batch_id": batch_id}
        )

    def result(self) -> DataFrame:
        # Rows starting in the same 15-minute slot share a session, so this leaves at most 96 rows per zone and day.
        merged_df = _merge_sessions(
            self.warehouse.read(self.table), slot_number("first", QUARTER_HOUR)
        )
        day = F.col("first").cast("date")
        max_gap = minutes(QUARTER_HOUR)
        within_day = (F.col("first") - max_gap).cast("date") == (
            F.col("last") + max_gap
        ).cast("date")
        sessions_df = _merge_adjacent_sessions(
            _merge_adjacent_sessions(merged_df, day), F.when(within_day, day)
        )
        return sessions_df.withColumn("revenue", round_money("revenue")).toDF(
            "pulocationid",
            "first_pickup_at",
            "last_pickup_at",
            "trips",
            "gross_revenue",
        )


class LateTripRoutingJob(StreamJob):
    """Maintains daily revenue that is final once a day is closed. Trips reported later are routed to a side table.

    A file may still update the ``grace_days`` days before its month. Lateness therefore depends only on the row, not
    on file arrival order.
    """

    totals_table = "live.daily_revenue"
    late_table = "live.late_trips"
    grace_days = 7
    max_partitions = STATE_PARTITIONS

    def sinks(self, trips_df: DataFrame) -> list[DataStreamWriter]:
        accepted_df = accepted_cab_trips(trips_df)
        is_late = F.col("pickup_date") < F.date_sub(file_month_start(), self.grace_days)
        on_time_df = _aggregate_daily_revenue(
            accepted_df.filter(~is_late), "trips", "gross_revenue"
        )
        return [
            self.upserting(on_time_df, self.totals_table, ["pickup_date"]),
            self.appending(accepted_df.filter(is_late), self.late_table),
        ]

    def result(self) -> DataFrame:
        late_df = _aggregate_daily_revenue(
            self.warehouse.read(self.late_table), "late_trips", "late_revenue"
        )
        return join_aggregates(
            [self.warehouse.read(self.totals_table), late_df], ["pickup_date"]
        ).fillna(0)


def _merge_sessions(sessions_df: DataFrame, *keys: Column | str) -> DataFrame:
    bounds = F.min("first").alias("first"), F.max("last").alias("last")
    totals = F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")
    merged_df = sessions_df.groupBy("pulocationid", *keys).agg(*bounds, *totals)
    return merged_df.select("pulocationid", "first", "last", "trips", "revenue")


def _merge_adjacent_sessions(
    sessions_df: DataFrame, partition_key: Column
) -> DataFrame:
    """Merge sessions that are at most 15 minutes apart within each zone and ``partition_key``."""
    window = Window.partitionBy("pulocationid", "part").orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = sessions_df.withColumn("part", partition_key).withColumn(
        "lull", F.col("first") - max_previous_end
    )
    session_id = F.count_if(F.col("lull") > minutes(QUARTER_HOUR)).over(window)
    return _merge_sessions(gaps_df.withColumn("spell", session_id), "part", "spell")


def _aggregate_daily_revenue(
    trips_df: DataFrame, count_col: str, revenue_col: str
) -> DataFrame:
    revenue = round_money(exact_sum("total_amount"))
    return trips_df.groupBy("pickup_date").agg(
        F.count("*").alias(count_col), revenue.alias(revenue_col)
    )
