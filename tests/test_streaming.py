"""Tests for streaming job restarts, late-arriving files and replay of uncommitted batches."""

from datetime import date

import pytest

from farehouse.operators import joins
from farehouse.operators.services import ROUTE_KEYS
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.months import Month
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming import corrections, records, totals
from farehouse.streaming.corrections import MonthCorrectionJob
from farehouse.streaming.history import TripHistoryTable
from farehouse.streaming.job import (
    STATE_PARTITIONS,
    MonthReplacedError,
    StreamJob,
    read_trip_stream,
)
from tests.rows import SimulatedCrash, crashing, make_trip, values, yellow


def land_and_process(
    lake: Lakehouse, job: StreamJob, month: int, trips: list[dict]
) -> None:
    lake.raw.land_months(
        yellow(lake.spark, [record | {"file_month": month} for record in trips]),
        "yellow",
    )
    job.catch_up(read_trip_stream(lake.raw, files_per_batch=1))


def land_and_process_with_replay(
    lake: Lakehouse, job: StreamJob, month: int, trips: list[dict]
) -> None:
    """Simulate a crash after the batch is written but before Spark commits it, then restart to replay it."""
    original_each_batch = StreamJob.each_batch

    def each_batch_with_crash(self, stream_df, table, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise SimulatedCrash("killed on purpose")

        return original_each_batch(self, stream_df, table, write_and_crash)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="killed on purpose"
    ):
        patch.setattr(StreamJob, "each_batch", each_batch_with_crash)
        land_and_process(lake, job, month, trips)
    job.catch_up(read_trip_stream(lake.raw, files_per_batch=1))


def test_validation_is_idempotent_on_replay(lake):
    job = records.ValidationJob(lake.warehouse)
    land_and_process(lake, job, 1, [make_trip()])
    land_and_process_with_replay(
        lake, job, 2, [make_trip(), make_trip(None, fare_amount=-1)]
    )
    expected = [(1, "clean", 1), (2, "clean", 1), (2, "rejected", 1)]
    assert values(job.result(), "file_month", "outcome", "row_count") == expected
    assert values(lake.warehouse.read(job.rejected_table), "rejection_reason") == [
        "missing_pickup_at; invalid_fare"
    ]


def test_running_totals_are_idempotent_on_replay_and_preserve_unchanged_rows(lake):
    job = totals.ZoneRevenueJob(lake.warehouse, lake.zones())
    land_and_process(lake, job, 1, [make_trip(), make_trip(pulocationid=2)])
    land_and_process_with_replay(lake, job, 2, [make_trip(total_amount=20.01)])
    assert values(job.result(), "pickup_zone", "trips", "avg_ticket") == [
        ("Harbour", 1, 10.0),
        ("Midtown", 2, 15.01),
    ]


def test_replayed_batch_is_not_deduplicated_against_itself(lake):
    job = records.DeduplicationJob(lake.warehouse)
    land_and_process(
        lake, job, 1, [make_trip(), make_trip(), make_trip(None, tip_amount=0.0)]
    )
    land_and_process_with_replay(
        lake,
        job,
        2,
        [make_trip(), make_trip(None, tip_amount=-0.0), make_trip(tip_amount=3)],
    )
    assert values(job.result(), "tip_amount") == [0, 2, 3]


def test_history_lookup_row_count_does_not_grow_with_history_size(spark, warehouse):
    history = TripHistoryTable(warehouse, "live.seen", "pickup_at")
    pickup_expr = "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 1 MINUTE * (id * 7919 % 40000) AS pickup_at"
    lookup_counts = []
    for batch_id in range(20):
        # Each batch spans the whole month and duplicates three rows from the previous batch.
        ids_df = spark.range(100 * batch_id, 100 * batch_id + 103, numPartitions=1)
        batch_df = ids_df.selectExpr(
            pickup_expr, *(f"1 AS {route_key}" for route_key in ROUTE_KEYS)
        )
        lookup_counts.append(history.related(batch_df, batch_id).count())
        history.add(batch_df, batch_id)
    assert lookup_counts == [0] + [3] * 19


def test_append_only_job_rejects_overwritten_month(lake):
    job = totals.HourlyDemandJob(lake.warehouse)
    land_and_process(lake, job, 1, [make_trip()] * 3)
    lake.raw.land_months(yellow(lake.spark, [make_trip()] * 3), "yellow", force=True)
    with pytest.raises(MonthReplacedError, match="2024-01"):
        land_and_process(lake, job, 2, [make_trip()])
    assert values(job.result(), "trips") == [3]


def test_month_correction_retracts_old_rows_across_batches_and_after_crash(lake):
    job = MonthCorrectionJob(lake.warehouse, lake.raw)
    lake.raw.land_months(
        yellow(
            lake.spark,
            [make_trip(), make_trip(None), make_trip("2024-02-01", file_month=2)],
        ),
        "yellow",
    )
    job.catch_up(files_per_batch=1)
    corrected_df = yellow(
        lake.spark,
        [make_trip(total_amount=11, passenger_count=1.5)],
        passenger_count="double",
    )
    lake.raw.land_months(corrected_df.union(corrected_df), "yellow", force=True)
    lake.raw.land_months(
        yellow(lake.spark, [make_trip(fare_amount=-1, file_month=2)]),
        "yellow",
        force=True,
    )
    with crashing(Warehouse, "replace"):
        job.catch_up(files_per_batch=1)
    job.catch_up(files_per_batch=1)

    assert values(job.result()) == [
        (date(2024, 1, 15), 2, 22, 1, 10),
        (date(2024, 2, 1), 0, 0, 1, 10),
    ]
    assert (
        values(
            lake.warehouse.read(corrections.CLEAN_TABLE), "passenger_count", "edition"
        )
        == [(2, 1)] * 2
    )
    assert values(
        lake.warehouse.read(corrections.REJECTED_TABLE),
        "file_month",
        "rejection_reason",
    ) == [(2, "invalid_fare")]


@pytest.mark.parametrize("filter_words", [1, joins.FILTER_WORDS])
def test_late_duplicates_are_removed_regardless_of_history_filter_size(
    lake, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    job = records.DeduplicationJob(lake.warehouse)
    initial_trips = [
        make_trip(),
        make_trip("2023-12-01"),
        make_trip(None),
        make_trip(pulocationid=None),
    ]
    land_and_process(lake, job, 1, initial_trips)
    land_and_process(
        lake,
        job,
        2,
        [*initial_trips, make_trip(tip_amount=3), *[make_trip("2024-02-01")] * 5],
    )
    assert job.result().count() == 6


def test_refund_arriving_before_charge_is_matched(lake):
    job = records.RefundMatchingJob(lake.warehouse)
    land_and_process(
        lake,
        job,
        1,
        [make_trip(total_amount=-10), make_trip(total_amount=-10, vendorid=None)],
    )
    assert job.result().isEmpty()
    land_and_process_with_replay(
        lake, job, 2, [make_trip(), make_trip(), make_trip(vendorid=None)]
    )
    land_and_process(
        lake,
        job,
        3,
        [make_trip(), make_trip(total_amount=-10), make_trip(total_amount=-4)],
    )
    assert values(job.result(), "refunded", "is_full") == [(4, False), (10, True)]


def test_late_trip_merges_two_sessions(lake):
    job = totals.ZoneSessionizationJob(lake.warehouse)
    land_and_process(
        lake,
        job,
        1,
        [
            make_trip("2024-01-15 10:00"),
            make_trip("2024-01-15 10:30"),
            make_trip("2024-01-15 10:45:01"),
        ],
    )
    assert values(job.result(), "trips") == [1, 1, 1]
    land_and_process(lake, job, 6, [make_trip("2024-01-15 10:15")])
    assert values(job.result(), "trips") == [1, 3]


def test_stream_start_month_skips_older_files_with_different_schema(lake):
    lake.raw.land_months(
        yellow(lake.spark, [make_trip(passenger_count=1.5)], passenger_count="double"),
        "yellow",
    )
    lake.raw.land_months(yellow(lake.spark, [make_trip(file_month=2)]), "yellow")
    job = records.ValidationJob(lake.warehouse)
    job.catch_up(read_trip_stream(lake.raw, files_per_batch=10, since=Month(2024, 2)))
    assert values(job.result(), "file_month", "row_count") == [(2, 1)]


def test_aggregation_limits_state_partitions_and_preserves_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 400)
    lake = Lakehouse.under(session, str(tmp_path))
    land_and_process(lake, totals.HourlyDemandJob(lake.warehouse), 1, [make_trip()])
    assert len(list(tmp_path.rglob("1.delta"))) == STATE_PARTITIONS
    assert session.conf.get("spark.sql.shuffle.partitions") == "400"


def test_quality_alert_clears_when_acceptance_rate_recovers(lake):
    job = totals.QualityAlertsJob(lake.warehouse)
    land_and_process(lake, job, 1, [make_trip(fare_amount=-1), *[make_trip()] * 9])
    assert values(job.result(), "acceptance_rate_pct", "is_alert") == [(90, True)]
    land_and_process(lake, job, 2, [make_trip()] * 10)
    assert values(job.result(), "acceptance_rate_pct", "is_alert") == [(95, False)]


def test_late_trips_do_not_change_closed_day_totals(lake):
    job = totals.LateTripRoutingJob(lake.warehouse)
    boundary_trips = [make_trip("2024-01-24 23:59"), make_trip("2024-01-25")]
    land_and_process(lake, job, 1, boundary_trips)
    land_and_process_with_replay(lake, job, 2, boundary_trips)
    expected = [
        (date(2024, 1, 24), 1, 10.0, 1, 10.0),
        (date(2024, 1, 25), 2, 20.0, 0, 0.0),
    ]
    assert values(job.result()) == expected
