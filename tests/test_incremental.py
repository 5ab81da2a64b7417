"""Idempotency and crash recovery tests for jobs that modify stored tables."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from farehouse.operators.contract import YELLOW_CONTRACT
from farehouse.plans import build, housekeeping, loads, lookup, merge, quality
from farehouse.session import create_local_df
from farehouse.sources.warehouse import Warehouse
from tests.rows import crashing, make_trip, values, yellow, zones

RELAXED_CONTRACT = replace(YELLOW_CONTRACT, min_miles=0, max_minutes=720)
# One valid trip, one that passes only the relaxed contract, and one that fails both contracts.
REPLAYABLE_TRIPS = [
    make_trip(),
    make_trip(trip_distance=0),
    make_trip(dropoff=800, trip_distance=0),
]


def match_write_to(table: str):
    return lambda _, name, *args, **kwargs: name == table


def test_backfill_reprocesses_only_uncommitted_months(spark, warehouse):
    bronze_df = yellow(
        spark,
        [
            make_trip(),
            make_trip(file_month=2),
            make_trip(None, file_month=2),
            make_trip(None, file_month=3),
        ],
    )
    loads.backfill(warehouse, bronze_df, max_months=1)
    january_files = warehouse.read(build.CLEAN).inputFiles()
    with crashing(Warehouse, "replace_partition", match_write_to(loads.LOAD_LOG)):
        loads.backfill(warehouse, bronze_df)

    for _ in range(2):
        log_df = loads.backfill(warehouse, bronze_df)
        assert values(log_df, "file_month", "attempt", "gross_revenue") == [
            (1, 1, 10.0),
            (2, 3, 10.0),
            (3, 3, None),
        ]
    assert set(january_files) < set(warehouse.read(build.CLEAN).inputFiles())
    assert values(warehouse.read(build.CLEAN), "trip_sk") == [1, 2]
    assert (
        values(loads.reconcile_months(warehouse, bronze_df), "status") == ["PASS"] * 3
    )


def test_append_after_crashed_backfill_does_not_duplicate_uncommitted_months(
    spark, warehouse
):
    bronze_df = yellow(
        spark,
        [
            make_trip(pickup, file_month=month)
            for month in (1, 2, 3)
            for pickup in ("2024-01-15", None)
        ],
    )
    with crashing(Warehouse, "replace_partition", match_write_to(loads.LOAD_LOG)):
        loads.backfill(warehouse, bronze_df)
    assert len(loads.append_new_months(warehouse, bronze_df)) == 3
    assert values(warehouse.read(build.CLEAN), "trip_sk", "load_no") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert (
        values(loads.reconcile_months(warehouse, bronze_df), "status") == ["PASS"] * 3
    )


def test_load_log_has_one_file_per_load_and_survives_corrupt_attempt_counter(
    spark, warehouse
):
    bronze_df = yellow(spark, [make_trip(file_month=month) for month in range(1, 6)])
    loads.backfill(warehouse, bronze_df, max_months=2)
    warehouse.write_tag(build.CLEAN, "attempts", "")
    loads.append_new_months(warehouse, bronze_df)
    assert values(warehouse.read(build.CLEAN), "trip_sk", "load_no") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (5, 3),
    ]
    assert len(warehouse.read(loads.LOAD_LOG).inputFiles()) == 3


def test_replay_retry_after_crash_moves_rows_exactly_once_and_updates_rejection_reasons(
    spark, warehouse
):
    build.build_silver(warehouse, yellow(spark, REPLAYABLE_TRIPS))
    with crashing(Warehouse, "replace_partition", match_write_to(loads.LOAD_LOG)):
        loads.replay_quarantine(warehouse, RELAXED_CONTRACT)

    assert values(loads.replay_quarantine(warehouse, RELAXED_CONTRACT)) == [
        (2024, 1, 1, 2, 1, 10.0, 2, 1)
    ]
    assert values(loads.replay_quarantine(warehouse, RELAXED_CONTRACT)) == [
        (2024, 1, 2, 1, 0, 0.0, 2, 1)
    ]
    assert values(warehouse.read(build.REJECTED), "rejection_reason") == [
        "duration_over_720_minutes"
    ]


@pytest.mark.parametrize(
    ("method", "table", "keys", "rejected"),
    [
        ("replace_partition", loads.LOAD_LOG, [1, 2], 2),
        ("_save_schema", build.REJECTED, [1, 2, 3], 1),
    ],
    ids=["before it is logged", "while it rewrites the quarantine"],
)
def test_next_job_rolls_back_or_completes_crashed_replay(
    spark, warehouse, method, table, keys, rejected
):
    build.build_silver(warehouse, yellow(spark, REPLAYABLE_TRIPS))
    with crashing(Warehouse, method, match_write_to(table)):
        loads.replay_quarantine(warehouse, RELAXED_CONTRACT)
    for _ in range(2):
        loads.append_new_months(warehouse, yellow(spark, [make_trip(file_month=2)]))
    assert values(warehouse.read(build.CLEAN), "trip_sk") == keys
    assert warehouse.read(build.REJECTED).count() == rejected


def test_replay_handles_schema_drift_across_quarantined_months(spark, warehouse):
    loads.backfill(warehouse, yellow(spark, [make_trip(trip_distance=0)]))
    drifted_df = yellow(
        spark,
        [make_trip(trip_distance=0, file_month=2, passenger_count=2.7)],
        passenger_count="double",
    )
    loads.backfill(warehouse, drifted_df)
    loads.replay_quarantine(warehouse, replace(YELLOW_CONTRACT, min_miles=0))
    assert values(warehouse.read(build.CLEAN), "passenger_count") == [1, 3]


def test_append_preserves_existing_keys_and_ignores_uncommitted_load(spark, warehouse):
    loads.append_new_months(warehouse, yellow(spark, [make_trip(), make_trip(None)]))
    first_load_files = warehouse.read(build.CLEAN).inputFiles()
    late_records = [
        make_trip("2024-01-16"),
        make_trip("2023-06-01", file_month=2),
        make_trip(None, file_month=2, passenger_count=2.5),
    ]
    late_df = yellow(spark, late_records, passenger_count="double")
    with crashing(Warehouse, "replace_partition", match_write_to(loads.LOAD_LOG)):
        loads.append_new_months(warehouse, late_df)
    assert loads.read_committed_trips(warehouse).count() == 1

    assert loads.append_new_months(warehouse, late_df) == [(2024, 2)]
    assert loads.append_new_months(warehouse, late_df) == []
    keys = values(
        loads.read_committed_trips(warehouse), "trip_sk", "load_no", "pickup_date"
    )
    assert keys == [(1, 1, date(2024, 1, 15)), (2, 2, date(2023, 6, 1))]
    assert set(first_load_files) < set(warehouse.read(build.CLEAN).inputFiles())
    assert values(warehouse.read(build.REJECTED), "passenger_count") == [1.0, 2.5]


def test_append_extends_full_build_and_rebuild_resets_keys(spark, lake):
    def land_and_append(month: int) -> list:
        lake.raw.land_months(
            yellow(spark, [make_trip("2023-12-31", file_month=month)]), "yellow"
        )
        return loads.append_new_months(lake.warehouse, lake.raw.read("yellow"))

    def read_committed_keys() -> list:
        return values(
            loads.read_committed_trips(lake.warehouse),
            "trip_sk",
            "file_month",
            "load_no",
        )

    lake.raw.land_months(yellow(spark, [make_trip(), make_trip(None)]), "yellow")
    build.build(lake, export=False)
    assert land_and_append(2) == [(2024, 2)]
    assert read_committed_keys() == [(1, 1, 1), (2, 2, 2)]
    build.build_gold(lake.warehouse, *build.read_inputs(lake))
    assert quality.check(lake).first().status == "PASS"

    build.build(lake, export=False)
    assert land_and_append(3) == [(2024, 3)]
    assert read_committed_keys() == [(1, 2, 1), (2, 1, 1), (3, 3, 2)]


def test_merge_inserts_updates_and_deletes_hourly_rows_after_crash(spark, warehouse):
    def make_trip_at(hour: int, month: int, **overrides) -> dict:
        return make_trip(f"2024-01-15 {hour:02d}:00", file_month=month, **overrides)

    merge.merge_hourly(
        warehouse,
        yellow(
            spark,
            [
                make_trip_at(1, 1),
                make_trip_at(2, 1),
                make_trip_at(2, 2),
                make_trip_at(3, 2),
                make_trip_at(4, 3),
            ],
        ),
    )
    batch_df = yellow(
        spark,
        [
            make_trip_at(2, 2),
            make_trip_at(2, 2),
            make_trip_at(5, 2),
            make_trip_at(4, 3, fare_amount=-1),
        ],
    )
    with crashing(
        Warehouse,
        "_save_schema",
        match_write_to(merge.contributions_table(merge.HOURLY)),
    ):
        merge.merge_hourly(warehouse, batch_df)
    for _ in range(2):
        mart_df = merge.merge_hourly(warehouse, batch_df)
        assert values(mart_df, "pickup_hour", "trips") == [(1, 1), (2, 3), (5, 1)]


def test_lookup_release_upsert_is_idempotent(spark, warehouse):
    lines = [
        "header",
        "1,Centre,Uptown,",
        "7,Shore,Pier,Outer",
        "seven,Shore,Pier,Outer",
    ]
    lines_df = create_local_df(
        spark, enumerate(lines), "line_no bigint, line_text string"
    )
    warehouse.replace(build.ZONES, zones(spark))
    assert values(lookup.upsert_release(warehouse, lines_df), "action") == [
        "inserted",
        "kept",
        "kept",
        "updated",
    ]
    merged_rows = values(warehouse.read(build.ZONES))
    assert merged_rows[0] == (1, "Centre", "Uptown", None)
    assert values(lookup.upsert_release(warehouse, lines_df), "action") == [
        "kept",
        "kept",
        "unchanged",
        "unchanged",
    ]
    assert values(warehouse.read(build.ZONES)) == merged_rows
    assert values(warehouse.read(lookup.REJECTED_LINES)) == [(3, lines[3])]


def test_compaction_replaces_existing_partitions(spark, warehouse):
    housekeeping.compact(warehouse, yellow(spark, [make_trip("2003-05-05")]))
    bronze_df = yellow(
        spark, [make_trip(), make_trip("2023-12-31 23:59"), make_trip(file_month=2)]
    )
    assert values(
        housekeeping.compact(warehouse, bronze_df).drop("pickup_month")
    ) == values(bronze_df)
    partition_dirs = sorted(
        path.name
        for path in Path(warehouse.path(housekeeping.BY_PICKUP_MONTH)).glob(
            "pickup_month=*"
        )
    )
    assert partition_dirs == ["pickup_month=2023-12-01", "pickup_month=2024-01-01"]
