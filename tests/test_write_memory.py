"""Tests that month-partitioned writes do not buffer all of a task's rows in memory."""

import pytest
from pyspark.sql import functions as F

from farehouse.catalog import named_queries
from farehouse.operators.silver import clean_trips
from farehouse.plans import build
from farehouse.session import MAX_OPEN_FILES, MAX_OPEN_FILES_KEY, unsorted_writes
from farehouse.sources.months import FILE_MONTH
from tests.events import get_peak_task_memory, recorded_events, check_writes_sorted_by
from tests.rows import make_trip, values, yellow

JOBS = [
    "reload_and_rebuild",
    "build_warehouse",
    "export_quality_report",
    "incremental_silver_append",
    "late_file_reconciliation",
    "run_quality_gates",
    "scheduled_monthly_run",
    "quarantine_replay",
    "stale_mart_rows",
]


def make_interleaved_month_trips(spark, num_rows: int, num_months: int):
    """Generate trips one second apart in a single partition, assigning file months round-robin."""
    timestamp_cols = {
        name: F.expr(f"{name} + INTERVAL 1 SECOND * id")
        for name in make_trip()
        if name.endswith("_datetime")
    }
    month_idx = F.col("id") % num_months
    partition_cols = {
        "file_year": (2020 + month_idx / 12).cast("int"),
        "file_month": (1 + month_idx % 12).cast("int"),
    }
    trips_df = yellow(spark, [make_trip()]).withColumn(
        "id", F.explode(F.sequence(F.lit(1), F.lit(num_rows)))
    )
    return trips_df.withColumns(timestamp_cols | partition_cols).drop("id")


def test_landing_peak_memory_does_not_grow_with_row_count(spark, lake, tmp_path):
    peak_memory = []
    for num_rows in (20_000, 200_000):
        with recorded_events(spark, tmp_path) as events:
            lake.raw.land_months(
                make_interleaved_month_trips(spark, num_rows, 6), "yellow", force=True
            )
        peak_memory.append(get_peak_task_memory(events))
        assert lake.raw.read("yellow").count() == num_rows
    assert peak_memory[1] <= peak_memory[0]


def test_partitioned_write_uses_no_more_memory_than_key_generation(
    spark, warehouse, tmp_path
):
    clean_df = clean_trips(make_interleaved_month_trips(spark, 60_000, 6), FILE_MONTH)
    with recorded_events(spark, tmp_path) as baseline_events:
        clean_df.write.format("noop").mode("overwrite").save()
    with recorded_events(spark, tmp_path) as write_events:
        stored_df = build.write_initial_load(warehouse, build.CLEAN, clean_df)
    assert get_peak_task_memory(write_events) <= get_peak_task_memory(baseline_events)
    assert values(stored_df, "trip_sk", "file_month") == [
        (key, 1 + key % 6) for key in range(1, 60_001)
    ]


def test_landing_writes_one_file_per_month_when_open_file_limit_is_exceeded(
    spark, lake
):
    trips_df = make_interleaved_month_trips(spark, 1000, MAX_OPEN_FILES + 5)
    assert len(lake.raw.land_months(trips_df, "yellow")) == MAX_OPEN_FILES + 5
    landed_df = lake.raw.read("yellow")
    assert values(landed_df) == values(trips_df)
    assert len(landed_df.inputFiles()) == MAX_OPEN_FILES + 5


def test_unsorted_writes_restores_config_after_last_overlapping_write_exits(spark):
    session = spark.newSession()
    first_context = unsorted_writes(session)
    first_context.__enter__()
    with pytest.raises(OSError, match="disk full"), unsorted_writes(session):
        first_context.__exit__(None, None, None)
        assert session.conf.get(MAX_OPEN_FILES_KEY) == str(MAX_OPEN_FILES)
        raise OSError("disk full")
    assert session.conf.get(MAX_OPEN_FILES_KEY, None) is None


@pytest.mark.parametrize("limit", ["0", "3"])
def test_unsorted_writes_preserves_configured_open_file_limit(spark, limit):
    session = spark.newSession()
    session.conf.set(MAX_OPEN_FILES_KEY, limit)
    with unsorted_writes(session):
        assert session.conf.get(MAX_OPEN_FILES_KEY) == limit
    assert session.conf.get(MAX_OPEN_FILES_KEY) == limit


@pytest.mark.parametrize("job", JOBS)
def test_job_writes_do_not_sort_by_month(spark, awkward_dir, tmp_path, job):
    with recorded_events(spark, tmp_path) as events:
        named_queries()[job](spark, awkward_dir)
    assert set(check_writes_sorted_by(events, "file_month")) == {False}
