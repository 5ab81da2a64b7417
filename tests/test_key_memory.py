"""Computing range boundaries for surrogate keys must not require a task to hold one row per trip in memory."""

from datetime import datetime, timedelta

import pytest

from farehouse.catalog import named_queries
from farehouse.operators.numbering import add_row_numbers_by_time
from tests import awkward
from tests.events import get_peak_task_memory, recorded_events, count_shuffled_rows
from tests.rows import make_trip, values

JOBS = [
    "build_warehouse",
    "export_quality_report",
    "incremental_silver_append",
    "late_file_reconciliation",
    "quarantine_replay",
    "run_quality_gates",
    "scheduled_monthly_run",
    "stale_mart_rows",
]
TRIP_COUNT = 20_000


def make_timestamped_df(spark, seconds_expr: str, num_rows: int):
    """Create a single-partition DataFrame with timestamps `seconds_expr` seconds after the Unix epoch."""
    timestamp_expr = (
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 SECOND * ({seconds_expr}) AS at"
    )
    return spark.range(num_rows, numPartitions=1).selectExpr(
        timestamp_expr, "hash(id) AS key"
    )


def measure_shuffled_rows_per_trip(spark, job, small_dir: str, work_dir) -> float:
    """Return the number of rows a job shuffles per trip when every trip starts in a different second."""
    trips = [
        make_trip(datetime(2024, 1, 15) + timedelta(seconds=second))
        for second in range(TRIP_COUNT)
    ]
    tables = awkward.tables() | {
        "yellow_trips": trips,
        "yellow_late_files": [make_trip("2024-02-15", file_month=2)],
    }
    data_dir = awkward.write_tables(work_dir, small_dir, tables)
    with recorded_events(spark, work_dir) as events:
        job(spark, data_dir).collect()
    return count_shuffled_rows(events) / TRIP_COUNT


def test_range_boundary_memory_does_not_grow_with_distinct_timestamps(spark, tmp_path):
    memory_peaks = []
    for num_rows in (50_000, 500_000):
        with recorded_events(spark, tmp_path) as events:
            add_row_numbers_by_time(
                make_timestamped_df(spark, "id", num_rows), "at", ["at"], "number"
            )
        memory_peaks.append(get_peak_task_memory(events))
    assert memory_peaks[1] <= memory_peaks[0]


@pytest.mark.parametrize(
    "second",
    [
        "id % 600",
        "if(id % 10 = 0, id % 3000, id % 2 * 1800 + id div 2 % 600)",
        "id / 100 - 600",
    ],
    ids=[
        "one rush",
        "two rushes with a lull between",
        "fractions of seconds on both sides of 1970",
    ],
)
def test_skewed_time_buckets_are_split_without_materializing(spark, second):
    df = make_timestamped_df(spark, second, 120_000)
    numbered_df = add_row_numbers_by_time(df, "at", ["at", "key"], "number")
    assert values(numbered_df) == [
        (number, *row) for number, row in enumerate(values(df), start=1)
    ]
    assert not numbered_df.inputFiles()
    assert max(map(len, numbered_df.select("number").rdd.glom().collect())) <= 30_000


@pytest.mark.parametrize("job", JOBS)
def test_job_shuffles_about_one_row_per_trip(spark, small_dir, tmp_path, job):
    assert (
        1
        <= measure_shuffled_rows_per_trip(
            spark, named_queries()[job], small_dir, tmp_path
        )
        < 1.1
    )
