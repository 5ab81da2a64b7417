"""Test the full build, quality checks, models, monthly run and per-month release."""

import csv
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farehouse.audits.deliveries import summarise_month_partitions
from farehouse.crosscheck import with_shared_tables
from farehouse.operators.faults import inject_faults
from farehouse.operators.silver import CLEAN_COLUMNS, MissingFieldsError
from farehouse.plans import build, drill, models, monthly_run, quality, release, steps
from farehouse.plans.sql_access import run_sql
from farehouse.session import NANOS_AS_LONG_KEY
from farehouse.sources.exports import export_csv
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.lock import RunInProgressError, exclusive_run
from farehouse.sources.months import Month
from farehouse.sources.storage import Storage
from farehouse.sources.tables import taxi_zones, yellow_trips
from tests.compare import assert_matches_sql
from tests.rows import HARBOUR, crashing, make_trip, values, yellow, zones

LINEAGE_COLUMNS = ("file_year", "file_month", "load_no")


def read_exported_csv(lake: Lakehouse, name: str) -> list[dict]:
    with Path(lake.export_dir, name).open(newline="", encoding="utf-8") as file:
        return list(csv.DictReader(file))


def get_file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_pipeline_drill_quarantines_only_corrupted_trips(spark, lake):
    trips = yellow(
        spark,
        [
            *(
                make_trip(datetime(2024, 1, 1) + timedelta(hours=hour))
                for hour in range(120)
            ),
            make_trip(None),
        ],
    )
    report = drill.run_pipeline_drill(lake, trips, Month(2024, 1), faults=4)
    assert list(report["metrics"].values()) == [120, 116, 4, 96.67, 1, 116, 1160]
    assert [check["status"] for check in report["checks"]] == ["PASS"] * 9
    assert list(report["mart_row_counts"].values()) == [116, 1, 5]
    reasons = {
        "invalid_distance",
        "invalid_time_order",
        "missing_pickup_location",
        "invalid_fare",
    }
    assert (
        set(values(lake.warehouse.read(build.REJECTED), "rejection_reason")) == reasons
    )
    with pytest.raises(FileExistsError):
        drill.run_pipeline_drill(lake, trips, Month(2024, 2), faults=4)


@pytest.mark.parametrize("faults", [-1, 13])
def test_rejects_out_of_range_fault_count(spark, faults):
    with pytest.raises(ValueError, match="Cannot corrupt"):
        inject_faults(spark.range(12), "id", faults)


def test_tables_match_reference_sql_and_exports_are_sorted(spark, lake, awkward_dir):
    lake.raw.land_months(yellow_trips(spark, awkward_dir), "yellow")
    export_csv(taxi_zones(spark, awkward_dir), lake.lookup_csv)
    summary = build.build(lake).first()
    assert abs(datetime.now() - summary.completed_at) < timedelta(minutes=10)
    reference_queries = {
        build.ZONES: "FROM taxi_zones",
        build.REJECTED: "SELECT source.*, rejection_reason, 1 AS load_no FROM yellow WHERE NOT ok",
        **dict(
            zip(
                build.MARTS,
                ("FROM hourly_mart", "FROM zone_mart", "FROM airport_mart"),
                strict=True,
            )
        ),
    }
    for table, query in reference_queries.items():
        assert_matches_sql(
            lake.warehouse.read(table).toArrow(), with_shared_tables(query), awkward_dir
        )
    clean_df = lake.warehouse.read(build.CLEAN)
    assert_matches_sql(
        clean_df.drop(*LINEAGE_COLUMNS).toArrow(),
        with_shared_tables("FROM clean"),
        awkward_dir,
    )
    lineage_query = with_shared_tables(
        "SELECT pickup_at, file_year, file_month, 1 AS load_no FROM accepted"
    )
    assert_matches_sql(
        clean_df.select("pickup_at", *LINEAGE_COLUMNS).toArrow(),
        lineage_query,
        awkward_dir,
    )

    hours = [
        (row["pickup_date"], int(row["pickup_hour"]))
        for row in read_exported_csv(lake, "mart_hourly_demand.csv")
    ]
    revenues = [
        -float(row["gross_revenue"])
        for row in read_exported_csv(lake, "mart_zone_revenue.csv")
    ]
    dates = [
        row["pickup_date"] for row in read_exported_csv(lake, "mart_airport_trips.csv")
    ]
    assert all(
        len(column) > 1 and column == sorted(column)
        for column in (hours, revenues, dates)
    )
    assert [
        int(row["raw_rows"])
        for row in read_exported_csv(lake, "pipeline_run_summary.csv")
    ] == [summary.raw_rows]


def test_sort_steps_return_ordered_rows(spark, small_dir):
    hours = [row[:2] for row in steps.sort_chronological(spark, small_dir).collect()]
    leaderboard_keys = [
        (-row.gross_revenue, *row[:2])
        for row in steps.sort_revenue_leaderboard(spark, small_dir).collect()
    ]
    assert hours == sorted(hours)
    assert leaderboard_keys == sorted(leaderboard_keys)


def test_missing_inputs_fail_before_anything_is_written(spark, lake, tmp_path):
    with pytest.raises(FileNotFoundError, match="Parquet"):
        build.build(lake)
    lake.raw.land_months(yellow(spark, [make_trip()]).drop("tolls_amount"), "yellow")
    with pytest.raises(FileNotFoundError, match="lookup"):
        build.build(
            Lakehouse.under(spark, str(tmp_path), lookup=str(tmp_path / "nowhere.csv"))
        )
    with pytest.raises(MissingFieldsError):
        build.build(lake)
    with pytest.raises(FileNotFoundError, match="no table"):
        quality.check(lake)
    assert not Path(lake.warehouse.root).exists()


@pytest.mark.parametrize(
    ("record", "types", "complaint"),
    [
        (make_trip(payment_type=2**40), {}, "payment_type does not fit int"),
        (make_trip(None, tip_amount="n/a"), {"tip_amount": "string"}, "n/a"),
    ],
    ids=["in the clean table", "in the quarantine"],
)
def test_cast_error_fails_rebuild_and_preserves_existing_tables(
    spark, lake, record, types, complaint
):
    lake.raw.land_months(yellow(spark, [make_trip(), make_trip(None)]), "yellow")
    build.build(lake, export=False)
    mtimes_before = get_file_mtimes(lake.warehouse.root)
    lake.raw.land(yellow(spark, [record], **types), "yellow", Month(2024, 2))
    with pytest.raises(Exception, match=complaint):
        build.build(lake)
    assert get_file_mtimes(lake.warehouse.root) == mtimes_before
    assert [
        lake.warehouse.read(table).count() for table in (build.CLEAN, build.REJECTED)
    ] == [1, 1]


def test_build_handles_extreme_tip_and_total_amounts(spark, lake):
    lake.raw.land_months(
        yellow(
            spark,
            [make_trip(tip_amount=1e21), make_trip(total_amount=1e21), make_trip()],
        ),
        "yellow",
    )
    build.build(lake, export=False)
    _, zone_row, airport_row = (
        lake.warehouse.read(mart).first() for mart in build.MARTS
    )
    assert (zone_row.tips, airport_row.avg_tip_rate) == pytest.approx((1e21, 5e19))
    assert values(summarise_month_partitions(lake.raw.scan("yellow")), "raw_total") == [
        1e21
    ]


def test_new_session_reads_staging_view_empty_quarantine_and_nanosecond_timestamps(
    spark, lake, tmp_path
):
    source_table = (
        yellow(spark, [make_trip()]).drop("file_year", "file_month").toArrow()
    )
    fields = [
        field.with_type(pa.timestamp("ns")) if "datetime" in field.name else field
        for field in source_table.schema
    ]
    landing_dir = Path(lake.raw.path("yellow", Month(2024, 1)), "sent, at last")
    landing_dir.mkdir(parents=True)
    pq.write_table(
        source_table.cast(pa.schema(fields)), landing_dir / "nanoseconds.parquet"
    )
    build.build(lake, export=False)
    models.build_models(lake.warehouse)
    lake.raw.land(yellow(spark, [make_trip("2024-02-02")]), "yellow", Month(2024, 2))

    reopened_lake = Lakehouse.under(spark.newSession(), str(tmp_path))
    reopened_lake.spark.conf.set(NANOS_AS_LONG_KEY, "false")
    pickups = run_sql(
        reopened_lake, "SELECT tpep_pickup_datetime, month FROM bronze.yellow_trips"
    )
    assert values(pickups) == [
        (datetime(2024, 1, 15, 10), 1),
        (datetime(2024, 2, 2), 2),
    ]
    staging_df = reopened_lake.spark.table("models.stg_yellow_trips")
    rejected_df = reopened_lake.spark.table(build.REJECTED)
    assert (tuple(staging_df.columns), staging_df.count()) == (CLEAN_COLUMNS, 1)
    assert (rejected_df.dtypes, rejected_df.count()) == (
        lake.warehouse.read(build.REJECTED).dtypes,
        0,
    )


def test_quality_check_fails_on_unprocessed_files_without_modifying_tables(spark, lake):
    lake.raw.land_months(yellow(spark, [make_trip()]), "yellow")
    build.build(lake, export=False)
    lake.raw.land(yellow(spark, [make_trip()] * 2), "yellow", Month(2024, 2))
    mtimes_before = get_file_mtimes(lake.warehouse.root)
    assert quality.check(lake).first().status == "FAIL"
    assert get_file_mtimes(lake.warehouse.root) == mtimes_before

    report = quality.read_saved_report(lake)
    assert datetime.fromisoformat(report["generated_at"]).utcoffset() == timedelta(0)
    assert (
        "| raw_rows_reconciled | FAIL | 2 |"
        in Path(lake.report_dir, quality.MARKDOWN_REPORT).read_text()
    )
    with pytest.raises(quality.ReleaseBlockedError, match=r"raw_rows_reconciled \(2\)"):
        quality.enforce_gates(report)


def test_duplicate_lookup_id_fails_only_enriched_key_uniqueness_check(spark, warehouse):
    build.build_silver(
        warehouse, yellow(spark, [make_trip(), make_trip(pulocationid=HARBOUR)])
    )
    warehouse.replace(
        build.ZONES, zones(spark).union(zones(spark).filter(f"locationid = {HARBOUR}"))
    )
    results = models.check_models(models.build_models(warehouse))
    assert values(results.filter("status = 'FAIL'")) == [
        (models.ENRICHED, "trip_sk", "unique", 3, 1, "FAIL")
    ]


def test_restarted_run_reuses_silver_unless_new_files_have_landed(spark, lake):
    january = [make_trip(), make_trip(None)]
    assert (
        monthly_run.run_monthly(lake, yellow(spark, january), stop_after="silver")
        == "STOPPED"
    )
    assert not lake.warehouse.exists(build.RUN_SUMMARY)
    silver_mtimes = get_file_mtimes(f"{lake.warehouse.root}/silver")
    assert monthly_run.run_monthly(lake, yellow(spark, january)) == "PASS"
    assert get_file_mtimes(f"{lake.warehouse.root}/silver") == silver_mtimes

    export_mtimes = get_file_mtimes(lake.export_dir)
    unknown_zone_trip = make_trip(pulocationid=999, file_month=2)
    assert (
        monthly_run.run_monthly(lake, yellow(spark, [*january, unknown_zone_trip]))
        == "FAIL"
    )
    assert quality.read_saved_report(lake)["metrics"]["raw_rows"] == 3
    assert len(export_mtimes) == 4
    assert get_file_mtimes(lake.export_dir) == export_mtimes


def test_incremental_run_matches_full_build_without_rereading_processed_trips(
    spark, lake, tmp_path
):
    lake.raw.land_months(yellow(spark, [make_trip(), make_trip(None)]), "yellow")
    build.build(lake, export=False)
    february = [
        make_trip(file_month=2, tip_amount=3),
        make_trip("2024-02-03", pulocationid=HARBOUR, file_month=2),
    ]
    assert (
        monthly_run.run_monthly(
            lake, yellow(spark, february), incremental=True, retry_delay=0
        )
        == "PASS"
    )

    # Zero out the Parquet data pages but keep the footers, so any attempt to reread these trips fails.
    for file in [
        *Path(lake.raw.root).rglob("part-*"),
        *Path(lake.warehouse.root, "silver").rglob("part-*"),
    ]:
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(
            file.read_bytes()[-footer_size:].rjust(file.stat().st_size, b"\0")
        )
        file.with_name(f".{file.name}.crc").unlink()
    silver_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(f"{lake.warehouse.root}/silver").items()
        if "load_no" in str(path)
    }
    march_df = yellow(
        spark,
        [make_trip(file_month=3, passenger_count=2.7), make_trip(None, file_month=3)],
        passenger_count="double",
    )
    for _ in range(2):
        assert (
            monthly_run.run_monthly(lake, march_df, incremental=True, retry_delay=0)
            == "PASS"
        )
    assert (
        silver_mtimes.items()
        <= get_file_mtimes(f"{lake.warehouse.root}/silver").items()
    )

    full_build_lake = Lakehouse.under(
        spark, str(tmp_path / "whole"), lookup=lake.lookup_csv
    )
    monthly_run.run_monthly(
        full_build_lake,
        yellow(spark, [make_trip(), make_trip(None), *february]).unionByName(march_df),
        retry_delay=0,
    )
    assert all(
        values(lake.warehouse.read(mart))
        == values(full_build_lake.warehouse.read(mart))
        for mart in build.MARTS
    )
    assert (
        quality.read_saved_report(lake)["metrics"]
        == quality.read_saved_report(full_build_lake)["metrics"]
    )


def test_failing_task_is_attempted_three_times_and_blocks_downstream_tasks(spark, lake):
    attempts = []
    with crashing(build, "build_silver", lambda *_: attempts.append("try") or True):
        monthly_run.run_monthly(lake, yellow(spark, [make_trip()]), retry_delay=0)
    assert len(attempts) == 3
    assert not Path(lake.report_dir).exists()


def test_retries_stop_after_success():
    divisors = [1, 1, 0]
    monthly_run.with_retries("divide", lambda: 1 / divisors.pop(), delay=0)
    assert divisors == [1]


def test_rejects_concurrent_monthly_run(spark, lake):
    with exclusive_run(Storage(spark), f"{lake.warehouse.root}/_runs"), pytest.raises(
        RunInProgressError
    ):
        monthly_run.run_monthly(lake, yellow(spark, [make_trip()]))
    assert lake.raw.months("yellow") == []


def test_blocked_month_writes_report_only_and_removes_previous_exports(spark, lake):
    bronze = yellow(
        spark,
        [
            make_trip("2024-01-20"),
            make_trip(),
            make_trip(dropoff=0.5, file_month=2),
            make_trip(None, file_month=3),
        ],
    )
    decisions = release.release_months(lake, bronze, zones(spark))
    assert values(decisions, "file_month", "status") == [
        (1, "released"),
        (2, "blocked"),
        (3, "blocked"),
    ]

    reports = [
        json.loads(path.read_text())
        for path in sorted(Path(lake.report_dir).rglob("*.json"))
    ]
    assert [report["status"] for report in reports] == ["PASS", "FAIL", "FAIL"]
    assert [path.parent.name for path in get_file_mtimes(lake.export_dir)] == [
        "month=01"
    ] * 3
    hourly_rows = read_exported_csv(lake, "year=2024/month=01/mart_hourly_demand.csv")
    assert [row["pickup_date"] for row in hourly_rows] == ["2024-01-15", "2024-01-20"]

    release.release_months(
        lake,
        yellow(spark, [make_trip(), make_trip(dropoff=0.5), make_trip(file_month=2)]),
        zones(spark),
    )
    assert [path.parent.name for path in get_file_mtimes(lake.export_dir)] == [
        "month=02"
    ] * 3
