"""End-to-end tests for the CLI."""

import json
from pathlib import Path

import pytest

from farehouse.cli import main
from tests.rows import make_trip, values, yellow


@pytest.fixture
def run(lake, tmp_path):
    return lambda command, *args: main(
        [command, "--root", str(tmp_path), *map(str, args)]
    )


@pytest.fixture
def land(spark, run, tmp_path_factory):
    def land_month(
        month: int, trips: list[dict], *flags: str, **type_overrides: str
    ) -> int:
        source = tmp_path_factory.mktemp("delivery") / "trips"
        yellow(spark, trips, **type_overrides).write.parquet(str(source))
        return run("land", "--source", source, "--year", 2024, "--month", month, *flags)

    return land_month


def test_exit_code_distinguishes_success_failed_checks_and_errors(run, land, tmp_path):
    assert [
        run("build"),
        run("check"),
        run("check-models"),
        land(13, [make_trip()]),
        land(1, []),
    ] == [2] * 5
    assert (
        run("land", "--source", tmp_path / "nowhere", "--year", 2024, "--month", 1) == 2
    )
    assert [
        land(1, [make_trip()]),
        run("build"),
        run("check"),
        run("models"),
        run("check-models"),
    ] == [0] * 5
    assert land(1, [make_trip(), make_trip()], "--force") == 0
    assert run("check") == 1
    assert (
        json.loads((tmp_path / "reports" / "quality_report.json").read_text())["status"]
        == "FAIL"
    )


def test_monthly_run_fails_on_quality_gate_failure(spark, run, tmp_path):
    yellow(spark, [make_trip(pulocationid=999)]).write.parquet(
        str(tmp_path / "delivery")
    )
    assert (
        run("monthly", "--source", tmp_path / "delivery", "--stop-after", "land") == 0
    )
    assert run("monthly", "--source", tmp_path / "delivery") == 1


def test_monthly_run_requires_month_option_when_source_lacks_partition_columns(
    spark, run, lake, tmp_path
):
    yellow(spark, [make_trip()]).drop("file_year", "file_month").write.parquet(
        str(tmp_path / "delivery")
    )
    landing_args = ["--source", tmp_path / "delivery", "--stop-after", "land"]
    assert [
        run("monthly", *landing_args),
        run("monthly", *landing_args, "--month", "2024-02"),
    ] == [2, 0]
    assert lake.raw.months("yellow") == [(2024, 2)]


def test_sql_handles_bronze_schema_drift_and_rebuild_uses_upserted_lookup(
    run, land, tmp_path, capsys
):
    land(1, [make_trip()])
    land(
        2,
        [make_trip(passenger_count=2.5, cordon_fee=0.75)],
        passenger_count="double",
        cordon_fee="double",
    )
    (tmp_path / "release.csv").write_text("id,borough,zone,service\n1,Centre,Uptown,\n")
    assert [
        run("build"),
        run("upsert-lookup", tmp_path / "release.csv"),
        run("build"),
    ] == [0, 0, 0]
    statement = """SELECT concat_ws('/', sum(passenger_count), sum(cordon_fee), max(month),
                       (SELECT max(pickup_zone) FROM gold.mart_zone_revenue)) FROM bronze.yellow_trips"""
    assert run("sql", statement) == 0
    assert "3.5/0.75/2/Uptown" in capsys.readouterr().out


def test_maintenance_commands_run_from_raw_zone(run, land, lake):
    land(1, [make_trip(), make_trip(trip_distance=0)])
    commands = [
        ["backfill"],
        ["replay", "--min-miles", 0],
        ["reconcile"],
        ["append"],
        ["gold"],
        ["check-marts"],
        ["merge", "2024-01"],
        ["release"],
        ["lineage"],
        ["deduplicate"],
        ["compact"],
        ["other-feeds"],
        ["stream", "hourly-demand"],
        ["stream", "corrected-months"],
        ["catalog"],
    ]
    assert [run(*command) for command in commands] == [0] * len(commands)
    assert lake.warehouse.read("silver.yellow_trips_clean").count() == 2
    land(2, [make_trip()])
    assert [run("reconcile"), run("append"), run("reconcile"), run("check-marts")] == [
        1,
        0,
        0,
        1,
    ]


def test_commands_that_write_silver_fail_while_lock_is_held(run, land, lake):
    land(1, [make_trip()])
    with lake.exclusive():
        assert [run("build"), run("append"), run("release")] == [2, 2, 2]
    assert lake.warehouse.tables() == []


def test_stream_fails_on_schema_drift_and_resumes_with_type_override(run, land, lake):
    land(1, [make_trip()])
    assert run("stream", "hourly-demand") == 0
    land(2, [make_trip(passenger_count=2.7)], passenger_count="double")
    assert run("stream", "hourly-demand") == 2
    assert run("stream", "hourly-demand", "--column", "passenger_count", "double") == 0
    assert values(
        lake.warehouse.read("live.mart_hourly_demand"), "trips", "passengers"
    ) == [(2, 4)]


def test_named_query_runs_against_lakehouse(spark, lake, tmp_path):
    source_df = yellow(
        spark, [make_trip(), make_trip(), make_trip(None)], pulocationid="int"
    )
    lake.raw.land_months(
        source_df.withColumnRenamed("pulocationid", "PULocationID"), "yellow"
    )
    for name in ("route_flow_matrix", "service_market_share"):
        assert (
            main(["query", name, str(tmp_path), "--output", str(tmp_path / name)]) == 0
        )
    flows, shares = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("route_flow_matrix", "service_market_share")
    )
    assert values(flows, "pickup_zone", "dropoff_zone", "trips") == [
        ("Midtown", "Airport", 2)
    ]
    assert values(shares, "yellow_count", "green_count") == [(2, 0)]
    assert main(["query", "hire_wait_times", str(tmp_path)]) == 2


def test_named_queries_are_listed_and_run(spark, small_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "route_flow_matrix" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "raw_column_profile",
                small_dir,
                "--output",
                str(tmp_path / "profile"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 19


def test_partial_build_is_checked_against_selected_months(run, land, lake):
    for month in (1, 2, 3):
        land(month, [make_trip()] * month)
    assert [
        run("build", "--months", "2025-01", "2025-12"),
        run("build", "--raw-glob", "year=2025"),
    ] == [2, 2]
    assert [run("build", "--months", "2024-02", "2024-12"), run("check")] == [0, 0]
    assert values(lake.warehouse.read("gold.pipeline_run_summary"), "raw_rows") == [5]


def test_readme_python_example_runs_after_demo(spark, run, tmp_path, capsys):
    readme = Path(__file__).parents[1].joinpath("README.md").read_text("utf-8")
    example = readme.partition("```python")[2].partition("```")[0]
    yellow(spark, [make_trip()] * 6).write.parquet(str(tmp_path / "trips"))
    assert run("demo", "--source", tmp_path / "trips", "--month", "2024-01") == 0
    exec(example.replace("/tmp/demo-lake", str(tmp_path)), {})
    assert "invalid_time_order" in capsys.readouterr().out
