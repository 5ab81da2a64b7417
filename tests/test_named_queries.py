"""Test every named query against its reference SQL on typical data, edge-case data, and data with no trips."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait

import pytest
from pyspark.sql import DataFrameWriter

from farehouse.catalog import named_queries
from farehouse.crosscheck import crosscheck_sql, with_shared_tables
from farehouse.sources.exports import export_csv
from farehouse.sources.tables import late_yellow_files, taxi_zones, yellow_trips
from tests.compare import assert_matches_sql

QUERIES = named_queries()
DATA_DIR_FIXTURES = ("small_dir", "awkward_dir", "tripless_dir")

# These queries return one row per column even for empty input, which their reference SQL cannot do.
PER_COLUMN_QUERIES = ("raw_column_profile", "check_not_null")

# One query per trip read path: batch, streaming, key assignment, sampling, compaction and model training.
SCHEMA_DRIFT_QUERIES = (
    "mart_hourly_demand",
    "stream_hourly_demand",
    "stream_drop_repeats",
    "build_warehouse",
    "sampled_revenue_estimate",
    "quarantine_review_sample",
    "compact_by_pickup_month",
    "tip_propensity_model",
)


@pytest.fixture(scope="module")
def written_plans() -> Iterator[list[tuple[str, str]]]:
    """Capture the output path and physical plan of every Parquet write during this module's tests."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append((path, writer._df._jdf.queryExecution().sparkPlan().toString()))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield plans


@pytest.fixture(scope="module")
def results(request, spark, written_plans) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if {"results", "name"} <= {*item.fixturenames}
    ]
    data_dirs = {
        folder: request.getfixturevalue(folder) for folder in DATA_DIR_FIXTURES
    }
    pool = ThreadPoolExecutor(8)

    def run_query(name: str, folder: str):
        return QUERIES[name](spark, data_dirs[folder]).toArrow()

    yield {
        (case["name"], case["folder"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(name, folder, results, request):
    result = results[name, folder].result()
    reference_sql = crosscheck_sql(QUERIES[name])
    if folder == "tripless_dir" and name in PER_COLUMN_QUERIES:
        assert result.num_rows == 19
    elif reference_sql:
        assert_matches_sql(result, reference_sql, request.getfixturevalue(folder))


def test_write_plans_have_no_cross_join_python_udf_or_unpartitioned_window(
    results, written_plans
):
    wait(results.values())
    unscalable_operators = (
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
    )
    unpartitioned_window = (
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )"
    )
    assert [
        path
        for path, plan in written_plans
        if re.search(f"{unscalable_operators}|{unpartitioned_window}", plan)
    ] == []


def test_queries_handle_schema_drift_across_lakehouse_months(
    spark, lake, small_dir, tmp_path
):
    export_csv(taxi_zones(spark, small_dir), lake.lookup_csv)
    for read_source in (yellow_trips, late_yellow_files):
        lake.raw.land_months(read_source(spark, small_dir), "yellow", force=True)
    with ThreadPoolExecutor(8) as pool:
        tables = pool.map(
            lambda name: QUERIES[name](spark, str(tmp_path)).toArrow(),
            SCHEMA_DRIFT_QUERIES,
        )
        results_by_query = dict(zip(SCHEMA_DRIFT_QUERIES, tables, strict=True))
    hourly_sql = with_shared_tables(
        "SELECT * EXCLUDE (stage) FROM hourly_by_stage WHERE stage = 'after'"
    )
    for name in ("mart_hourly_demand", "stream_hourly_demand"):
        assert_matches_sql(results_by_query[name], hourly_sql, small_dir)


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
