"""Test the physical plan properties that determine whether a job scales to large datasets."""

import re

import pytest

from farehouse.catalog import named_queries
from farehouse.operators.gates import release_counts
from farehouse.plans import build
from tests.rows import make_trip, yellow, zones

QUERIES = named_queries()
ANALYSIS_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("audits", "reports")
]


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", [*ANALYSIS_QUERIES, "assign_trip_key", "quality_report"]
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
    )


def test_hourly_mart_prunes_columns_pushes_down_filters_and_aggregates_before_single_shuffle(
    plan_of,
):
    plan = plan_of("mart_hourly_demand_enriched")
    assert (
        "LessThanOrEqual(total_amount,1000.0)"
        in re.search(r"PushedFilters: .*", plan)[0]
    )
    assert "tolls_amount" not in re.search(r"ReadSchema: .*", plan)[0]
    assert "partial_sum" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_quality_gates_share_single_scan_of_clean_table(spark, warehouse, capsys):
    bronze_df = yellow(spark, [make_trip()])
    build.build_tables(warehouse, bronze_df, zones(spark))
    marts = {table: warehouse.read(table) for table in build.MARTS}
    release_counts(
        bronze_df, warehouse.read(build.CLEAN), warehouse.read(build.REJECTED), marts
    ).explain("formatted")
    assert (
        len(re.findall(r"Location: .*yellow_trips_clean", capsys.readouterr().out)) == 1
    )


def test_enrichment_uses_broadcast_joins_without_shuffle(plan_of):
    plan = plan_of("enrich_trips")
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, re.MULTILINE)) == 2
    assert not re.search(r"^\(\d+\) Exchange", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ["quarantine_review_sample", "top_routes_by_borough"])
def test_top_n_per_group_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))
