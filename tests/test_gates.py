"""Test passing and failing cases for every quality gate and column check."""

import pytest
from pyspark.sql import functions as F

from farehouse.operators import gates
from farehouse.operators.column_tests import check_not_null, check_unique
from farehouse.operators.silver import clean_trips
from farehouse.plans.build import gold_marts
from farehouse.session import create_local_df
from tests.rows import make_trip, values, yellow, zones


@pytest.fixture(scope="module")
def bronze(spark):
    return yellow(spark, [make_trip(), make_trip(), make_trip()])


@pytest.fixture(scope="module")
def clean(bronze):
    return clean_trips(bronze)


def get_failed_checks(bronze, clean) -> dict[str, int]:
    counts = gates.release_counts(
        bronze, clean, bronze.limit(0), gold_marts(clean, zones(bronze.sparkSession))
    )
    results = gates.evaluate_gates(counts).collect()
    assert [result.check_name for result in results] == list(gates.GATES)
    assert all(
        (result.status == "PASS") == (result.failed_rows == 0) for result in results
    )
    return {
        result.check_name: result.failed_rows
        for result in results
        if result.failed_rows
    }


@pytest.mark.parametrize(
    ("column", "value", "expected"),
    [
        ("trip_distance", 0.05, {}),
        ("fare_amount", -1.0, {"no_negative_amounts": 3}),
        ("total_amount", -1.0, {"no_negative_amounts": 3}),
        ("duration_minutes", 0, {"valid_trip_duration": 3}),
        ("duration_minutes", 361, {"valid_trip_duration": 3}),
        ("trip_distance", 0.0, {"valid_distance": 3}),
        ("dropoff_location_id", None, {"location_keys_present": 3}),
        ("trip_sk", 7, {"trip_key_unique": 2}),
        ("pickup_location_id", 999, {"pickup_zones_resolved": 1}),
        ("is_airport_trip", 0, {"gold_marts_have_rows": 1}),
    ],
)
def test_invalid_column_fails_only_corresponding_gate(
    bronze, clean, column, value, expected
):
    assert get_failed_checks(bronze, clean.withColumn(column, F.lit(value))) == expected


def test_empty_clean_table_fails_three_gates(bronze, clean):
    expected = {
        "silver_has_rows": 1,
        "raw_rows_reconciled": 3,
        "gold_marts_have_rows": 1,
    }
    assert get_failed_checks(bronze, clean.limit(0)) == expected


def test_reconciliation_raises_on_double_counted_rows(bronze, clean):
    gates.require_reconciled(bronze, clean, bronze.limit(0))
    with pytest.raises(gates.ReconciliationError):
        gates.require_reconciled(bronze, clean, bronze.limit(1))


def test_key_gate_counts_excess_rows_and_unique_check_counts_duplicated_values(spark):
    keys_df = create_local_df(spark, [(1,), (1,), (1,), (None,)], "trip_sk bigint")
    assert values(
        gates.evaluate_gates(gates.key_counts(keys_df), ["trip_key_unique"]),
        "failed_rows",
    ) == [3]
    assert values(check_unique(keys_df, "trip_sk")) == [
        ("trip_sk", "unique", 4, 1, "FAIL")
    ]
    assert values(check_not_null(keys_df, ["trip_sk"])) == [
        ("trip_sk", "not_null", 4, 1, "FAIL")
    ]


def test_distinct_key_count_is_exact_across_signs_and_64_key_buckets(spark):
    distinct_keys = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**40, 2**63 - 1]
    keys_df = create_local_df(
        spark, [(key,) for key in distinct_keys * 2], "trip_sk bigint"
    ).repartition(3)
    assert values(gates.key_counts(keys_df)) == [
        (2 * len(distinct_keys), len(distinct_keys))
    ]
    assert values(check_unique(keys_df, "trip_sk"), "failed_rows") == [
        len(distinct_keys)
    ]


def test_unique_check_distinguishes_adjacent_keys(spark):
    keys_df = spark.range(-100, 100).union(spark.range(-100, 100, 7))
    assert values(check_unique(keys_df, "id"), "rows_tested", "failed_rows") == [
        (229, 29)
    ]
