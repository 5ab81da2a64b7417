"""Test that sketch and sample estimates stay within their stated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from farehouse.audits.queries import quarantine_review_sample
from farehouse.estimates import queries
from farehouse.estimates.sample import sample_by_borough
from tests.compare import run_sql
from tests.rows import accepted, make_trip, values, zones

TOTALS_BY_BOROUGH_SQL = "SELECT pickup_borough, list(total_amount) FROM accepted GROUP BY ROLLUP (pickup_borough)"


def test_merged_sketches_are_within_three_percent(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT pickup_month, count(*), count(DISTINCT (pulocationid, dolocationid)),
               count(DISTINCT (vendorid, pickup_at, dropoff_at, pulocationid, dolocationid))
           FROM accepted GROUP BY ROLLUP (pickup_month) ORDER BY 1 NULLS FIRST""",
    )
    for actual, expected in zip(
        values(queries.approx_distinct_counts(spark, data_dir)),
        exact_counts,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, data_dir):
    totals = {
        borough: np.array(amounts)
        for borough, amounts in run_sql(data_dir, TOTALS_BY_BOROUGH_SQL)
    }
    actual = values(queries.approx_ticket_quantiles(spark, data_dir))
    assert len(actual) == 6 * len(totals)
    for borough, percentile, trip_count, quantile_value in actual:
        assert trip_count == len(totals[borough])
        assert 100 * np.mean(totals[borough] < quantile_value) <= percentile + 0.5
        assert 100 * np.mean(totals[borough] <= quantile_value) >= percentile - 0.5


def test_sample_is_deterministic_with_expected_size_and_bounded_error(spark, data_dir):
    totals = {
        borough: np.array(amounts)
        for borough, amounts in run_sql(data_dir, TOTALS_BY_BOROUGH_SQL)
        if borough is not None
    }
    actual = values(queries.sampled_revenue_estimate(spark, data_dir))
    assert actual == values(queries.sampled_revenue_estimate(spark, data_dir))
    assert len(actual) == len(totals)
    for borough, trip_count, sample_size, mean, revenue in actual:
        assert (trip_count, sample_size) == (
            len(totals[borough]),
            min(trip_count, max(1000, math.ceil(trip_count / 100))),
        )
        tolerance = (
            4 * totals[borough].std() / math.sqrt(sample_size)
            if sample_size < trip_count
            else 1e-9
        )
        assert abs(mean - totals[borough].mean()) <= tolerance
        assert revenue == pytest.approx(mean * trip_count)


def test_sample_is_independent_of_row_order_and_partitioning(spark):
    records = [make_trip(total_amount=i % 40) for i in range(200)]
    input_dfs = accepted(spark, records), accepted(
        spark, reversed(records)
    ).repartition(3)
    first, second = (
        values(sample_by_borough(trips, zones(spark), at_least=90), "total_amount")
        for trips in input_dfs
    )
    assert first == second and len(first) == 90
    assert set(Counter(first).values()) > {1, 2, 3}


def test_review_sample_selects_up_to_twenty_rejected_rows_per_stratum(spark, data_dir):
    rejected_rows = run_sql(
        data_dir,
        """SELECT file_year, file_month, vendorid, pickup_at, dropoff_at, pulocationid, dolocationid,
               trip_distance, fare_amount, total_amount + 0, rejection_reason FROM yellow WHERE NOT ok""",
    )
    actual = values(quarantine_review_sample(spark, data_dir))
    stratum_sizes = Counter(row[:3] for row in rejected_rows)
    expected_ranks = [
        (*stratum, i + 1, size)
        for stratum, size in stratum_sizes.items()
        for i in range(min(size, 20))
    ]
    assert Counter(row[:5] for row in actual) == Counter(expected_ranks)
    assert Counter(repr(row[:3] + row[5:]) for row in actual) <= Counter(
        map(repr, rejected_rows)
    )
