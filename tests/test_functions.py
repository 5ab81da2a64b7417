"""Test wall-clock and exact decimal arithmetic against Python's ``datetime`` and ``decimal`` modules."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farehouse.functions import amounts, clock, text
from farehouse.session import create_local_df
from tests.rows import values

HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)
DATETIME_STRATEGY = st.datetimes(datetime(1960, 1, 1), datetime(2060, 1, 1))


def round_to_two_decimals(number: Decimal) -> float:
    return float(number.quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        ("2024-01-01 10:00:59", "2024-01-01 10:01:00", 1),
        ("2024-01-01 10:00:01", "2024-01-01 10:00:59", 0),
        ("2024-01-01 10:00:59.999999", "2024-01-01 10:01:00", 1),
        ("2024-01-01 10:01:00", "2024-01-01 10:00:59", -1),
        ("2024-03-10 01:50:30", "2024-03-10 02:10:00", 20),
        ("2023-11-05 00:50:00", "2023-11-05 02:10:00", 80),
        (None, "2024-01-01 10:00:00", None),
    ],
)
def test_duration_counts_wall_clock_minute_boundaries(spark, start, end, expected):
    df = create_local_df(spark, [(start, end)], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(clock.trip_duration_minutes("a", "b")).first()[0] == expected


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(DATETIME_STRATEGY, DATETIME_STRATEGY), min_size=1, max_size=40)
)
def test_timestamp_arithmetic_matches_python(spark, pairs):
    result_df = create_local_df(
        spark, pairs, "a timestamp_ntz, b timestamp_ntz"
    ).select(
        clock.trip_duration_minutes("a", "b"),
        clock.elapsed_seconds("a", "b"),
        clock.slot_start(
            clock.slot_number("a", clock.QUARTER_HOUR), clock.QUARTER_HOUR
        ),
        clock.month_start("a"),
        *clock.pickup_calendar_parts("a").values(),
    )
    for (a, b), row in zip(pairs, result_df.collect(), strict=True):
        a_minute, b_minute = (
            timestamp.replace(second=0, microsecond=0) for timestamp in (a, b)
        )
        assert tuple(row) == (
            (b_minute - a_minute) // timedelta(minutes=1),
            (b - a).total_seconds(),
            a_minute - timedelta(minutes=a.minute % 15),
            a.date().replace(day=1),
            a.date(),
            a.hour,
            clock.DAY_NAMES[a.weekday()],
        )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.decimals(-1_000_000, 1_000_000, places=3), min_size=1, max_size=60),
    st.integers(1, 5),
)
def test_totals_and_means_are_exact_for_any_partitioning(
    spark, numbers, num_partitions
):
    df = create_local_df(
        spark, [(float(number),) for number in numbers], "x double"
    ).repartition(num_partitions)
    total = amounts.exact_sum("x")
    actual = df.agg(
        total, amounts.round_money(total), amounts.rounded_mean(total, F.count("x"))
    ).first()
    assert tuple(actual) == (
        sum(numbers),
        round_to_two_decimals(sum(numbers)),
        round_to_two_decimals(sum(numbers) / len(numbers)),
    )


def test_exact_sum_preserves_cent_precision_for_trillions_of_rows(spark):
    df = create_local_df(
        spark, [(999.49, 5_000_000_000_001)], "x double, copies bigint"
    )
    assert (
        df.agg(amounts.exact_sum("x", F.col("copies"))).first()[0]
        == Decimal("999.49") * 5_000_000_000_001
    )


def test_exact_sum_ignores_null_and_non_finite_values(spark):
    df = create_local_df(
        spark,
        [(1, 1.5), (1, float("nan")), (1, float("-inf")), (2, None)],
        "key int, x double",
    )
    assert values(df.groupBy("key").agg(amounts.exact_sum("x"))) == [
        (1, Decimal("1.5")),
        (2, None),
    ]


def test_round_measure_rounds_as_double_and_to_cents_as_decimal(spark):
    df = create_local_df(spark, [(-0.125,), (0.125,), (1.005,)], "x double")
    result_df = df.select(amounts.round_measure("x", 2), amounts.to_cents("x"))
    assert values(result_df) == [(-0.13, -13), (0.13, 13), (1.0, 101)]


def test_tip_rate_is_null_for_zero_total(spark):
    df = create_local_df(
        spark, [(1.0, 0.0), (1.0, 8.0)], "tip_amount double, total_amount double"
    )
    assert values(df.select(amounts.tip_rate())) == [None, 0.125]


def test_normalise_code_trims_spaces_and_uppercases_ascii_only(spark):
    df = create_local_df(spark, [(None,), ("  ",), (" y ",), ("qé",)], "code string")
    result_df = df.select(text.normalise_code("code"), text.is_yes("code"))
    assert values(result_df) == [
        (None, False),
        (None, False),
        ("Qé", False),
        ("Y", True),
    ]
