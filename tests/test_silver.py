"""Tests for row validation, type conformance, surrogate keys and enrichment."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from farehouse.operators.contract import (
    YELLOW_CONTRACT,
    Rule,
    filter_valid_trips,
    quarantine_trips,
)
from farehouse.operators.enrich import enrich_trips
from farehouse.operators.silver import (
    CLEAN_COLUMNS,
    MissingFieldsError,
    clean_trips,
    conform_trip_types,
    curate_trips,
)
from tests.rows import HARBOUR, make_trip, values, yellow, zones

NAN = float("nan")


@pytest.mark.parametrize(
    ("record", "reason"),
    [
        (make_trip("2024-01-15 10:00:01", "2024-01-15 10:00:59"), None),
        (make_trip("2024-01-15 10:00:00", "2024-01-15 16:00:59"), None),
        (
            make_trip("2024-01-15 10:00:59", "2024-01-15 16:01:00"),
            "duration_over_360_minutes",
        ),
        (make_trip(dropoff=0), "invalid_time_order"),
        (make_trip(dropoff=None), "missing_dropoff_at"),
        (make_trip(None, fare_amount=-1), "missing_pickup_at; invalid_fare"),
        (make_trip(trip_distance=0.1, total_amount=0, fare_amount=0), None),
        (make_trip(trip_distance=100, total_amount=1000, fare_amount=NAN), None),
        (
            make_trip(trip_distance=0.09, total_amount=-0.01),
            "invalid_distance; invalid_total",
        ),
        (
            make_trip(trip_distance=100.01, total_amount=1000.01),
            "invalid_distance; invalid_total",
        ),
        (
            make_trip(trip_distance=NAN, total_amount=None),
            "invalid_distance; invalid_total",
        ),
        (
            make_trip(pulocationid=None, dolocationid=None),
            "missing_pickup_location; missing_dropoff_location",
        ),
        (make_trip(pulocationid=999, passenger_count=None, tip_amount=-5), None),
    ],
)
def test_row_is_accepted_or_quarantined_with_reasons(spark, record, reason):
    bronze_df = yellow(spark, [record])
    rules = YELLOW_CONTRACT.rules()
    assert values(quarantine_trips(bronze_df, rules), "rejection_reason") == (
        [reason] if reason else []
    )
    assert filter_valid_trips(bronze_df, rules).count() == (0 if reason else 1)


def test_row_is_quarantined_when_custom_rule_evaluates_to_null(spark):
    bronze_df = yellow(
        spark, [make_trip(passenger_count=count) for count in (None, 0, 1)]
    )
    rules = [
        *YELLOW_CONTRACT.rules(),
        Rule("no_passengers", F.col("passenger_count") > 0),
    ]
    assert values(filter_valid_trips(bronze_df, rules), "passenger_count") == [1]
    assert (
        values(quarantine_trips(bronze_df, rules), "rejection_reason")
        == ["no_passengers"] * 2
    )


def test_fractional_counts_round_half_to_even(spark):
    bronze_df = yellow(
        spark,
        [make_trip(passenger_count=n) for n in (None, 0.5, 2.5, 2.7)],
        passenger_count="double",
    )
    assert values(conform_trip_types(bronze_df), "passenger_count") == [None, 0, 2, 3]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("value", "kind"), [(2**40, "bigint"), (NAN, "double"), ("many", "string")]
)
def test_invalid_cast_raises_regardless_of_ansi_mode(spark, ansi, value, kind):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(PySparkException, match="passenger_count does not fit int"):
        conform_trip_types(
            yellow(session, [make_trip(passenger_count=value)], passenger_count=kind)
        ).collect()


def test_required_columns_are_case_insensitive_and_must_be_present(spark):
    bronze_df = yellow(spark, [make_trip()]).withColumnRenamed(
        "pulocationid", "PULocationID"
    )
    assert curate_trips(bronze_df).count() == 1
    with pytest.raises(MissingFieldsError, match="tip_amount"):
        conform_trip_types(bronze_df.drop("tip_amount"))


def test_surrogate_keys_are_ordered_by_time_then_route_with_duplicates_adjacent(spark):
    earlier_trip = make_trip("2024-01-14", pulocationid=9)
    records = [
        make_trip(passenger_count=None),
        make_trip(pulocationid=HARBOUR),
        make_trip(),
        earlier_trip,
        make_trip(),
    ]
    clean_df = clean_trips(yellow(spark, records).repartition(3))
    assert tuple(clean_df.columns) == CLEAN_COLUMNS
    expected = [(1, 9, 1), (2, 1, 1), (3, 1, 1), (4, 1, None), (5, HARBOUR, 1)]
    assert (
        values(clean_df, "trip_sk", "pickup_location_id", "passenger_count") == expected
    )


def test_airport_flag_uses_pickup_dropoff_or_rate_code_and_is_never_null(spark):
    records = [
        make_trip(dolocationid=HARBOUR, ratecodeid=None, fare_amount=1),
        make_trip(dolocationid=HARBOUR, ratecodeid=2, fare_amount=2),
        make_trip(dolocationid=HARBOUR, pulocationid=138, fare_amount=3),
        make_trip(dolocationid=132, ratecodeid=None, fare_amount=4),
    ]
    flags = values(
        curate_trips(yellow(spark, records)), "fare_amount", "is_airport_trip"
    )
    assert flags == [(1, 0), (2, 1), (3, 1), (4, 1)]


def test_enrichment_adds_zone_names_and_defaults_unmatched_values(spark):
    records = [
        make_trip(tip_amount=1, total_amount=3),
        make_trip(pulocationid=999, payment_type=None, total_amount=0),
    ]
    enriched_df = enrich_trips(curate_trips(yellow(spark, records)), zones(spark))
    assert values(
        enriched_df, "pickup_zone", "dropoff_borough", "payment_method", "tip_rate"
    ) == [
        ("Midtown", "Shore", "Credit card", 0.3333),
        ("Unknown", "Shore", "Other", None),
    ]
