"""Test audits against hand-calculated results."""

from datetime import date

import pytest

from farehouse.audits.lateness import estimate_late_trips
from farehouse.audits.quarantine import suggest_distances
from farehouse.operators.services import unify_services
from farehouse.plans import build, quality
from tests.rows import HARBOUR, make_trip, values, yellow, zones


def test_late_trip_estimate_applies_historical_growth_to_recent_months(spark):
    # Keyed by (pickup month, file month). January and February combined grew by 1/5 at lag 1, January by 1/12 at lag 2.
    trip_counts = {(1, 1): 10, (1, 2): 2, (1, 3): 1, (2, 2): 20, (2, 3): 4, (3, 3): 30}
    records = [
        make_trip(f"2024-0{month}-15", file_month=file_month)
        for (month, file_month), n in trip_counts.items()
        for _ in range(n)
    ]
    forecast = estimate_late_trips(
        unify_services({"yellow": yellow(spark, [*records, make_trip("2003-01-01")])})
    )
    assert values(forecast.drop("service")) == [
        (date(2024, 1, 1), 2, 13, 0),
        (date(2024, 2, 1), 1, 24, pytest.approx(2)),
        (date(2024, 3, 1), 0, 30, pytest.approx(9)),
    ]


def test_suggests_distance_only_for_known_routes_with_no_other_violations(spark):
    valid_trips = [make_trip(trip_distance=miles) for miles in (1, 2, 3, 4, 5, 90)]
    invalid_trips = [
        make_trip(trip_distance=None),
        make_trip(trip_distance=0, dolocationid=HARBOUR),
        make_trip(None, trip_distance=0),
    ]
    suggestions = suggest_distances(yellow(spark, valid_trips + invalid_trips))
    assert values(suggestions, "trip_distance", "suggested_distance") == [
        (None, 3),
        (0, None),
    ]


def test_detects_stale_marts_after_silver_changes(spark, warehouse):
    bronze = yellow(
        spark,
        [make_trip("2024-01-15"), make_trip("2024-01-16"), make_trip("2024-01-17")],
    )
    build.build_silver(warehouse, bronze)
    build.build_gold(warehouse, bronze, zones(spark))
    assert values(quality.compare_marts(warehouse), "status") == ["PASS"] * 3

    build.build_silver(
        warehouse,
        yellow(
            spark,
            [
                make_trip("2024-01-15"),
                make_trip("2024-01-16", 20),
                make_trip("2024-01-18"),
            ],
        ),
    )
    assert values(quality.compare_marts(warehouse)) == [
        ("gold.mart_airport_trips", 3, 1, 1, 1, "FAIL"),
        ("gold.mart_hourly_demand", 3, 1, 1, 1, "FAIL"),
        ("gold.mart_zone_revenue", 1, 0, 0, 0, "PASS"),
    ]
