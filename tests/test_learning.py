"""Test the models against reference solutions, and against simple baselines on held-out data."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from farehouse.learning import anomalies, duration, queries, rhythms, tariff, tipping
from farehouse.learning.forecast import forecast_week
from tests.compare import run_sql
from tests.rows import accepted, make_trip, values, zones

EARLIER_MONTHS_FILTER = "file_start < (SELECT max(file_start) FROM yellow)"


def test_tariffs_match_least_squares(spark, data_dir):
    months = run_sql(
        data_dir,
        """SELECT file_year, file_month, list([1, trip_distance, duration_minutes]), list(fare_amount) FROM accepted
           WHERE ratecodeid = 1 AND fare_amount <= 1000 GROUP BY ALL ORDER BY 1, 2""",
    )
    actual = values(queries.fare_tariff_regression(spark, data_dir))
    for row, (year, month, design_matrix, fares) in zip(actual, months, strict=True):
        coefficients, (squared_error,), *_ = np.linalg.lstsq(
            np.array(design_matrix), np.array(fares)
        )
        assert row == pytest.approx(
            (
                year,
                month,
                len(fares),
                *coefficients,
                np.sqrt(squared_error / len(fares)),
            ),
            rel=1e-7,
        )


@pytest.mark.parametrize(
    ("miles_and_minutes", "expected"),
    [
        ([(1.1, 5), (2.3, 20), (7.7, 11)], pytest.approx((3, 2.5, 0.5, 0), abs=1e-9)),
        ([(1.1, 5), (2.3, 20)], (None,) * 4),
        ([(0.7, minutes) for minutes in range(1, 30)], (None,) * 4),
        ([(0.1 + 0.3 * minutes, minutes) for minutes in range(1, 30)], (None,) * 4),
    ],
)
def test_tariff_is_exact_when_full_rank_and_null_otherwise(
    spark, miles_and_minutes, expected
):
    trips = [
        make_trip(
            dropoff=minutes,
            trip_distance=miles,
            fare_amount=3 + 2.5 * miles + 0.5 * minutes,
        )
        for miles, minutes in miles_and_minutes
    ]
    assert (
        values(tariff.fit_tariffs(accepted(spark, trips).repartition(3)))[0][3:]
        == expected
    )


def test_duration_model_beats_linear_distance_baseline(spark, medium_dir):
    training_data = np.array(
        run_sql(
            medium_dir,
            f"SELECT trip_distance, seconds FROM accepted WHERE {EARLIER_MONTHS_FILTER}",
        )
    )
    holdout_df = queries.trip_duration_model(spark, medium_dir)
    miles, actual, predicted = np.array(
        values(holdout_df, "trip_distance", "actual_seconds", "predicted_seconds")
    ).T
    assert [(len(miles),)] == run_sql(
        medium_dir, f"SELECT count(*) FROM accepted WHERE NOT {EARLIER_MONTHS_FILTER}"
    )
    baseline = np.polyval(np.polyfit(*training_data.T, 1), miles)
    assert np.abs(predicted - actual).mean() <= 0.9 * np.abs(baseline - actual).mean()


def test_tip_model_beats_base_rate(spark, medium_dir):
    sql = f"SELECT avg((tip_amount > 0)::INT) FROM accepted WHERE payment_type = 1 AND {EARLIER_MONTHS_FILTER}"
    ((base_rate,),) = run_sql(medium_dir, sql)
    tipped, probability = np.array(
        values(
            queries.tip_propensity_model(spark, medium_dir), "tipped", "tip_probability"
        )
    ).T
    assert np.mean((probability - tipped) ** 2) <= 0.95 * np.mean(
        (base_rate - tipped) ** 2
    )


def test_predictions_handle_unseen_values_without_target_leakage(spark, tmp_path):
    unseen_values = {
        "pulocationid": 777,
        "vendorid": None,
        "ratecodeid": None,
        "fare_amount": float("nan"),
    }
    train_df = tipping.label_card_payments(
        accepted(spark, [make_trip(), make_trip(trip_distance=5, dropoff=20)])
    )
    holdout_df = accepted(
        spark,
        [
            make_trip(**unseen_values),
            make_trip(dropoff=300, tip_amount=0, total_amount=900, **unseen_values),
        ],
    )
    for model, column, upper_bound in (
        (duration, "predicted_seconds", 3600),
        (tipping, "tip_probability", 1),
    ):
        model_path = str(tmp_path / column)
        model.train(train_df, zones(spark), model_path)
        first, second = values(
            model.predict(holdout_df, zones(spark), model_path), column
        )
        assert 0 < first == second < upper_bound


def test_forecast_beats_hour_of_week_mean(spark, medium_dir):
    ((start, cutoff),) = run_sql(
        medium_dir,
        "SELECT min(file_start)::TIMESTAMP, max(file_start)::TIMESTAMP FROM yellow",
    )
    pickups = run_sql(
        medium_dir, "SELECT pulocationid, date_trunc('hour', pickup_at) FROM accepted"
    )
    training_counts = Counter(
        (zone, hour.weekday(), hour.hour)
        for zone, hour in pickups
        if start <= hour < cutoff
    )
    weekday_counts = Counter(
        (start + timedelta(days)).weekday() for days in range((cutoff - start).days)
    )

    forecast_rows = values(queries.zone_demand_forecast(spark, medium_dir))
    pickup_counts = Counter(pickups)
    grid = [
        (zone, cutoff + timedelta(hours=n))
        for zone in sorted({key[0] for key in training_counts})
        for n in range(168)
    ]
    assert [row[:3] for row in forecast_rows] == [
        (*zone_hour, pickup_counts[zone_hour]) for zone_hour in grid
    ]
    actual, forecast = np.array([row[2:] for row in forecast_rows]).T
    baseline = np.array(
        [
            training_counts[zone, hour.weekday(), hour.hour]
            / weekday_counts[hour.weekday()]
            for zone, hour in grid
        ]
    )
    assert forecast.min() >= 0
    assert np.sum((forecast - actual) ** 2) < np.sum((baseline - actual) ** 2)


def test_forecast_does_not_leak_future_data(spark):
    start = datetime(2024, 1, 1)
    cutoff = datetime(2024, 1, 15)
    trips_df = accepted(
        spark,
        [
            make_trip(start),
            make_trip(start + timedelta(7)),
            *[make_trip(cutoff + timedelta(hours=5))] * 9,
        ],
    )
    forecast_rows = values(
        forecast_week(trips_df, start.date(), cutoff.date()),
        "hour_start",
        "actual_trips",
        "forecast_trips",
    )
    assert [row for row in forecast_rows if any(row[1:])] == [
        (cutoff, 0, 1.0),
        (cutoff + timedelta(hours=5), 9, 0.0),
    ]


def test_clusters_converge_and_beat_time_of_day_baseline(spark, data_dir):
    hours_by_zone = dict(
        run_sql(
            data_dir,
            "SELECT pulocationid, list(pickup_hour) FROM accepted GROUP BY 1 HAVING count(*) >= 20",
        )
    )
    zone_ids, trip_counts, peak_hours, clusters, distances = np.array(
        values(queries.zone_profile_clusters(spark, data_dir))
    ).T
    hourly_counts = np.array(
        [
            np.bincount(hours_by_zone[zone], minlength=24)
            for zone in sorted(hours_by_zone)
        ]
    )
    profiles = hourly_counts / hourly_counts.sum(axis=1, keepdims=True)
    assert list(zone_ids) == sorted(hours_by_zone)
    assert (list(trip_counts), list(peak_hours)) == (
        list(hourly_counts.sum(axis=1)),
        list(hourly_counts.argmax(axis=1)),
    )

    def compute_centroid_distances(labels: np.ndarray) -> np.ndarray:
        return np.array(
            [
                ((profiles - profiles[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in labels
            ]
        )

    assert set(clusters) == {
        zone_ids[clusters == cluster].min() for cluster in clusters
    }
    assert len(set(clusters)) == 4
    np.testing.assert_allclose(
        distances, compute_centroid_distances(clusters).diagonal(), atol=1e-12
    )
    np.testing.assert_allclose(
        distances, compute_centroid_distances(clusters).min(axis=0), atol=1e-12
    )
    assert distances.sum() <= compute_centroid_distances(peak_hours // 6).trace()


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    trips = [
        make_trip(f"2024-01-15 0{zone % 2}:00", pulocationid=zone)
        for zone in range(1, 6)
    ]
    profiles_df = rhythms.build_zone_profiles(accepted(spark, trips), min_trips=1)
    assert values(rhythms.cluster_profiles(profiles_df), "cluster_id") == [
        1,
        1,
        1,
        2,
        2,
    ]


def test_flags_only_injected_anomalies_with_expected_signals(spark):
    rng = random.Random(3)

    def make_random_trip(
        vendor=1,
        miles=3.0,
        pace=5.0,
        rate=3.0,
        tip_ratio=0.2,
        extras=2.0,
        destination=2,
    ):
        miles *= rng.uniform(0.85, 1.15)
        fare = 3 + rate * miles
        tip = fare * tip_ratio * rng.uniform(0.5, 1.2)
        amounts = {
            "fare_amount": fare,
            "tip_amount": tip,
            "total_amount": fare + tip + extras,
        }
        minutes = miles * pace * rng.uniform(0.8, 1.25)
        return make_trip(
            dropoff=minutes,
            vendorid=vendor,
            trip_distance=miles,
            dolocationid=destination,
            **amounts,
        )

    normal_trips = [make_random_trip() for _ in range(300)] + [
        make_random_trip(miles=20, destination=132) for _ in range(300)
    ]
    anomalous_trips = [
        make_random_trip(11, miles=20),
        make_random_trip(12, pace=60),
        make_random_trip(13, rate=20),
        make_random_trip(14, tip_ratio=9),
        make_random_trip(15, extras=40),
    ]
    trips_df = accepted(
        spark,
        [
            *normal_trips,
            *anomalous_trips,
            make_trip(pulocationid=999, tip_amount=None, trip_distance=0.1),
        ],
    )
    scored_df = anomalies.score_trips(
        trips_df,
        zones(spark),
        anomalies.fit_baselines(trips_df, zones(spark)).checkpoint(),
    )
    expected = [
        (11, "distance"),
        (12, "pace"),
        (13, "fare"),
        (14, "tip"),
        (15, "extras"),
    ]
    assert (
        values(scored_df.filter("is_suspicious"), "vendorid", "main_signal") == expected
    )
    assert scored_df.filter("anomaly_score >= 0").count() == trips_df.count()
