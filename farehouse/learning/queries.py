"""Named queries that run the models over a data directory. The latest file month is held out for predictions."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.clock import EPOCH, elapsed_seconds
from farehouse.learning import anomalies, duration, forecast, rhythms, tariff, tipping
from farehouse.operators.services import ROUTE_KEYS, TRIP_NATURAL_KEY
from farehouse.sources.lakehouse import create_scratch_warehouse
from farehouse.sources.months import file_month_filter
from farehouse.sources.scratch import run_folder
from farehouse.sources.tables import accepted_trips, taxi_zones, yellow_months


def fare_tariff_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's base fare and per-mile and per-minute rates to reveal price changes."""
    return tariff.fit_tariffs(accepted_trips(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trip duration model on earlier months and predict durations for the latest month."""
    train_trips, test_trips = _train_test_split(
        accepted_trips(spark, data_dir), data_dir
    )
    zones = taxi_zones(spark, data_dir)
    model_path = run_folder(spark, "duration-model")
    duration.train(train_trips, zones, model_path)
    actual_seconds = elapsed_seconds("pickup_at", "dropoff_at").alias("actual_seconds")
    predictions = duration.predict(test_trips, zones, model_path)
    return predictions.select(
        "pickup_at", *ROUTE_KEYS, "trip_distance", actual_seconds, "predicted_seconds"
    )


def tip_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tip propensity model on earlier months' card payments and score those of the latest month."""
    train_trips, test_trips = _train_test_split(
        tipping.label_card_payments(accepted_trips(spark, data_dir)), data_dir
    )
    zones = taxi_zones(spark, data_dir)
    model_path = run_folder(spark, "tip-model")
    tipping.train(train_trips, zones, model_path)
    predictions = tipping.predict(test_trips, zones, model_path)
    return predictions.select(
        "pickup_at", *ROUTE_KEYS, "fare_amount", "tipped", "tip_probability"
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every zone's hourly pickups for the first week of the latest month."""
    month_starts = [month.first_day for month in yellow_months(spark, data_dir)] or [
        EPOCH.date()
    ]
    return forecast.forecast_week(
        accepted_trips(spark, data_dir), month_starts[0], month_starts[-1]
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the zones into four groups by daily demand profile."""
    return rhythms.cluster_profiles(
        rhythms.build_zone_profiles(accepted_trips(spark, data_dir))
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store peer group baselines, then score every accepted trip against them."""
    trips = accepted_trips(spark, data_dir)
    zones = taxi_zones(spark, data_dir)
    baselines = create_scratch_warehouse(spark, "anomalies").replace(
        anomalies.BASELINES_TABLE, anomalies.fit_baselines(trips, zones)
    )
    output_cols = (
        *TRIP_NATURAL_KEY,
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    scored = anomalies.score_trips(trips, zones, baselines)
    return scored.select(
        *output_cols, *(name for name in scored.columns if name not in trips.columns)
    )


def _train_test_split(trips: DataFrame, data_dir: str) -> tuple[DataFrame, DataFrame]:
    in_latest_file = file_month_filter(yellow_months(trips.sparkSession, data_dir)[-1:])
    return trips.filter(~in_latest_file), trips.filter(in_latest_file)
