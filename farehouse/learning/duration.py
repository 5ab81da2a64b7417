"""Trip duration prediction from features known at pickup: hour, pickup and dropoff boroughs, and planned distance.

The model is a linear regression on log pace (seconds per mile). Effects are therefore multiplicative, like
congestion, and predictions are positive and close to the typical duration rather than a mean skewed by stuck meters.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import elapsed_seconds
from farehouse.learning.features import (
    feature_cross,
    fit_and_save,
    log_bucket,
    time_of_week,
)
from farehouse.operators.combine import union_by_name
from farehouse.operators.enrich import join_pickup_dropoff_zones
from farehouse.session import create_local_df

CATEGORICAL_FEATURES = ("time_of_week", "boroughs", "distance_band")

# Prior on the pace, added to the training data with the weight of one trip.
PRIOR_SECONDS_PER_MILE = 300


def train(trips: DataFrame, zones: DataFrame, model_path: str) -> None:
    """Fit the model and save it."""
    log_pace = F.log(
        elapsed_seconds("pickup_at", "dropoff_at") / F.col("trip_distance")
    )
    training_data = (
        _build_features(trips, zones)
        .groupBy(*CATEGORICAL_FEATURES)
        .agg(
            F.count("*").alias("trips"),
            F.avg("log_miles").alias("log_miles"),
            F.avg(log_pace).alias("log_pace"),
        )
    )
    prior = [(1, 0.0, math.log(PRIOR_SECONDS_PER_MILE))]
    training_data = union_by_name(
        [
            training_data,
            create_local_df(
                trips.sparkSession,
                prior,
                "trips bigint, log_miles double, log_pace double",
            ),
        ]
    )
    estimator = LinearRegression(
        labelCol="log_pace",
        weightCol="trips",
        solver="normal",
        regParam=1e-4,
        standardization=False,
    )
    fit_and_save(
        training_data,
        CATEGORICAL_FEATURES,
        ["log_miles"],
        estimator,
        model_path,
        width=1024,
    )


def predict(trips: DataFrame, zones: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_seconds`` from the saved model."""
    scored = PipelineModel.load(model_path).transform(_build_features(trips, zones))
    return scored.select(
        *trips.columns,
        (F.exp("prediction") * F.col("trip_distance")).alias("predicted_seconds")
    )


def _build_features(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return join_pickup_dropoff_zones(trips, zones).withColumns(
        {
            "time_of_week": time_of_week(),
            "boroughs": feature_cross("pickup_borough", "dropoff_borough"),
            "distance_band": log_bucket("trip_distance", 2),
            "log_miles": F.log("trip_distance"),
        }
    )
