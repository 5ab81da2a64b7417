"""Logistic regression for the probability that a card payment includes a tip. Tip and total are not features."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import finite_or_null
from farehouse.learning.features import fit_and_save, log_bucket
from farehouse.operators.combine import union_by_name
from farehouse.operators.enrich import CARD, join_zone
from farehouse.operators.silver import AIRPORT_ZONES
from farehouse.session import create_local_df

CATEGORICAL_FEATURES = (
    "pickup_borough",
    "from_airport",
    "vendorid",
    "ratecodeid",
    "pickup_hour",
    "fare_band",
)


def label_card_payments(trips: DataFrame) -> DataFrame:
    """Filter to card payments with a non-null tip amount and add the ``tipped`` label."""
    card_payments = trips.filter(
        (F.col("payment_type") == CARD) & F.isnotnull("tip_amount")
    )
    return card_payments.withColumn("tipped", F.col("tip_amount") > 0)


def train(payments: DataFrame, zones: DataFrame, model_path: str) -> None:
    """Fit the model and save it."""
    weighted_samples = (
        _build_features(payments, zones)
        .groupBy(*CATEGORICAL_FEATURES, F.col("tipped").cast("double").alias("label"))
        .count()
    )
    # One pseudo-observation per class keeps the model defined on any training set and avoids probabilities of 0 or 1.
    prior = create_local_df(
        payments.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
    )
    estimator = LogisticRegression(weightCol="count", regParam=2e-3, tol=1e-5)
    fit_and_save(
        union_by_name([weighted_samples, prior]),
        CATEGORICAL_FEATURES,
        [],
        estimator,
        model_path,
        width=8192,
    )


def predict(payments: DataFrame, zones: DataFrame, model_path: str) -> DataFrame:
    """Add ``tip_probability`` from the saved model."""
    scored = PipelineModel.load(model_path).transform(_build_features(payments, zones))
    return scored.select(
        *payments.columns,
        vector_to_array(F.col("probability"))[1].alias("tip_probability")
    )


def _build_features(payments: DataFrame, zones: DataFrame) -> DataFrame:
    return join_zone(payments, zones, "pulocationid", "pickup").withColumns(
        {
            "from_airport": F.col("pulocationid").isin(*AIRPORT_ZONES),
            "fare_band": log_bucket(finite_or_null("fare_amount") + 1, 2),
        }
    )
