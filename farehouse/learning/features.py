"""Feature engineering and model persistence shared by the trip models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import is_weekend
from farehouse.functions.columns import as_column
from farehouse.sources.scratch import materialize


def log_bucket(value: Column | str, buckets_per_doubling: int) -> Column:
    """Return the log-scale bucket index of a positive value, so bucket widths suit both short and long trips."""
    return F.floor(F.log2(as_column(value)) * buckets_per_doubling)


def feature_cross(*columns: Column | str) -> Column:
    """Cross the columns into a single feature with one category per combination of values."""
    return F.concat_ws("|", *columns)


def time_of_week() -> Column:
    """Cross the pickup hour with a weekend flag."""
    return feature_cross(is_weekend("pickup_date"), "pickup_hour")


def fit_and_save(
    training_data: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    estimator: Estimator,
    path: str,
    width: int,
) -> None:
    """Fit a feature hashing and ``estimator`` pipeline on weighted aggregates and save it. ``path`` must not exist.

    Features are hashed into ``width`` dimensions, so the model needs no vocabulary and accepts null or unseen values.
    """
    hasher = FeatureHasher(
        numFeatures=width,
        inputCols=[*categorical_cols, *numeric_cols],
        categoricalCols=list(categorical_cols),
        outputCol="features",
    )
    Pipeline(stages=[hasher, estimator]).fit(materialize(training_data)).save(path)
