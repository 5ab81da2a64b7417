"""Least-squares estimation of each month's meter tariff from its fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import lookup_join
from farehouse.sources.months import FILE_MONTH
from farehouse.sources.scratch import materialize

STANDARD_RATE_CODE = 1
MAX_FARE = 1000

# Distance and duration are treated as collinear when the unexplained variance ratio (1 - r^2) is at most this.
COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit ``base_fare``, ``per_mile`` and ``per_minute`` to each file's standard-rate trips and report the ``rmse``.

    All four are null when the fit is underdetermined. RMSE is computed in a second pass, because deriving it from
    the variances loses all precision when the fit is good.
    """
    metered_trips = trips.filter(
        (F.col("ratecodeid") == STANDARD_RATE_CODE) & (F.col("fare_amount") <= MAX_FARE)
    )
    miles = F.col("trip_distance")
    minutes = F.col("duration_minutes")
    fare = F.col("fare_amount")

    var_miles = F.var_pop(miles)
    var_minutes = F.var_pop(minutes)
    cov_miles_minutes = F.covar_pop(miles, minutes)
    cov_miles_fare = F.covar_pop(miles, fare)
    cov_minutes_fare = F.covar_pop(minutes, fare)
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    both_vary = (F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))
    divisor = F.when(
        both_vary & (determinant > COLLINEARITY_TOLERANCE * var_miles * var_minutes),
        determinant,
    )
    per_mile = (
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes
    ) / divisor
    tariffs = metered_trips.groupBy(*FILE_MONTH).agg(
        F.count("*").alias("trips"),
        (F.avg(fare) - per_mile * F.avg(miles) - per_minute * F.avg(minutes)).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
    )

    residual = fare - (
        F.col("base_fare") + F.col("per_mile") * miles + F.col("per_minute") * minutes
    )
    trips_with_tariffs = lookup_join(
        metered_trips, materialize(tariffs), FILE_MONTH, "inner"
    )
    return trips_with_tariffs.groupBy(*tariffs.columns).agg(
        F.sqrt(F.avg(residual * residual)).alias("rmse")
    )
