"""Billing audits for trips that pass the row contract."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import (
    to_cents,
    exact_sum,
    finite_or_null,
    round_money_or_zero,
)
from farehouse.functions.columns import sum_columns, zero_if_null
from farehouse.operators.combine import explode_variants
from farehouse.operators.contract import YELLOW_CONTRACT, is_accepted
from farehouse.operators.joins import lookup_join
from farehouse.operators.quantiles import quantile_rank, values_at_ranks
from farehouse.operators.services import (
    ROUTE_KEYS,
    TRIP_NATURAL_KEY,
    YELLOW_CHARGES,
    normalize_time_columns,
)
from farehouse.operators.silver import AIRPORT_RATE_CODE, AIRPORT_ZONES
from farehouse.sources.months import FILE_MONTH
from farehouse.sources.scratch import materialize


def audit_total_mismatches(trips: DataFrame) -> DataFrame:
    """Count and sum the mismatches between billed totals and itemised charges, per file and vendor."""
    itemised_cents = sum_columns(
        zero_if_null(finite_or_null(to_cents(name))) for name in YELLOW_CHARGES
    )
    residual = F.col("residual")
    return (
        trips.withColumn("residual", to_cents("total_amount") - itemised_cents)
        .groupBy(*FILE_MONTH, "vendorid")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(residual == 0).alias("balanced_trips"),
            F.count_if(residual > 0).alias("over_trips"),
            F.count_if(residual < 0).alias("under_trips"),
            (F.sum(F.when(residual > 0, residual).otherwise(0)) / 100).alias(
                "over_amount"
            ),
            (F.sum(F.when(residual < 0, -residual).otherwise(0)) / 100).alias(
                "under_amount"
            ),
        )
    )


def count_non_finite_amounts(bronze: DataFrame) -> DataFrame:
    """Count the NaN and infinite amounts excluded from totals, per file and column, for raw and accepted rows."""
    accepted = is_accepted(YELLOW_CONTRACT.rules())

    def non_finite_counts(name: str) -> dict[str, Column]:
        is_non_finite = F.isnotnull(name) & F.isnull(finite_or_null(name))
        metrics = {
            "raw_rows": F.count_if(is_non_finite),
            "accepted_rows": F.count_if(is_non_finite & accepted),
        }
        return {"column_name": F.lit(name), **metrics}

    return bronze.groupBy(*FILE_MONTH).agg(
        explode_variants(map(non_finite_counts, (*YELLOW_CHARGES, "total_amount")))
    )


def compute_revenue_net_of_reversals(bronze: DataFrame) -> DataFrame:
    """Compute daily gross and net revenue, where a reversal cancels a charge with the same trip key and amount.

    Charges and reversals are counted per key in one aggregation. The smaller count is the number of matches, which
    avoids a pairwise join no matter how many duplicates a record has.
    """
    flagged = normalize_time_columns(
        bronze.withColumn("is_charge", is_accepted(YELLOW_CONTRACT.rules()))
    )
    is_charge = F.col("is_charge")
    is_reversal = (F.col("total_amount") < 0) & F.isnotnull("pickup_at")
    counts_by_key = (
        flagged.filter(is_charge | is_reversal)
        .groupBy(*TRIP_NATURAL_KEY, F.abs("total_amount").alias("amount"))
        .agg(
            F.count_if(is_charge).alias("charges"),
            F.count_if(~is_charge).alias("reversals"),
        )
    )
    charges = F.col("charges")
    cancelled = F.least("charges", "reversals")
    revenue_weights = {
        "gross_revenue": charges,
        "cancelled_revenue": cancelled,
        "net_revenue": charges - cancelled,
    }
    return counts_by_key.groupBy(
        F.col("pickup_at").cast("date").alias("pickup_date")
    ).agg(
        F.sum(charges).alias("charges"),
        F.sum("reversals").alias("reversals"),
        F.sum(cancelled).alias("cancelled"),
        *(
            round_money_or_zero(exact_sum("amount", weight)).alias(name)
            for name, weight in revenue_weights.items()
        ),
    )


def summarise_flat_fares(trips: DataFrame) -> DataFrame:
    """Summarise flat-rate airport trips per file: modal fare, trips at other fares and trips with no airport zone.

    The rate code alone qualifies a trip for the airport marts, so ``no_airport_trips`` shows how much they overcount.
    """
    at_airport = F.col("pulocationid").isin(*AIRPORT_ZONES) | F.col(
        "dolocationid"
    ).isin(*AIRPORT_ZONES)
    by_fare = (
        trips.filter(F.col("ratecodeid") == AIRPORT_RATE_CODE)
        .groupBy(*FILE_MONTH, "fare_amount")
        .agg(F.count("*").alias("trips"), F.count_if(~at_airport).alias("elsewhere"))
    )
    return by_fare.groupBy(*FILE_MONTH).agg(
        F.sum("trips").alias("trips"),
        F.min(F.struct(-F.col("trips"), "fare_amount"))["fare_amount"].alias(
            "usual_fare"
        ),
        (F.sum("trips") - F.max("trips")).alias("other_fare_trips"),
        F.sum("elsewhere").alias("no_airport_trips"),
    )


def find_fare_outliers(
    trips: DataFrame, min_route_trips: int = 5, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips billed more than ``iqr_multiplier`` interquartile ranges above their route's upper quartile."""
    quartiles = values_at_ranks(
        trips,
        ROUTE_KEYS,
        "total_amount",
        {"q1": quantile_rank(1, 4), "q3": quantile_rank(3, 4)},
        5,
    )
    thresholds = quartiles.filter(F.col("size") >= min_route_trips).withColumnRenamed(
        "size", "route_trips"
    )
    thresholds = thresholds.withColumn(
        "fence_cents",
        to_cents("q3") + iqr_multiplier * (to_cents("q3") - to_cents("q1")),
    )
    trip_details = trips.select(
        "pickup_at", *ROUTE_KEYS, "trip_distance", "total_amount"
    )
    return (
        lookup_join(trip_details, materialize(thresholds), ROUTE_KEYS, "inner")
        .filter(to_cents("total_amount") > F.col("fence_cents"))
        .select(*trip_details.columns, "route_trips", "q1", "q3")
    )
