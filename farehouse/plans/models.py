"""The model layer for analysts: a staging view over silver, the enriched trips, three marts, and their data tests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum, round_money
from farehouse.functions.columns import zero_if_null
from farehouse.operators import marts
from farehouse.operators.column_tests import check_not_null, check_unique
from farehouse.operators.combine import sum_totals, union_by_name
from farehouse.operators.enrich import enrich_trips
from farehouse.operators.silver import CLEAN_COLUMNS, stage_trips
from farehouse.plans.build import CLEAN, ZONES
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Warehouse

LAYER = "models"

STAGED = "stg_yellow_trips"
ENRICHED = "int_trip_enriched"
HOURLY = "mart_hourly_demand"
ZONE = "mart_zone_revenue"
AIRPORT = "mart_airport_trips"

MART_MODELS = {
    HOURLY: marts.hourly_demand,
    ZONE: marts.enriched_zone_revenue,
    AIRPORT: marts.airport_by_zone,
}

# Data tests: the not-null and uniqueness constraints for each model.
NOT_NULL_COLUMNS = {
    STAGED: ("trip_sk", "pickup_at", "total_amount"),
    ENRICHED: ("trip_sk", "pickup_borough"),
    HOURLY: ("pickup_date", "pickup_hour", "trips"),
    ZONE: ("pickup_zone", "gross_revenue"),
    AIRPORT: ("pickup_date",),
}
UNIQUE_KEYS = {STAGED: "trip_sk", ENRICHED: "trip_sk"}

# The grain and trip count column of each mart.
_MART_GRAINS = {
    HOURLY: (marts.HOURLY_KEYS, "trips"),
    ZONE: (marts.ZONE_KEYS, "trips"),
    AIRPORT: (("pickup_date", *marts.ZONE_KEYS), "airport_trips"),
}


def build_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Atomically rebuild all five models from the stored clean table and zone lookup, and return them by name."""
    with warehouse.replacing() as txn:
        txn.define_view(f"{LAYER}.{STAGED}", CLEAN, CLEAN_COLUMNS)
        enriched = write_enriched(
            txn, stage_trips(warehouse.read(CLEAN)), warehouse.read(ZONES)
        )
        txn.replace_all(
            {
                f"{LAYER}.{name}": build_mart(enriched)
                for name, build_mart in MART_MODELS.items()
            }
        )
    return read_models(warehouse)


def write_enriched(
    warehouse: Warehouse, clean: DataFrame, zones: DataFrame
) -> DataFrame:
    """Overwrite the enriched trip table, and return the stored rows."""
    return warehouse.materialize(
        f"{LAYER}.{ENRICHED}", enrich_trips(clean, zones), "table"
    )


def read_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the stored models, keyed by name."""
    return {
        name: warehouse.read(f"{LAYER}.{name}")
        for name in (STAGED, ENRICHED, *MART_MODELS)
    }


def describe_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Report each model's materialization, row count, trips and revenue, to detect joins that drop or duplicate rows.

    A mart's revenue is computed from its underlying trips, because the mart's own values are rounded per row.
    """
    base_grain = ["is_airport_trip", *marts.HOURLY_KEYS, *marts.ZONE_KEYS]
    totals = materialize(
        models[ENRICHED].groupBy(*base_grain).agg(*marts.trip_and_revenue_aggs())
    )

    def summarize_model(name: str) -> DataFrame:
        if name == STAGED:
            return models[name].agg(
                F.count("*"), F.count("*"), round_money(exact_sum("total_amount"))
            )
        if name == ENRICHED:
            return totals.agg(
                zero_if_null(F.sum("trips")),
                zero_if_null(F.sum("trips")),
                round_money(F.sum("revenue")),
            )
        grain, trip_count_col = _MART_GRAINS[name]
        revenue = sum_totals(
            totals.filter("is_airport_trip = 1") if name == AIRPORT else totals,
            grain,
            ["revenue"],
        )
        joined = models[name].join(revenue, list(grain), "left")
        return joined.agg(
            F.count("*"),
            zero_if_null(F.sum(trip_count_col)),
            round_money(F.sum("revenue")),
        )

    return union_by_name(
        summarize_model(name)
        .select(F.lit(name), F.lit("view" if name == STAGED else "table"), "*")
        .toDF("model", "kind", "row_count", "trips", "revenue")
        for name in models
    )


def check_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run every data test and return the results. A failing test does not stop the others."""
    results = [
        (name, check_not_null(models[name], columns))
        for name, columns in NOT_NULL_COLUMNS.items()
    ]
    results += [
        (name, check_unique(models[name], column))
        for name, column in UNIQUE_KEYS.items()
    ]
    return union_by_name(
        result.select(F.lit(name).alias("model"), "*") for name, result in results
    )
