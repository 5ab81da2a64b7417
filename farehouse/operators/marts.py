"""The published marts and the run summary.

Every mart is built in two stages: additive totals, then the measures derived from them. Full builds, incremental merges
and streams share both stages, and therefore agree to the cent. ``by`` lists additional grouping columns, such as the
file month.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import (
    exact_sum,
    finite_or_null,
    round_money,
    rounded_mean,
    tip_rate,
)
from farehouse.functions.clock import day_name
from farehouse.functions.columns import zero_if_null
from farehouse.operators.combine import sum_totals, union_by_name
from farehouse.operators.enrich import join_zone

HOURLY_KEYS = ("pickup_date", "pickup_hour")
HOURLY_TOTALS = ("trips", "passengers", "minutes", "miles", "revenue")
ZONE_KEYS = ("pickup_borough", "pickup_zone")
ZONE_TOTALS = ("trips", "revenue", "tips", "miles")
LOCATION_TOTALS = (*ZONE_TOTALS, "airport_trips")
AIRPORT_TOTALS = ("trips", "revenue", "minutes", "tip_points", "rated_trips")


def trip_and_revenue_aggs() -> list[Column]:
    """Return the trip count and revenue aggregates shared by most trip summaries."""
    return [F.count("*").alias("trips"), exact_sum("total_amount").alias("revenue")]


def hourly_totals(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate additive totals by pickup date and hour."""
    return clean.groupBy(*by, *HOURLY_KEYS).agg(
        *trip_and_revenue_aggs(),
        F.sum("passenger_count").alias("passengers"),
        F.sum("duration_minutes").alias("minutes"),
        exact_sum("trip_distance").alias("miles"),
    )


def hourly_measures(totals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive the hourly mart from :func:`hourly_totals`."""
    return totals_df.select(
        *by,
        *HOURLY_KEYS,
        day_name("pickup_date").alias("pickup_day_name"),
        "trips",
        "passengers",
        rounded_mean("minutes", "trips").alias("avg_duration_minutes"),
        rounded_mean("miles", "trips").alias("avg_trip_distance"),
        round_money("revenue").alias("gross_revenue"),
    )


def hourly_demand(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate trips, passengers, duration, distance and revenue for each pickup date and hour that has trips."""
    return hourly_measures(hourly_totals(clean, by), by)


def zone_totals(
    trips_df: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate the zone mart's additive totals by the given keys."""
    return trips_df.groupBy(*group_keys).agg(
        *trip_and_revenue_aggs(),
        exact_sum("tip_amount").alias("tips"),
        exact_sum("trip_distance").alias("miles"),
        *extra_aggs,
    )


def zone_measures(totals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive the zone mart from :func:`zone_totals` grouped by borough and zone name."""
    return totals_df.select(
        *by,
        *ZONE_KEYS,
        "trips",
        round_money("revenue").alias("gross_revenue"),
        round_money("tips").alias("tips"),
        rounded_mean("miles", "trips").alias("avg_trip_distance"),
        rounded_mean("revenue", "trips").alias("avg_ticket"),
    )


def location_totals(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`zone_totals` and airport trips by pickup location ID, independently of the zone lookup."""
    airport_trips = F.count_if(F.col("is_airport_trip") == 1).alias("airport_trips")
    return zone_totals(clean, [*by, "pickup_location_id"], airport_trips)


def named_zone_measures(
    totals_df: DataFrame, zones: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Derive the zone mart from :func:`location_totals`, combining IDs with the same borough and zone name."""
    enriched_df = join_zone(totals_df, zones, "pickup_location_id", "pickup")
    return zone_measures(sum_totals(enriched_df, [*by, *ZONE_KEYS], ZONE_TOTALS), by)


def zone_revenue(
    clean: DataFrame, zones: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate trips, revenue, tips, distance and average ticket by pickup borough and zone."""
    return named_zone_measures(location_totals(clean, by), zones, by)


def enriched_zone_revenue(enriched: DataFrame) -> DataFrame:
    """Compute :func:`zone_revenue` for trips already enriched with zone names."""
    return zone_measures(zone_totals(enriched, ZONE_KEYS))


def airport_totals(
    clean: DataFrame, by: Sequence[str] = (), rate: Column | None = None
) -> DataFrame:
    """Aggregate additive totals of airport trips by day. Tip rates are unrounded unless ``rate`` overrides them."""
    # Sum rates in basis points to preserve ten decimal places.
    basis_points = (tip_rate() if rate is None else rate) * 10_000
    return (
        clean.filter(F.col("is_airport_trip") == 1)
        .groupBy("pickup_date", *by)
        .agg(
            *trip_and_revenue_aggs(),
            F.sum("duration_minutes").alias("minutes"),
            exact_sum(basis_points).alias("tip_points"),
            F.count(finite_or_null(basis_points)).alias("rated_trips"),
        )
    )


def airport_measures(totals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive an airport mart from :func:`airport_totals`."""
    return totals_df.select(
        "pickup_date",
        *by,
        F.col("trips").alias("airport_trips"),
        round_money("revenue").alias("airport_revenue"),
        (rounded_mean("tip_points", "rated_trips", digits=0) / 10_000).alias(
            "avg_tip_rate"
        ),
        rounded_mean("minutes", "trips").alias("avg_duration_minutes"),
    )


def airport_daily(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate airport trip volume, revenue, tip rate and duration by day. The tip rate averages unrounded ratios."""
    return airport_measures(airport_totals(clean, by), by)


def airport_by_zone(enriched: DataFrame) -> DataFrame:
    """Compute the airport measures by day and pickup zone. The tip rate averages the stored four-decimal rates."""
    return airport_measures(
        airport_totals(enriched, ZONE_KEYS, F.col("tip_rate")), ZONE_KEYS
    )


def count_rows(df: DataFrame, output_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count as ``output_col``."""
    return df.groupBy(*by).agg(F.count("*").alias(output_col))


def count_distinct_values(
    df: DataFrame, input_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact count of distinct non-null values in a column."""
    return df.groupBy(*by).agg(F.count_distinct(input_col).alias(output_col))


def run_summary(
    bronze_df: DataFrame,
    clean: DataFrame,
    rejected_df: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Summarise a run: independent row counts of the three layers, coverage, revenue and the acceptance rate."""
    return run_summary_from_totals(
        bronze_df, location_totals(clean, by), rejected_df, by
    )


def run_summary_from_totals(
    bronze_df: DataFrame,
    totals_df: DataFrame,
    rejected_df: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build :func:`run_summary` from the :func:`location_totals` of the clean trips."""
    layers_df = union_by_name(
        [
            count_rows(bronze_df, "raw_rows", by),
            count_rows(rejected_df, "rejected_rows", by),
            totals_df,
        ]
    )
    return layers_df.groupBy(*by).agg(
        zero_if_null(F.sum("raw_rows")).alias("raw_rows"),
        zero_if_null(F.sum("trips")).alias("clean_rows"),
        zero_if_null(F.sum("rejected_rows")).alias("rejected_rows"),
        F.count("pickup_location_id").alias("pickup_zones"),
        zero_if_null(F.sum("airport_trips")).alias("airport_trips"),
        round_money(F.sum("revenue")).alias("gross_revenue"),
        rounded_mean(zero_if_null(F.sum("trips")) * 100, F.sum("raw_rows")).alias(
            "acceptance_rate_pct"
        ),
    )


def mart_row_counts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``rows`` for each mart. An empty mart has a count of 0."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"))
        for name, df in marts.items()
    )


def mart_keys(mart_df: DataFrame) -> list[str]:
    """Return the key columns that uniquely identify a row of the given mart."""
    return [name for name in (*HOURLY_KEYS, *ZONE_KEYS) if name in mart_df.columns]


def export_sort_order(mart_df: DataFrame) -> list[Column]:
    """Return the export sort order: oldest first for dated marts, revenue descending then name for the zone mart."""
    key_order = [F.asc(name) for name in mart_keys(mart_df)]
    return (
        key_order
        if "pickup_date" in mart_df.columns
        else [F.desc("gross_revenue"), *key_order]
    )
