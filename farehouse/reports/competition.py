"""Reports comparing taxis with for-hire vehicle companies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum, safe_divide
from farehouse.functions.clock import DAY, elapsed_seconds, month_start
from farehouse.functions.columns import sum_columns, zero_if_null
from farehouse.functions.text import is_yes
from farehouse.operators.combine import join_aggregates
from farehouse.operators.enrich import join_zone
from farehouse.operators.joins import asof_join
from farehouse.operators.quantiles import quantile_rank, values_at_ranks
from farehouse.operators.services import ROUTE_KEYS, SERVICE_CONTRACTS


def market_share(service_trips: DataFrame) -> DataFrame:
    """Compute each service's pickup count and share, and the market leader, by month and zone.

    Rows need only a pickup time, a pickup location and a non-negative fare to be counted.
    """
    counts = (
        service_trips.dropna(subset=["pickup_at", "pulocationid"])
        .filter(F.col("fare_amount") >= 0)
        .groupBy(month_start("pickup_at").alias("pickup_month"), "pulocationid")
        .agg(
            *(
                F.count_if(F.col("service") == service).alias(f"{service}_count")
                for service in SERVICE_CONTRACTS
            )
        )
    )
    count_cols = {service: F.col(f"{service}_count") for service in SERVICE_CONTRACTS}
    share_cols = {
        f"{service}_share": count / sum_columns(count_cols.values())
        for service, count in count_cols.items()
    }
    max_count = F.greatest(*count_cols.values())
    leader = F.coalesce(
        *(F.when(count == max_count, service) for service, count in count_cols.items())
    )
    return counts.withColumns({**share_cols, "leader": leader})


def passenger_waits(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the mean and p90 request-to-pickup wait by company, borough and wheelchair request flag.

    Pickups that precede their request are counted, but excluded from both wait metrics.
    """
    keys = ["hvfhs_license_num", "pickup_borough", "wheelchair_request"]
    wait = elapsed_seconds("request_datetime", "pickup_datetime")
    enriched = join_zone(
        rides.dropna(subset=["request_datetime", "pickup_datetime"]),
        zones,
        "pulocationid",
        "pickup",
    )
    waits = enriched.withColumns(
        {
            "wheelchair_request": is_yes("wav_request_flag"),
            "wait": F.when(wait >= 0, wait),
        }
    )
    wait_stats = waits.groupBy(*keys).agg(
        F.count("*").alias("trips"),
        F.count_if(F.isnull("wait")).alias("early_pickups"),
        safe_divide(exact_sum("wait"), F.count("wait")).alias("avg_wait_seconds"),
    )
    p90_waits = values_at_ranks(
        waits, keys, "wait", {"p90_wait_seconds": quantile_rank(9, 10)}, band_width=60
    )
    return join_aggregates([wait_stats, p90_waits.drop("size")], keys)


def compare_hire_to_cab_fares(rides: DataFrame, cab_trips: DataFrame) -> DataFrame:
    """Compare for-hire fares with the route's latest cab fare in the preceding 24 hours, by company and hour."""
    fare = F.col("base_passenger_fare")
    cab_fare = F.col("cab_fare")
    ride_count = F.col("count")
    hire_fares = (
        rides.dropna(subset=["pickup_datetime", *ROUTE_KEYS])
        .filter(fare > 0)
        .groupBy(
            *ROUTE_KEYS, F.col("pickup_datetime").alias("at"), "hvfhs_license_num", fare
        )
        .count()
    )
    cab_fares = cab_trips.groupBy(*ROUTE_KEYS, F.col("pickup_at").alias("at")).agg(
        F.min("fare_amount").alias("cab_fare")
    )
    matches = asof_join(
        hire_fares.select(*ROUTE_KEYS, "at").distinct(),
        cab_fares,
        ROUTE_KEYS,
        "at_or_before",
        DAY,
    )
    is_matched = cab_fare.isNotNull()
    return (
        hire_fares.join(matches, [*ROUTE_KEYS, "at"])
        .groupBy("hvfhs_license_num", F.hour("at").cast("long").alias("pickup_hour"))
        .agg(
            F.sum(ride_count).alias("rides"),
            zero_if_null(F.sum(F.when(is_matched, ride_count))).alias("matched"),
            zero_if_null(F.sum(F.when(fare < cab_fare, ride_count))).alias("cheaper"),
            safe_divide(
                F.sum(F.when(is_matched, fare * ride_count)),
                F.sum(cab_fare * ride_count),
            ).alias("fare_ratio"),
        )
    )
