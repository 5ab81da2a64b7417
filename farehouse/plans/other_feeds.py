"""Green taxi and for-hire feeds, processed with the same contract, quarantine and reconciliation as yellow taxis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum, round_money, safe_divide
from farehouse.functions.columns import zero_if_null
from farehouse.functions.text import is_yes, normalise_code
from farehouse.operators.combine import union_by_name
from farehouse.operators.contract import filter_valid_trips, quarantine_trips
from farehouse.operators.enrich import join_zone
from farehouse.operators.gates import require_reconciled
from farehouse.operators.marts import count_rows
from farehouse.operators.services import SERVICE_CONTRACTS, normalize_time_columns
from farehouse.sources.months import FILE_MONTH
from farehouse.sources.warehouse import Warehouse

GREEN_MART = "gold.mart_green_monthly"
HIRE_MART = "gold.mart_hire_daily"
UNIFIED = "silver.unified_trips"

# trip_type codes in the green taxi feed.
STREET_HAIL, DISPATCH = 1, 2


def validate_feed(
    warehouse: Warehouse, service: str, bronze: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write a feed's clean and quarantine tables, reconcile their row counts with bronze, and return both."""
    contract = SERVICE_CONTRACTS[service]
    rules = contract.rules()
    clean, rejected = warehouse.replace_all(
        {
            f"silver.{service}_trips_clean": normalize_time_columns(
                filter_valid_trips(bronze, rules), contract
            ),
            f"silver.{service}_trips_rejected": quarantine_trips(bronze, rules),
        }
    ).values()
    require_reconciled(bronze, clean, rejected)
    return clean, rejected


def build_green(warehouse: Warehouse, bronze: DataFrame, zones: DataFrame) -> DataFrame:
    """Validate green trips and write row counts, trip type counts and revenue by file month and pickup borough."""
    clean, rejected = validate_feed(warehouse, "green", bronze)
    group_keys = [*FILE_MONTH, "pulocationid"]
    clean_totals = clean.groupBy(*group_keys).agg(
        F.count("*").alias("clean_rows"),
        F.count_if(F.col("trip_type") == STREET_HAIL).alias("street_hail_trips"),
        F.count_if(F.col("trip_type") == DISPATCH).alias("dispatched_trips"),
        exact_sum("total_amount").alias("revenue"),
    )
    totals = union_by_name(
        [clean_totals, count_rows(rejected, "rejected_rows", group_keys)]
    )
    counts = {
        name: zero_if_null(F.sum(name))
        for name in (
            "clean_rows",
            "rejected_rows",
            "street_hail_trips",
            "dispatched_trips",
        )
    }
    mart = (
        join_zone(totals, zones, "pulocationid", "pickup")
        .groupBy(*FILE_MONTH, "pickup_borough")
        .agg(
            (counts["clean_rows"] + counts["rejected_rows"]).alias("raw_rows"),
            *(count.alias(name) for name, count in counts.items()),
            round_money(F.sum("revenue")).alias("gross_revenue"),
        )
    )
    return warehouse.replace(GREEN_MART, mart)


def build_hire(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Validate for-hire trips and write daily trip and base counts, fares, driver pay and tips per company."""
    clean, _ = validate_feed(warehouse, "fhvhv", bronze)
    group_keys = ["pickup_date", "hvfhs_license_num"]
    totals_by_base = (
        clean.withColumn("pickup_date", F.col("pickup_at").cast("date"))
        .groupBy(*group_keys, "dispatching_base_num")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(is_yes("shared_match_flag")).alias("shared"),
            exact_sum("base_passenger_fare").alias("fares"),
            exact_sum("driver_pay").alias("pay"),
            exact_sum("tips").alias("tips"),
        )
    )
    mart = totals_by_base.groupBy(*group_keys).agg(
        F.sum("trips").alias("trips"),
        F.sum("shared").alias("shared_trips"),
        F.count_distinct(normalise_code("dispatching_base_num")).alias("bases"),
        round_money(F.sum("fares")).alias("base_fares"),
        round_money(F.sum("pay")).alias("driver_pay"),
        round_money(F.sum("tips")).alias("tips"),
        safe_divide(F.sum("pay"), F.sum("fares")).alias("pay_share"),
    )
    return warehouse.replace(HIRE_MART, mart)


def write_unified(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Write the trips of all services, partitioned by service and file month."""
    return warehouse.replace(UNIFIED, trips, ["service", *FILE_MONTH])
