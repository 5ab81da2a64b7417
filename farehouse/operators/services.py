"""The three trip feeds, and the common schemas that analyses use for them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import to_cents
from farehouse.functions.clock import (
    month_start,
    pickup_calendar_parts,
    trip_duration_minutes,
)
from farehouse.functions.columns import sum_columns, zero_if_null
from farehouse.operators.combine import union_by_name
from farehouse.operators.contract import (
    GREEN_CONTRACT,
    HIRE_CONTRACT,
    YELLOW_CONTRACT,
    TripContract,
    filter_valid_trips,
    is_accepted,
)
from farehouse.sources.months import FILE_MONTH

SERVICE_CONTRACTS = {
    "yellow": YELLOW_CONTRACT,
    "green": GREEN_CONTRACT,
    "fhvhv": HIRE_CONTRACT,
}

# The schema of a yellow trip file, in column order.
YELLOW_COLUMNS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# The itemised charges that should add up to a yellow trip's total.
YELLOW_CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# The charges added to the base fare of a for-hire trip.
HIRE_EXTRAS = (
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
)

ROUTE_KEYS = ("pulocationid", "dolocationid")

# Trips have no source ID. Records that match on these columns describe the same trip.
TRIP_NATURAL_KEY = ("vendorid", "pickup_at", "dropoff_at", *ROUTE_KEYS)


def normalize_time_columns(
    trips_df: DataFrame, contract: TripContract = YELLOW_CONTRACT
) -> DataFrame:
    """Rename the feed-specific timestamp columns to ``pickup_at`` and ``dropoff_at``."""
    return trips_df.withColumnsRenamed(
        {contract.pickup: "pickup_at", contract.dropoff: "dropoff_at"}
    )


def accepted_cab_trips(
    trips_df: DataFrame, contract: TripContract = YELLOW_CONTRACT
) -> DataFrame:
    """Return valid trips with all their source columns, as input for audits, reports and models.

    The timestamps are renamed to ``pickup_at`` and ``dropoff_at``. Adds ``pickup_date``, ``pickup_hour``,
    ``pickup_day_name``, ``pickup_month`` and ``duration_minutes``; Spark prunes any that are unused.
    """
    valid_df = normalize_time_columns(
        filter_valid_trips(trips_df, contract.rules()), contract
    )
    return valid_df.withColumns(
        {
            **pickup_calendar_parts("pickup_at"),
            "pickup_month": month_start("pickup_at"),
            "duration_minutes": trip_duration_minutes("pickup_at", "dropoff_at"),
        }
    )


def unify_services(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union raw feeds, keyed by service, into a common schema, and set ``is_accepted`` using one shared contract."""
    unified_df = union_by_name(
        _to_common_schema(service, trips_df) for service, trips_df in feeds.items()
    )
    return unified_df.withColumn(
        "is_accepted", is_accepted(TripContract("pickup_at", "dropoff_at").rules())
    )


def _to_common_schema(service: str, trips_df: DataFrame) -> DataFrame:
    contract = SERVICE_CONTRACTS[service]
    if contract.total is None:
        total_amount = F.col(contract.fare) + sum_columns(
            zero_if_null(name) for name in HIRE_EXTRAS
        )
        trips_df = trips_df.withColumns(
            {"tip_amount": F.col("tips"), "total_amount": to_cents(total_amount) / 100}
        )
    return normalize_time_columns(trips_df, contract).select(
        F.lit(service).alias("service"),
        *FILE_MONTH,
        "pickup_at",
        "dropoff_at",
        *ROUTE_KEYS,
        F.col(contract.distance).alias("trip_distance"),
        F.col(contract.fare).alias("fare_amount"),
        "tip_amount",
        "total_amount",
    )
