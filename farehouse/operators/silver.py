"""Transform raw yellow taxi records into the clean (silver) trip table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import pickup_calendar_parts, trip_duration_minutes
from farehouse.operators.contract import (
    YELLOW_CONTRACT,
    TripContract,
    filter_valid_trips,
)
from farehouse.operators.numbering import add_row_numbers_by_time

# The airport location IDs, and the rate code of the flat airport fare.
AIRPORT_ZONES = (132, 138)
AIRPORT_RATE_CODE = 2

# The source fields required by the data contract, mapped to their target names and types.
CONTRACTED_FIELDS = {
    "tpep_pickup_datetime": ("pickup_at", "timestamp_ntz"),
    "tpep_dropoff_datetime": ("dropoff_at", "timestamp_ntz"),
    "passenger_count": ("passenger_count", "int"),
    "trip_distance": ("trip_distance", "double"),
    "pulocationid": ("pickup_location_id", "int"),
    "dolocationid": ("dropoff_location_id", "int"),
    "payment_type": ("payment_type", "int"),
    "fare_amount": ("fare_amount", "double"),
    "tip_amount": ("tip_amount", "double"),
    "tolls_amount": ("tolls_amount", "double"),
    "total_amount": ("total_amount", "double"),
    "ratecodeid": ("rate_code_id", "int"),
}

# The columns of the clean table, in order.
CLEAN_COLUMNS = (
    "trip_sk",
    "pickup_at",
    "dropoff_at",
    "pickup_date",
    "pickup_hour",
    "pickup_day_name",
    "passenger_count",
    "trip_distance",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "rate_code_id",
    "duration_minutes",
    "is_airport_trip",
)

# Surrogate keys are ordered by pickup time and route. The remaining fields break ties, so rebuilds are deterministic.
_LEADING_KEY_ORDER = ("pickup_at", "pickup_location_id", "dropoff_location_id")
KEY_ORDER = (
    *_LEADING_KEY_ORDER,
    *(name for name, _ in CONTRACTED_FIELDS.values() if name not in _LEADING_KEY_ORDER),
)


class MissingFieldsError(ValueError):
    """Raised when the source data lacks fields required to build the clean table."""


def require_contracted_fields(trips_df: DataFrame) -> None:
    """Raise :class:`MissingFieldsError` unless every required field is present (case-insensitive)."""
    source_fields = {name.lower() for name in trips_df.columns}
    missing_fields = [
        field for field in CONTRACTED_FIELDS if field not in source_fields
    ]
    if missing_fields:
        raise MissingFieldsError(
            f"The trips lack contracted fields: {', '.join(missing_fields)}"
        )


def conform_trip_types(trips_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename and cast the required fields, dropping all other columns except ``keep``.

    Fractional values in integer fields are rounded half to even. A missing field raises immediately, and
    a value that cannot be cast fails the job, whether or not the session is in ANSI mode.
    """
    require_contracted_fields(trips_df)
    source_types = {name.lower(): dtype for name, dtype in trips_df.dtypes}
    cast_exprs = (
        _strict_cast(field, source_types[field], dtype).alias(name)
        for field, (name, dtype) in CONTRACTED_FIELDS.items()
    )
    return trips_df.select(*cast_exprs, *keep)


def flag_airport_trips(
    trips_df: DataFrame,
    zones: Sequence[int] = AIRPORT_ZONES,
    rate_code: int = AIRPORT_RATE_CODE,
) -> DataFrame:
    """Add ``is_airport_trip``: 1 for the airport rate code or an airport pickup or dropoff, otherwise 0."""
    has_airport_zone = F.col("pickup_location_id").isin(*zones) | F.col(
        "dropoff_location_id"
    ).isin(*zones)
    is_airport_trip = has_airport_zone | (F.col("rate_code_id") == rate_code)
    return trips_df.withColumn(
        "is_airport_trip", F.when(is_airport_trip, 1).otherwise(0)
    )


def add_derived_columns(conformed_df: DataFrame) -> DataFrame:
    """Add the pickup calendar columns, the trip duration and the airport flag."""
    duration = trip_duration_minutes("pickup_at", "dropoff_at")
    derived_df = conformed_df.withColumns(
        {**pickup_calendar_parts("pickup_at"), "duration_minutes": duration}
    )
    return flag_airport_trips(derived_df)


def assign_trip_key(conformed_df: DataFrame, first_key: int = 1) -> DataFrame:
    """Add ``trip_sk``, a gapless chronological surrogate key, to valid trips. Duplicate trips get consecutive keys."""
    return add_row_numbers_by_time(
        conformed_df,
        "pickup_at",
        list(map(F.asc_nulls_last, KEY_ORDER)),
        "trip_sk",
        first_key,
    )


def curate_trips(
    bronze_df: DataFrame,
    keep: Sequence[str] = (),
    contract: TripContract = YELLOW_CONTRACT,
) -> DataFrame:
    """Build the clean table without its surrogate key. This needs no shuffle, so it also works on a stream."""
    curated_df = add_derived_columns(
        conform_trip_types(filter_valid_trips(bronze_df, contract.rules()), keep)
    )
    return curated_df.select(*CLEAN_COLUMNS[1:], *keep)


def clean_trips(
    bronze_df: DataFrame,
    keep: Sequence[str] = (),
    first_key: int = 1,
    contract: TripContract = YELLOW_CONTRACT,
) -> DataFrame:
    """Build the clean table: valid trips with conformed types, derived columns and a surrogate key."""
    conformed_df = conform_trip_types(
        filter_valid_trips(bronze_df, contract.rules()), keep
    )
    return add_derived_columns(assign_trip_key(conformed_df, first_key)).select(
        *CLEAN_COLUMNS, *keep
    )


def stage_trips(clean_df: DataFrame) -> DataFrame:
    """Select a fixed set of columns for downstream models, ignoring any added to the stored table."""
    return clean_df.select(*CLEAN_COLUMNS)


def _strict_cast(field: str, source_type: str, target_type: str) -> Column:
    source_col = F.col(field)
    if source_type == target_type:
        return source_col
    is_fractional = source_type in ("float", "double") or source_type.startswith(
        "decimal"
    )
    cast_col = (
        F.rint(source_col) if is_fractional and target_type == "int" else source_col
    ).try_cast(target_type)
    error_message = F.concat(
        F.lit(f"{field} does not fit {target_type}: "), source_col.cast("string")
    )
    return F.when(
        source_col.isNotNull(), F.coalesce(cast_col, F.raise_error(error_message))
    )
