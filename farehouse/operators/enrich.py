"""Trip enrichment: zone names, payment labels and tip rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import round_measure, tip_rate
from farehouse.operators.joins import lookup_join

UNKNOWN = "Unknown"

# Payment type codes.
CARD, CASH = 1, 2


def join_zone(df: DataFrame, zones: DataFrame, join_key: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_borough`` and ``<prefix>_zone`` for the location id in column ``join_key``.

    Null or unmatched names default to ``Unknown``. If the result only feeds an aggregation, pre-aggregate ``df``
    by location id to avoid joining names onto individual trips.
    """
    borough = f"{prefix}_borough"
    zone = f"{prefix}_zone"
    zone_lookup = zones.select("locationid", "borough", "zone").toDF(
        join_key, borough, zone
    )
    return (
        lookup_join(df, zone_lookup, [join_key])
        .select(*df.columns, borough, zone)
        .fillna(UNKNOWN, [borough, zone])
    )


def join_pickup_dropoff_zones(
    df: DataFrame,
    zones: DataFrame,
    pickup_key: str = "pulocationid",
    dropoff_key: str = "dolocationid",
) -> DataFrame:
    """Add the ``pickup_`` and ``dropoff_`` borough and zone names. Both joins reuse the same broadcast."""
    return join_zone(
        join_zone(df, zones, pickup_key, "pickup"), zones, dropoff_key, "dropoff"
    )


def label_payment_method(trips: DataFrame) -> DataFrame:
    """Add ``payment_method``: ``Credit card``, ``Cash``, or ``Other`` for any other or missing code."""
    code = F.col("payment_type")
    label = (
        F.when(code == CARD, "Credit card")
        .when(code == CASH, "Cash")
        .otherwise("Other")
    )
    return trips.withColumn("payment_method", label)


def enrich_trips(cleaned_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff location names, the payment method, and the tip rate rounded to four decimal places."""
    return (
        join_pickup_dropoff_zones(
            cleaned_trips, zones, "pickup_location_id", "dropoff_location_id"
        )
        .transform(label_payment_method)
        .withColumn("tip_rate", round_measure(tip_rate(), 4))
    )
