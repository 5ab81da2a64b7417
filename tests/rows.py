"""Test data builders based on one valid trip, so each test overrides only the fields it exercises."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.services import YELLOW_COLUMNS, accepted_cab_trips
from farehouse.session import create_local_df

MIDTOWN, HARBOUR, AIRPORT = 1, 2, 132


def make_trip(
    pickup: str | datetime | None = "2024-01-15 10:00:00",
    dropoff: str | float | None = 10,
    **overrides,
) -> dict:
    """Build a yellow taxi trip record. ``dropoff`` is a timestamp string or a number of minutes after pickup."""
    pickup = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    if isinstance(dropoff, str):
        dropoff = datetime.fromisoformat(dropoff)
    elif dropoff is not None:
        dropoff = (pickup or datetime(2024, 1, 15)) + timedelta(minutes=dropoff)
    defaults = {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "pulocationid": MIDTOWN,
        "dolocationid": AIRPORT,
        "payment_type": 1,
        "fare_amount": 8.0,
        "tip_amount": 2.0,
        "total_amount": 10.0,
        "file_year": 2024,
        "file_month": 1,
    }
    return defaults | overrides


def yellow(
    spark: SparkSession, trips: Iterable[dict], **type_overrides: str
) -> DataFrame:
    column_types = (
        YELLOW_COLUMNS | type_overrides | {"file_year": "int", "file_month": "int"}
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return create_local_df(
        spark, ([record.get(name) for name in column_types] for record in trips), schema
    )


def accepted(spark: SparkSession, trips: Iterable[dict]) -> DataFrame:
    return accepted_cab_trips(yellow(spark, trips))


def zones(spark: SparkSession) -> DataFrame:
    lookup = [
        (MIDTOWN, "Centre", "Midtown", "Inner"),
        (HARBOUR, "Shore", "Harbour", None),
        (AIRPORT, "Shore", "Airport", None),
    ]
    return create_local_df(
        spark,
        lookup,
        "locationid bigint, borough string, zone string, service_zone string",
    )


def values(frame: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, or scalars for a single column. Nulls sort first."""
    selected_df = frame.select(*columns or "*")
    aliases = [f"column_{i}" for i in range(len(selected_df.columns))]
    rows = [
        tuple(row)
        for row in selected_df.toDF(*aliases)
        .repartition(1)
        .sortWithinPartitions(*aliases)
        .collect()
    ]
    return [row[0] for row in rows] if len(aliases) == 1 else rows


class SimulatedCrash(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def crashing(
    target: object, method: str, when: Callable[..., bool] = lambda *_, **__: True
) -> Iterator[None]:
    """Patch ``target.method`` to crash when its arguments satisfy ``when``, and assert that the block raises."""
    original = getattr(target, method)

    def patched_method(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash("killed on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="killed on purpose"
    ):
        patch.setattr(target, method, patched_method)
        yield
