"""The zone graph shared by the network jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.combine import sum_totals, explode_variants
from farehouse.sources.scratch import materialize


def aggregate_zone_flows(trips: DataFrame) -> DataFrame:
    """Count ``trips`` by ``from_id`` and ``to_id``. The result is materialised so trips are scanned only once."""
    return materialize(
        trips.groupBy("pulocationid", "dolocationid")
        .count()
        .toDF("from_id", "to_id", "trips")
    )


def aggregate_zone_traffic(flows: DataFrame) -> DataFrame:
    """Sum ``trips_out`` and ``trips_in`` for every ``locationid`` that appears as an origin or destination."""
    zero = F.lit(0).cast("long")
    endpoints = explode_variants(
        [
            {"locationid": "from_id", "trips_out": "trips", "trips_in": zero},
            {"locationid": "to_id", "trips_out": zero, "trips_in": "trips"},
        ]
    )
    return sum_totals(
        flows.select(endpoints), ["locationid"], ["trips_out", "trips_in"]
    )
