"""Incremental mart merges that avoid rereading historical trips.

A mart row can depend on several source files, so exact totals are stored per file. Each batch of complete monthly
files, new or republished, replaces the totals for its months, and the mart is re-aggregated from the per-file totals.
Mart rows are inserted, updated or deleted accordingly, and merges are idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from farehouse.operators import marts
from farehouse.operators.combine import sum_totals
from farehouse.operators.silver import curate_trips
from farehouse.sources.months import FILE_MONTH, file_months, file_month_filter
from farehouse.sources.warehouse import Warehouse

HOURLY = "merged.mart_hourly_demand"
ZONE = "merged.mart_zone_revenue"
AIRPORT = "merged.mart_airport_trips"


def merge_hourly(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Merge the incoming files into the hourly mart, and return it."""
    by_file = _replace_contributions(warehouse, HOURLY, incoming, marts.hourly_totals)
    return warehouse.replace(
        HOURLY,
        marts.hourly_measures(
            sum_totals(by_file, marts.HOURLY_KEYS, marts.HOURLY_TOTALS)
        ),
    )


def merge_zone_revenue(
    warehouse: Warehouse, incoming: DataFrame, zones: DataFrame
) -> DataFrame:
    """Merge the incoming files into the zone mart, and return it. Names from ``zones`` apply to all history."""
    by_file = _replace_contributions(warehouse, ZONE, incoming, marts.location_totals)
    return warehouse.replace(ZONE, marts.named_zone_measures(by_file, zones))


def merge_airport(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Merge the incoming files into the airport mart, and return it."""
    by_file = _replace_contributions(warehouse, AIRPORT, incoming, marts.airport_totals)
    by_day = sum_totals(by_file, ["pickup_date"], marts.AIRPORT_TOTALS)
    return warehouse.replace(AIRPORT, marts.airport_measures(by_day))


def contributions_table(mart: str) -> str:
    """Return the name of the table that stores a merged mart's per-file totals."""
    return f"{mart}_by_file"


def _replace_contributions(
    warehouse: Warehouse,
    mart: str,
    incoming: DataFrame,
    aggregate: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    table = contributions_table(mart)
    contributions = aggregate(curate_trips(incoming, FILE_MONTH), FILE_MONTH)
    if not warehouse.exists(table):
        return warehouse.replace(table, contributions)
    unchanged = warehouse.read(table).filter(~file_month_filter(file_months(incoming)))
    return warehouse.replace(table, unchanged.unionByName(contributions))
