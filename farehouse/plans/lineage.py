"""Lineage from monthly source files to gold mart rows, for impact analysis of bad or republished files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import round_money
from farehouse.operators.combine import sum_totals, union_by_name
from farehouse.operators.enrich import join_zone
from farehouse.operators.gates import AIRPORT_MART, HOURLY_MART, ZONE_MART
from farehouse.operators.marts import (
    HOURLY_KEYS,
    ZONE_KEYS,
    airport_totals,
    hourly_totals,
    location_totals,
)
from farehouse.sources.months import FILE_MONTH
from farehouse.sources.warehouse import Warehouse

LINEAGE = "ops.mart_lineage"


def write_lineage(
    warehouse: Warehouse, clean: DataFrame, zones: DataFrame
) -> DataFrame:
    """Overwrite the lineage table with the trips and revenue that each source file contributes to each mart row.

    Key columns that do not apply to a mart are null. The metrics use the same aggregations as the marts, so they
    reconcile with the mart totals.
    """
    by_location = join_zone(
        location_totals(clean, FILE_MONTH), zones, "pickup_location_id", "pickup"
    )
    totals = {
        HOURLY_MART: hourly_totals(clean, FILE_MONTH),
        ZONE_MART: sum_totals(
            by_location, [*FILE_MONTH, *ZONE_KEYS], ["trips", "revenue"]
        ),
        AIRPORT_MART: airport_totals(clean, FILE_MONTH),
    }
    contributions = union_by_name(
        df.withColumn("mart", F.lit(mart)) for mart, df in totals.items()
    )
    columns = [
        "mart",
        *HOURLY_KEYS,
        *ZONE_KEYS,
        *FILE_MONTH,
        "trips",
        round_money("revenue").alias("revenue"),
    ]
    return warehouse.replace(LINEAGE, contributions.select(*columns))
