"""Incremental warehouse updates that process only new months.

New months are appended to silver as one load. Each load is added exactly once to the running totals used by gold and
the quality gates, so earlier trips are never reread or rewritten. A full build resets the totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import zero_if_null
from farehouse.operators import marts
from farehouse.operators.combine import sum_totals, union_by_name
from farehouse.operators.gates import ROW_GATES, key_counts
from farehouse.plans import build, loads
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.months import folder_pattern
from farehouse.sources.warehouse import Warehouse

HOURLY = "ops.hourly_totals"
LOCATIONS = "ops.location_totals"
AIRPORT = "ops.airport_totals"
GATE_COUNTS = "ops.gate_counts"

KEYS = {
    HOURLY: marts.HOURLY_KEYS,
    LOCATIONS: ("pickup_location_id",),
    AIRPORT: ("pickup_date",),
    GATE_COUNTS: (),
}


def append_landed_months(lake: Lakehouse) -> None:
    """Append the landed months missing from silver, without reading the files of months already loaded."""
    new_months = (
        set(lake.raw.months("yellow")) - loads.recover_load_state(lake.warehouse).months
    )
    if new_months or not lake.warehouse.exists(build.CLEAN):
        pattern = folder_pattern(new_months) if new_months else None
        loads.append_new_months(lake.warehouse, lake.raw.read("yellow", pattern))


def refresh_gold(lake: Lakehouse) -> DataFrame:
    """Rebuild gold from the running totals, and return the run summary."""
    totals = update_running_totals(lake.warehouse)
    mart_totals = totals[HOURLY], totals[LOCATIONS], totals[AIRPORT]
    return build.write_gold(
        lake.warehouse, *mart_totals, build.raw_rows(lake), lake.zones()
    )


def update_running_totals(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Merge unprocessed loads into the running totals, and return the totals keyed by table name."""
    last_load = loads.recover_load_state(warehouse).last_load
    # A full build clears the clean table's tags, which invalidates the previous totals.
    has_valid_totals = warehouse.read_tag(build.CLEAN, "totalled")
    watermark = (
        int(warehouse.read_tag(GATE_COUNTS, "last-load")) if has_valid_totals else 0
    )
    if not has_valid_totals or watermark < last_load:
        totals = _aggregate_loads_after(warehouse, watermark)
        if watermark:
            totals = {
                table: _merge_totals(warehouse.read(table), delta, KEYS[table])
                for table, delta in totals.items()
            }
        with warehouse.replacing() as txn:
            txn.replace_all(totals)
            txn.write_tag(GATE_COUNTS, "last-load", str(last_load))
        warehouse.write_tag(build.CLEAN, "totalled", "yes")
    return {table: warehouse.read(table) for table in KEYS}


def _aggregate_loads_after(warehouse: Warehouse, load_no: int) -> dict[str, DataFrame]:
    new_trips = warehouse.read(build.CLEAN).filter(F.col("load_no") > load_no)
    earlier_loads = warehouse.read(loads.LOAD_LOG).filter(F.col("load_no") <= load_no)
    (last_assigned_key,) = earlier_loads.agg(zero_if_null(F.sum("clean_rows"))).first()
    # Null out surrogate keys in the range used by earlier loads so they are not counted as distinct.
    masked_trips = new_trips.withColumn(
        "trip_sk", F.when(F.col("trip_sk") > last_assigned_key, F.col("trip_sk"))
    )
    return {
        HOURLY: marts.hourly_totals(new_trips),
        LOCATIONS: marts.location_totals(new_trips),
        AIRPORT: marts.airport_totals(new_trips),
        GATE_COUNTS: key_counts(masked_trips, row_gates=ROW_GATES),
    }


def _merge_totals(
    existing: DataFrame, delta: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    return sum_totals(
        union_by_name([existing, delta]),
        keys,
        [name for name in delta.columns if name not in keys],
    )
