"""Rehearsals: proof, on real trips, that faults end up in the quarantine."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import exact_sum, round_money
from farehouse.functions.clock import MINUTE, slot_number, slot_start
from farehouse.functions.columns import zero_if_null
from farehouse.operators.combine import union_by_name
from farehouse.operators.contract import (
    YELLOW_CONTRACT,
    filter_valid_trips,
    quarantine_trips,
)
from farehouse.operators.faults import inject_faults
from farehouse.operators.gates import ReconciliationError
from farehouse.operators.numbering import add_row_numbers
from farehouse.operators.services import ROUTE_KEYS
from farehouse.plans import build, quality
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.months import Month
from farehouse.sources.scratch import materialize

# Columns validated by the contract, in the sort order used to select trips for fault injection.
FAULT_ORDER = (
    YELLOW_CONTRACT.pickup,
    *ROUTE_KEYS,
    YELLOW_CONTRACT.total,
    YELLOW_CONTRACT.dropoff,
    YELLOW_CONTRACT.distance,
    YELLOW_CONTRACT.fare,
)

# percentile_approx accuracy for the pickup time cutoff. The relative error is 1 / CUTOFF_ACCURACY.
CUTOFF_ACCURACY = 1000


def inject_earliest_faults(valid_trips: DataFrame, fault_count: int) -> DataFrame:
    """Select the validated columns, index the trips by pickup time, and corrupt the earliest ``fault_count``."""
    return _with_faults(valid_trips.select(*FAULT_ORDER), fault_count)


def run_fault_drill(bronze: DataFrame, trips_per_fault: int = 100) -> DataFrame:
    """Corrupt the earliest ``1 / trips_per_fault`` of the valid trips, revalidate all, and count trips by outcome.

    Only trips before a conservative cutoff are sorted, since later trips are not modified.
    """
    rules = YELLOW_CONTRACT.rules()
    pickup = F.col(YELLOW_CONTRACT.pickup)
    valid_trips = filter_valid_trips(bronze, rules)
    cutoff_quantile = min(1 / trips_per_fault + 2 / CUTOFF_ACCURACY, 1.0)
    cutoff = F.percentile_approx(
        slot_number(pickup, MINUTE), cutoff_quantile, CUTOFF_ACCURACY
    )
    valid_count, cutoff_minute = valid_trips.agg(
        F.count("*"), zero_if_null(cutoff)
    ).first()
    is_before_cutoff = pickup < slot_start(F.lit(cutoff_minute + 1), MINUTE)
    corrupted = inject_earliest_faults(
        valid_trips.filter(is_before_cutoff), math.ceil(valid_count / trips_per_fault)
    )
    trips = union_by_name([corrupted, valid_trips.filter(~is_before_cutoff)])

    revalidated = union_by_name(
        [filter_valid_trips(trips, rules), quarantine_trips(trips, rules)]
    )
    outcome = F.coalesce("rejection_reason", F.lit("accepted")).alias("outcome")
    aggs = F.count("*").alias("trips"), round_money(exact_sum("total_amount")).alias(
        "summed_total"
    )
    outcomes = materialize(revalidated.groupBy(outcome).agg(*aggs))
    (output_count,) = outcomes.agg(zero_if_null(F.sum("trips"))).first()
    if output_count != valid_count:
        raise ReconciliationError(
            f"The clean and rejected rows of {valid_count} trips add up to {output_count}"
        )
    return outcomes


def run_pipeline_drill(
    lake: Lakehouse, trips: DataFrame, month: Month, faults: int, force: bool = False
) -> dict:
    """Run the build and quality checks on data with injected faults, and return the quality report.

    The valid ``trips`` are landed as one month, with the earliest ``faults`` of them corrupted. Raises
    ``FileExistsError`` if the lakehouse already contains trips, unless ``force`` is set.
    """
    if not force and lake.raw.months("yellow"):
        raise FileExistsError(
            "This lakehouse already holds trips; use another root, or force the rehearsal"
        )
    valid_trips = filter_valid_trips(trips, YELLOW_CONTRACT.rules())
    lake.raw.land(
        _with_faults(valid_trips, faults).drop("row_index"), "yellow", month, force
    )
    build.build(lake)
    quality.check(lake)
    return quality.read_saved_report(lake)


def _with_faults(valid_trips: DataFrame, fault_count: int) -> DataFrame:
    return inject_faults(
        add_row_numbers(valid_trips, FAULT_ORDER, "row_index", start=0),
        "row_index",
        fault_count,
    )
