"""Row-level data contract that splits raw trips into accepted and quarantined records."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import minutes, trip_duration_minutes
from farehouse.functions.columns import all_of

REASON_SEPARATOR = "; "


class Rule(NamedTuple):
    """A validation rule. A row is rejected with ``label`` if ``holds`` evaluates to false or null."""

    label: str
    holds: Column

    @property
    def broken(self) -> Column:
        return ~self.holds.eqNullSafe(True)


@dataclass(frozen=True)
class TripContract:
    """Column names and validation limits for a trip feed. All limits are inclusive."""

    pickup: str = "tpep_pickup_datetime"
    dropoff: str = "tpep_dropoff_datetime"
    distance: str = "trip_distance"
    fare: str = "fare_amount"
    total: str | None = "total_amount"
    max_minutes: int = 360
    min_miles: float = 0.1
    max_miles: float = 100
    max_fare: float | None = None
    max_total: float = 1000

    def rules(self) -> list[Rule]:
        """Return the validation rules, in the order their labels appear in a rejection reason."""
        pickup = F.col(self.pickup)
        dropoff = F.col(self.dropoff)
        missing_timestamp = pickup.isNull() | dropoff.isNull()
        # The cheap first check short-circuits for nearly every row; the duration is only computed for the rest.
        within_max_duration = (dropoff <= pickup + minutes(self.max_minutes)) | (
            trip_duration_minutes(pickup, dropoff) <= self.max_minutes
        )
        return [
            Rule("missing_pickup_at", pickup.isNotNull()),
            Rule("missing_dropoff_at", dropoff.isNotNull()),
            Rule("invalid_time_order", missing_timestamp | (dropoff > pickup)),
            Rule(
                f"duration_over_{self.max_minutes}_minutes",
                missing_timestamp | within_max_duration,
            ),
            Rule(
                "invalid_distance",
                _within(self.distance, self.min_miles, self.max_miles),
            ),
            Rule("invalid_fare", _within(self.fare, 0, self.max_fare)),
            *(
                [Rule("invalid_total", _within(self.total, 0, self.max_total))]
                if self.total
                else []
            ),
            Rule("missing_pickup_location", F.col("pulocationid").isNotNull()),
            Rule("missing_dropoff_location", F.col("dolocationid").isNotNull()),
        ]


YELLOW_CONTRACT = TripContract()
GREEN_CONTRACT = TripContract(
    pickup="lpep_pickup_datetime", dropoff="lpep_dropoff_datetime"
)
# For-hire records have no total, so the upper limit applies to the fare.
HIRE_CONTRACT = TripContract(
    pickup="pickup_datetime",
    dropoff="dropoff_datetime",
    distance="trip_miles",
    fare="base_passenger_fare",
    total=None,
    max_fare=1000,
)


def is_accepted(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true for rows passing every rule."""
    return all_of(rule.holds for rule in rules).eqNullSafe(True)


def filter_valid_trips(trips: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule. Range and null checks are pushed down to the scan."""
    return trips.filter(all_of(rule.holds for rule in rules))


def add_rejection_reasons(trips: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Set ``rejection_reason`` to the labels of all failed rules, or an empty string for accepted rows."""
    labels = (F.when(rule.broken, rule.label) for rule in rules)
    return trips.withColumn("rejection_reason", F.concat_ws(REASON_SEPARATOR, *labels))


def quarantine_trips(trips: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return exactly the rows that :func:`filter_valid_trips` drops, unchanged and with all rejection reasons."""
    return add_rejection_reasons(trips.filter(~is_accepted(rules)), rules)


def _within(column: str, min_value: float, max_value: float | None) -> Column:
    return (
        F.col(column) >= min_value
        if max_value is None
        else F.col(column).between(min_value, max_value)
    )
