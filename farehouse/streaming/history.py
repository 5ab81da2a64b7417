"""Trip history for streaming jobs, stored in a table instead of the state store.

``dropDuplicates`` and stream-stream joins without a watermark would keep unbounded state on the executors, and
shuffle all duplicates of a row to a single task.
"""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import month_start, wall_clock
from farehouse.functions.columns import any_of
from farehouse.operators.joins import bloom_prefilter
from farehouse.operators.services import ROUTE_KEYS
from farehouse.sources.warehouse import Warehouse


def prefilter_matching_trips(
    df: DataFrame, lookup_df: DataFrame, pickup: str
) -> DataFrame:
    """Bloom-filter ``df`` to the pickup times and routes in ``lookup_df`` without a shuffle. May keep false positives."""
    # Hashes are type-sensitive, so cast the location ids in case their type has drifted.
    return bloom_prefilter(
        df, lookup_df, [pickup, *(F.col(name).cast("double") for name in ROUTE_KEYS)]
    )


class TripHistoryTable:
    """A trip table partitioned by batch id and pickup month, and sorted by pickup time."""

    def __init__(self, warehouse: Warehouse, table: str, pickup: str):
        self._warehouse = warehouse
        self._table = table
        self._pickup = pickup

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return the stored rows."""
        with_month_df = batch_df.withColumn("pickup_month", month_start(self._pickup))
        sorted_df = with_month_df.sortWithinPartitions("pickup_month", self._pickup)
        partition = {"batch_id": batch_id}
        stored_df = self._warehouse.replace_partition(
            self._table, sorted_df, partition, ["pickup_month"], presorted=True
        )
        return stored_df.select(*batch_df.columns)

    def rows(self) -> DataFrame:
        """Return the rows of all batches."""
        return self._warehouse.read(self._table).drop("batch_id", "pickup_month")

    def related(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return a superset of the rows from earlier batches that match ``batch_df`` on pickup time and route.

        The scan is pruned to the month partitions in ``batch_df`` and the row groups within its date ranges. Rows are
        then Bloom-filtered before any shuffle, so shuffle volume scales with the batch rather than the history.
        """
        if not batch_id:
            return batch_df.limit(0)
        pickup_date = F.col(self._pickup).cast("date")
        date_ranges = (
            batch_df.groupBy(month_start(self._pickup))
            .agg(F.min(pickup_date), F.max(pickup_date))
            .collect()
        )
        months = [month for month, _, _ in date_ranges]
        month_filter = F.col("pickup_month").isin(months) | (
            F.isnull("pickup_month") & (None in months)
        )
        date_filter = any_of(
            self._within(start_date, end_date)
            for _, start_date, end_date in date_ranges
        )
        history_df = self._warehouse.read(self._table).filter(
            (F.col("batch_id") < batch_id) & month_filter & date_filter
        )
        # Columns added to the stream's schema later are null in older rows.
        aligned_df = history_df.unionByName(
            batch_df.limit(0), allowMissingColumns=True
        ).select(*batch_df.columns)
        return prefilter_matching_trips(aligned_df, batch_df, self._pickup)

    def _within(self, start_date: date | None, end_date: date | None) -> Column:
        if start_date is None:
            return F.isnull(self._pickup)
        bounds = datetime.combine(start_date, time.min), datetime.combine(
            end_date, time.max
        )
        return F.col(self._pickup).between(*map(wall_clock, bounds))
