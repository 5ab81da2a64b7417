"""Record-level streaming jobs: validation, deduplication and refund matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farehouse.functions.amounts import exact_sum, round_money
from farehouse.operators.combine import union_by_name
from farehouse.operators.contract import YELLOW_CONTRACT, quarantine_trips
from farehouse.operators.services import TRIP_NATURAL_KEY, normalize_time_columns
from farehouse.operators.silver import curate_trips
from farehouse.session import run_concurrently
from farehouse.sources.months import FILE_MONTH
from farehouse.sources.scratch import materialized
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.history import TripHistoryTable, prefilter_matching_trips
from farehouse.streaming.job import StreamJob


class ValidationJob(StreamJob):
    """Appends every row exactly once to either the clean table or the quarantine table."""

    clean_table = "live.yellow_trips_clean"
    rejected_table = "live.yellow_trips_rejected"

    def sinks(self, trips_df: DataFrame) -> list[DataStreamWriter]:
        return [self.each_batch(trips_df, self.clean_table, self.store)]

    def store(self, trips_df: DataFrame, batch_id: int) -> None:
        partition = {"batch_id": batch_id}
        rejected_df = quarantine_trips(trips_df, YELLOW_CONTRACT.rules())
        writes = [
            lambda: self.warehouse.replace_partition(
                self.clean_table, curate_trips(trips_df, FILE_MONTH), partition
            ),
            lambda: self.warehouse.replace_partition(
                self.rejected_table, rejected_df, partition
            ),
        ]
        run_concurrently(self.warehouse.spark, writes)

    def result(self) -> DataFrame:
        """Return the row count and billed total per source file and validation outcome."""
        tables = {"clean": self.clean_table, "rejected": self.rejected_table}
        df = union_by_name(
            self.warehouse.read(table).withColumn("outcome", F.lit(name))
            for name, table in tables.items()
        )
        aggs = F.count("*").alias("row_count"), round_money(
            exact_sum("total_amount")
        ).alias("summed_total")
        return df.groupBy(*FILE_MONTH, "outcome").agg(*aggs)


class DeduplicationJob(StreamJob):
    """Drops exact duplicates across all batches, no matter how late a duplicate arrives."""

    table = "live.yellow_trips_distinct"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._passed = TripHistoryTable(warehouse, self.table, YELLOW_CONTRACT.pickup)

    def sinks(self, trips_df: DataFrame) -> list[DataStreamWriter]:
        return [self.each_batch(trips_df, self.table, self.store)]

    def store(self, trips_df: DataFrame, batch_id: int) -> None:
        batch_df = trips_df.drop(*FILE_MONTH)
        combined_df = _union_with_new_flag(
            self._passed.related(batch_df, batch_id), batch_df
        )
        new_df = (
            combined_df.groupBy(*batch_df.columns)
            .agg(F.every("is_new").alias("is_new"))
            .filter("is_new")
        )
        self._passed.add(new_df.drop("is_new"), batch_id)

    def result(self) -> DataFrame:
        return self._passed.rows()


class RefundMatchingJob(StreamJob):
    """Matches each full or partial refund to the charges for the same trip as soon as both have arrived."""

    ledger_table = "live.billed_amounts"
    links_table = "live.refund_links"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._ledger = TripHistoryTable(warehouse, self.ledger_table, "pickup_at")

    def sinks(self, trips_df: DataFrame) -> list[DataStreamWriter]:
        return [self.each_batch(trips_df, self.links_table, self.store)]

    def store(self, trips_df: DataFrame, batch_id: int) -> None:
        amounts_df = (
            normalize_time_columns(trips_df)
            .select(*TRIP_NATURAL_KEY, "total_amount")
            .dropna(subset=list(TRIP_NATURAL_KEY))
        )
        billed_df = self._ledger.add(amounts_df.filter("total_amount <> 0"), batch_id)
        combined_df = _union_with_new_flag(
            self._ledger.related(billed_df, batch_id), billed_df
        )

        refunds_df = _deduplicate_amounts(
            combined_df.filter("total_amount < 0"), "refunded", "is_new_refund"
        )
        with materialized(refunds_df) as distinct_refunds_df:
            matches_df = _find_new_matches(
                combined_df.filter("total_amount > 0"), distinct_refunds_df
            )
            self.warehouse.replace_partition(
                self.links_table, matches_df, {"batch_id": batch_id}
            )

    def result(self) -> DataFrame:
        return self.warehouse.read(self.links_table).drop("batch_id")


def _union_with_new_flag(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    return batch_df.withColumn("is_new", F.lit(True)).unionByName(
        history_df.withColumn("is_new", F.lit(False))
    )


def _deduplicate_amounts(df: DataFrame, amount_col: str, is_new_col: str) -> DataFrame:
    return df.groupBy(*TRIP_NATURAL_KEY, F.abs("total_amount").alias(amount_col)).agg(
        F.every("is_new").alias(is_new_col)
    )


def _find_new_matches(charges_df: DataFrame, refunds_df: DataFrame) -> DataFrame:
    """Return the charge-refund pairs where at least one side is new in this batch.

    Charges are prefiltered to refunded trips before the shuffle, and deduplicated so that no pair is emitted twice.
    """
    candidates_df = _deduplicate_amounts(
        prefilter_matching_trips(charges_df, refunds_df, "pickup_at"),
        "charged",
        "is_new_charge",
    )
    return (
        candidates_df.join(refunds_df, list(TRIP_NATURAL_KEY))
        .filter("is_new_charge OR is_new_refund")
        .select(
            *TRIP_NATURAL_KEY,
            "charged",
            "refunded",
            F.expr("charged = refunded").alias("is_full")
        )
    )
