"""A streaming job that handles republished months and schema drift.

The stream carries the paths of landed files, so each file is read with its own schema. Output is partitioned by
month, month version (``edition``) and batch ID. When a new version arrives, the old one is retracted with a rename.
"""

from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.amounts import round_money_or_zero
from farehouse.functions.columns import zero_if_null
from farehouse.operators.contract import YELLOW_CONTRACT, quarantine_trips
from farehouse.operators.marts import trip_and_revenue_aggs
from farehouse.operators.silver import curate_trips
from farehouse.session import run_concurrently
from farehouse.sources.months import FILE_MONTH, Month
from farehouse.sources.parquet import DATA_FILES, scan_union_by_name
from farehouse.sources.raw_zone import RawZone
from farehouse.sources.storage import Storage
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming.job import get_checkpoint_path, await_queries

CLEAN_TABLE = "corrected.yellow_trips_clean"
REJECTED_TABLE = "corrected.yellow_trips_rejected"
DAILY_REVENUE_TABLE = "corrected.daily_revenue"
REVENUE_BY_VERSION_TABLE = "corrected.daily_revenue_by_edition"


class MonthCorrectionJob:
    """Keeps the clean, quarantine and daily revenue tables in sync with the current files in the raw zone."""

    def __init__(self, warehouse: Warehouse, raw: RawZone):
        self.warehouse = warehouse
        self.raw = raw

    def start(
        self, files_per_batch: int, **trigger: bool | str
    ) -> list[StreamingQuery]:
        """Start the stream with the given Spark trigger, resuming from the checkpoint if one exists."""
        options = {
            "pathGlobFilter": DATA_FILES,
            "recursiveFileLookup": True,
            "ignoreMissingFiles": True,
        }
        reader = self.raw.spark.readStream.format("binaryFile").options(
            **options, maxFilesPerTrigger=files_per_batch
        )
        schema = "path string, modificationTime timestamp, length long, content binary"
        paths = reader.schema(schema).load(self.raw.path("yellow")).select("path")
        sink = paths.writeStream.option(
            "checkpointLocation",
            get_checkpoint_path(self.warehouse, DAILY_REVENUE_TABLE),
        )
        return [sink.foreachBatch(self.store).trigger(**trigger).start()]

    def catch_up(self, files_per_batch: int) -> None:
        """Process all files landed since the last run, then stop."""
        await_queries(self.start(files_per_batch, availableNow=True))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of file paths idempotently."""
        by_month = defaultdict(list)
        for (file,) in batch_df.collect():
            by_month[self.raw.month_of("yellow", file)].append(file)
        run_concurrently(
            self.raw.spark,
            (
                partial(self._store_month, *entry, batch_id)
                for entry in by_month.items()
            ),
        )
        if self.warehouse.exists(REVENUE_BY_VERSION_TABLE):
            self.warehouse.replace(
                DAILY_REVENUE_TABLE,
                _aggregate_daily_revenue(self.warehouse.read(REVENUE_BY_VERSION_TABLE)),
            )

    def result(self) -> DataFrame:
        """Return accepted trip counts and revenue per pickup date, for both current and superseded versions."""
        return self.warehouse.read(DAILY_REVENUE_TABLE)

    def _store_month(self, month: Month, files: list[str], batch_id: int) -> None:
        # Read the version first: files that still exist afterwards belong to it, and the rest are superseded.
        version = self.raw.edition("yellow", month)
        existing_files = list(filter(Storage(self.raw.spark).exists, files))
        if not existing_files:
            return
        trips = scan_union_by_name(
            self.raw.spark, existing_files, self.raw.path("yellow")
        ).drop("year", "month")
        clean_df = curate_trips(trips)
        # Add a sentinel row with a null date so the version is recorded even if it has no accepted trips.
        totals_df = clean_df.groupBy("pickup_date").agg(*trip_and_revenue_aggs())
        revenue_df = totals_df.unionByName(
            clean_df.limit(0).agg(*trip_and_revenue_aggs()), allowMissingColumns=True
        )

        partition = {**month._asdict(), "edition": version, "batch_id": batch_id}
        tables = {
            CLEAN_TABLE: clean_df,
            REJECTED_TABLE: quarantine_trips(trips, YELLOW_CONTRACT.rules()),
            REVENUE_BY_VERSION_TABLE: revenue_df,
        }
        for table in (CLEAN_TABLE, REJECTED_TABLE):
            for stale_version in set(
                self.warehouse.partition_values(table, "edition", month._asdict())
            ) - {version}:
                self.warehouse.set_aside(
                    table, {**month._asdict(), "edition": stale_version}
                )
        writes = (
            partial(self.warehouse.replace_partition, table, df, partition)
            for table, df in tables.items()
        )
        run_concurrently(self.raw.spark, writes)


def _aggregate_daily_revenue(revenue_df: DataFrame) -> DataFrame:
    latest_version = F.max("edition").over(Window.partitionBy(*FILE_MONTH))
    daily_df = revenue_df.withColumn(
        "is_current", F.col("edition") == latest_version
    ).filter(F.isnotnull("pickup_date"))

    def build_conditional_aggs(
        condition: Column, trips_col: str, revenue_col: str
    ) -> list[Column]:
        sums = {
            name: F.sum(F.when(condition, F.col(name))) for name in ("trips", "revenue")
        }
        return [
            zero_if_null(sums["trips"]).alias(trips_col),
            round_money_or_zero(sums["revenue"]).alias(revenue_col),
        ]

    return daily_df.groupBy("pickup_date").agg(
        *build_conditional_aggs(F.col("is_current"), "trips", "gross_revenue"),
        *build_conditional_aggs(
            ~F.col("is_current"), "superseded_trips", "superseded_revenue"
        ),
    )
