"""Shared framework for streaming jobs: the source, checkpoints, and idempotent sinks."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farehouse.functions.clock import file_month_start
from farehouse.operators.services import YELLOW_COLUMNS
from farehouse.session import shuffle_partitions_capped
from farehouse.sources.months import Month
from farehouse.sources.parquet import DATA_FILES
from farehouse.sources.raw_zone import RawZone
from farehouse.sources.storage import Storage
from farehouse.sources.warehouse import Warehouse

# A streaming aggregation commits one state store per shuffle partition on every batch. Aggregations by time and
# zone need only a few partitions, regardless of how many the session uses for batch jobs.
STATE_PARTITIONS = 16


class MonthReplacedError(RuntimeError):
    """Raised when a month that a stream has already ingested is landed again and would be double-counted."""


class TripStream(NamedTuple):
    """A streaming DataFrame (``rows``) and the raw zone it reads from."""

    rows: DataFrame
    raw: RawZone
    since: Month | None = None

    def editions(self) -> dict[str, int]:
        """Return the edition (version) of each landed month that the stream reads."""
        months = (
            month
            for month in self.raw.months("yellow")
            if not self.since or month >= self.since
        )
        return {str(month): self.raw.edition("yellow", month) for month in months}


def read_trip_stream(
    raw_zone: RawZone,
    files_per_batch: int,
    column_types: Mapping[str, str] | None = None,
    since: Month | None = None,
) -> TripStream:
    """Stream yellow trips from the raw zone as files land, with ``file_year`` and ``file_month`` columns.

    The schema is fixed, so the stream fails on a file whose column types have drifted. Restart it with the new
    ``column_types``, and pass ``since`` to skip older months.
    """
    columns = {**YELLOW_COLUMNS, **(column_types or {}), "year": "int", "month": "int"}
    reader = raw_zone.spark.readStream.schema(
        ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    )
    raw_df = reader.options(
        pathGlobFilter=DATA_FILES, maxFilesPerTrigger=files_per_batch
    ).parquet(raw_zone.path("yellow"))
    trips_df = raw_df.withColumnsRenamed({"year": "file_year", "month": "file_month"})
    return TripStream(
        trips_df.filter(file_month_start() >= since.first_day) if since else trips_df,
        raw_zone,
        since,
    )


def get_checkpoint_path(warehouse: Warehouse, table: str) -> str:
    """Return the checkpoint location of the stream that writes ``table``."""
    return f"{warehouse.root}/_checkpoints/{table}"


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for self-terminating queries to finish. If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class StreamJob(ABC):
    """Base class for jobs that consume the trip stream. Output tables and checkpoints are stored in the warehouse.

    The source is treated as append-only. To handle republished months, see :mod:`farehouse.streaming.corrections`.
    """

    max_partitions: int | None = None

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._stream: TripStream | None = None

    @abstractmethod
    def sinks(self, trips_df: DataFrame) -> list[DataStreamWriter]:
        """Return the job's stream writers, ready to start."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its latest batch."""

    def start(self, stream: TripStream, **trigger: bool | str) -> list[StreamingQuery]:
        """Start the job's queries with the given Spark trigger, resuming from the checkpoint if there is one."""
        self._stream = stream
        sinks = [sink.trigger(**trigger) for sink in self.sinks(stream.rows)]
        with shuffle_partitions_capped(stream.rows.sparkSession, self.max_partitions):
            return [sink.start() for sink in sinks]

    def catch_up(self, stream: TripStream) -> None:
        """Process everything that has landed since the last run, then stop."""
        await_queries(self.start(stream, availableNow=True))

    def each_batch(
        self, df: DataFrame, table: str, write_batch: Callable[[DataFrame, int], object]
    ) -> DataStreamWriter:
        """Build a ``foreachBatch`` sink that calls ``write_batch``, which must be idempotent.

        Raises :class:`MonthReplacedError`, immediately or before a later batch, if a previously seen month is replaced.
        """
        checkpoint = get_checkpoint_path(self.warehouse, table)
        stream = self._stream
        storage = Storage(df.sparkSession)

        def validate_and_record_editions() -> None:
            recorded = json.loads(storage.read_text(f"{checkpoint}-editions") or "{}")
            current = stream.editions()
            if replaced := [
                month
                for month, edition in current.items()
                if recorded.get(month, edition) != edition
            ]:
                raise MonthReplacedError(
                    f"{', '.join(replaced)} was landed again; {table} must be streamed anew"
                )
            storage.write_text(f"{checkpoint}-editions", json.dumps(recorded | current))

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            validate_and_record_editions()
            write_batch(batch_df, batch_id)

        validate_and_record_editions()
        return df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
            process_batch
        )

    def appending(self, df: DataFrame, table: str) -> DataStreamWriter:
        """Build an append sink that writes one partition per batch. A replayed batch overwrites its own partition."""
        return self.each_batch(
            df,
            table,
            lambda batch_df, batch_id: self.warehouse.replace_partition(
                table, batch_df, {"batch_id": batch_id}
            ),
        )

    def upserting(
        self, totals_df: DataFrame, table: str, keys: Sequence[str]
    ) -> DataStreamWriter:
        """Build an upsert sink for running totals. Batches contain full values, not deltas, so replay is idempotent."""
        sink = self.each_batch(
            totals_df,
            table,
            lambda updates_df, _: self.warehouse.upsert(table, updates_df, keys),
        )
        return sink.outputMode("update")


class StreamingAggregationJob(StreamJob):
    """Base class for jobs that upsert a streaming aggregation into a single table keyed by ``keys``."""

    table: str
    keys: Sequence[str]
    max_partitions = STATE_PARTITIONS

    @abstractmethod
    def totals(self, trips_df: DataFrame) -> DataFrame:
        """Aggregate the trips. The result is the same for streaming and batch input."""

    def sinks(self, trips_df: DataFrame) -> list[DataStreamWriter]:
        return [self.upserting(self.totals(trips_df), self.table, self.keys)]

    def result(self) -> DataFrame:
        return self.warehouse.read(self.table)
