"""Replay a stored trip table through a streaming job, to backfill its tables or compare it with a batch build."""

import math
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame

from farehouse.sources.months import FILE_MONTH, Month
from farehouse.sources.raw_zone import RawZone
from farehouse.sources.storage import Storage
from farehouse.streaming.job import StreamJob, read_trip_stream

BATCHES_PER_RUN = 2

# Each batch reads only some of the files, so use small row groups to let Spark split them across tasks.
ROW_GROUP_BYTES = 4 * 1024 * 1024


def replay(job: StreamJob, trips_df: DataFrame, raw_zone: RawZone) -> DataFrame:
    """Land the older half of the months and run the job, then land the rest and restart it."""
    column_types = dict(trips_df.drop(*FILE_MONTH).dtypes)
    for files_per_batch in land_in_chunks(trips_df, raw_zone, sittings=2):
        job.catch_up(read_trip_stream(raw_zone, files_per_batch, column_types))
    return job.result()


def land_in_chunks(
    trips_df: DataFrame, raw_zone: RawZone, sittings: int
) -> Iterator[int]:
    """Land or overwrite the months in ``sittings`` chunks, oldest first, yielding the files per batch after each."""
    storage = Storage(raw_zone.spark)
    with raw_zone.staged_months(
        trips_df, {"parquet.block.size": ROW_GROUP_BYTES}
    ) as staged_paths:
        months = sorted(staged_paths)
        for start, end in pairwise(
            sorted({len(months) * i // sittings for i in range(sittings + 1)})
        ):
            file_count = sum(
                storage.count_matching(staged_paths[month], "*.parquet")
                for month in months[start:end]
            )
            for month in months[start:end]:
                raw_zone.commit(staged_paths[month], "yellow", month)
            yield math.ceil(file_count / BATCHES_PER_RUN)
    if not raw_zone.months("yellow"):
        # A job creates its tables in its first batch, so write an empty file to trigger one.
        trips_df.drop(*FILE_MONTH).write.parquet(
            raw_zone.path("yellow", Month(1970, 1))
        )
        yield 1
