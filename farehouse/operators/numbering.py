"""Gapless global row numbers, without the single-task bottleneck of an unpartitioned ``row_number`` window.

The table is range-partitioned. Rows are numbered within each range and offset by the row count of the preceding ranges.
The two numbering functions differ in how they obtain counts that stay consistent across task retries.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import epoch_micros
from farehouse.sources.scratch import materialize

# Ranges are sized to keep every core busy, within these limits. A task sorts its range, which takes about 200 MB for a
# million trips.
MIN_RANGE_ROWS, MAX_RANGE_ROWS = 20_000, 1_000_000
MIN_PARALLELISM = 8
SECONDS_PER_SLOT, SECONDS_PER_DAY = 600, 86_400

# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
IDS_PER_PARTITION = 2**33


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort into evenly sized partitions, even when the sort keys are skewed.

    Ties are split by a salt derived from the input partition ID and file row index. Unlike a random salt, both are
    stable across task retries.
    """
    salted_df = df.withColumn(
        "_origin", F.xxhash64(F.spark_partition_id(), _file_row_index(df))
    )
    return (
        salted_df.repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers from ``start``, in any given sort order.

    Spark picks the range boundaries by sampling, so the sorted rows are materialized before they are counted.
    """
    id_exprs = {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    sorted_df = materialize(
        range_partition_and_sort(df, order_by).withColumns(id_exprs)
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = start - first_id
        start += row_count
    return sorted_df.select(
        (F.col("_id") + _lookup_by_index(offsets, "_part")).alias(output_col),
        *df.columns,
    )


@dataclass
class TimeRange:
    """A range of seconds numbered by one task or, if ``crowded``, a single skewed second too large for one task."""

    first_second: float
    rows: int
    crowded: bool = False


def add_row_numbers_by_time(
    df: DataFrame,
    time_col: str,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Add row numbers like :func:`add_row_numbers`, without materializing the whole table.

    ``order_by`` must begin with the wall-clock timestamp ``time_col``. A first pass over that column computes the
    ranges and their exact row counts; the result is then one lazy shuffle. Only skewed seconds that exceed the target
    range size are materialized, to be split by the remaining sort keys. ``time_col`` must not be null, and ``df`` must
    be deterministic across reads.
    """
    seconds_df = df.withColumn(
        "_second", F.call_function("div", epoch_micros(time_col), F.lit(1_000_000))
    )
    ranges = _compute_time_ranges(seconds_df)
    range_offsets = list(
        accumulate((time_range.rows for time_range in ranges), initial=start)
    )
    bucketed_df = _with_range_id(
        seconds_df, [time_range.first_second for time_range in ranges]
    )
    skewed_range_ids = [
        index for index, time_range in enumerate(ranges) if time_range.crowded
    ]
    is_skewed = (
        F.col("_range").isin(skewed_range_ids) if skewed_range_ids else F.lit(False)
    )

    sorted_df = (
        bucketed_df.filter(~is_skewed)
        .repartitionById(len(ranges), "_range")
        .sortWithinPartitions(*order_by)
    )
    row_index = F.monotonically_increasing_id() % IDS_PER_PARTITION
    numbered_df = sorted_df.select(
        (_lookup_by_index(range_offsets, "_range") + row_index).alias(output_col),
        *df.columns,
    )
    if not skewed_range_ids:
        return numbered_df
    prior_skewed_counts = accumulate(
        (time_range.rows * time_range.crowded for time_range in ranges), initial=0
    )
    skewed_offsets = [
        offset - count
        for offset, count in zip(range_offsets, prior_skewed_counts, strict=True)
    ]
    skewed_df = add_row_numbers(
        bucketed_df.filter(is_skewed), order_by, output_col, start=0
    )
    return numbered_df.union(
        skewed_df.select(
            F.col(output_col) + _lookup_by_index(skewed_offsets, "_range"), *df.columns
        )
    )


def _compute_time_ranges(seconds_df: DataFrame) -> list[TimeRange]:
    """Compute time ranges with roughly equal row counts.

    Rows are counted in ten-minute buckets, since per-second counts would be nearly as numerous as the rows. Only the
    buckets that exceed the target range size are recounted per second.
    """
    parallelism = max(
        seconds_df.sparkSession.sparkContext.defaultParallelism, MIN_PARALLELISM
    )
    segments = _pieces(seconds_df, SECONDS_PER_SLOT, SECONDS_PER_DAY, parallelism)
    target_rows = min(
        max(sum(segment.rows for segment in segments) / parallelism, MIN_RANGE_ROWS),
        MAX_RANGE_ROWS,
    )
    if skewed_buckets := {
        segment.first
        for segment in segments
        if segment.alone and segment.rows > target_rows
    }:
        refined_segments = _pieces(
            seconds_df.filter(
                _time_bucket_start(SECONDS_PER_SLOT).isin(skewed_buckets)
            ),
            1,
            SECONDS_PER_SLOT,
            parallelism,
        )
        segments = [
            segment for segment in segments if segment.first not in skewed_buckets
        ] + refined_segments

    ranges = [TimeRange(-math.inf, 0)]
    for first_second, row_count, is_oversized_bucket in sorted(segments):
        is_skewed = is_oversized_bucket and row_count > target_rows
        if (
            is_skewed
            or ranges[-1].rows >= target_rows
            or ranges[-1].rows + row_count > 1.5 * target_rows
        ):
            ranges.append(TimeRange(first_second, 0, is_skewed))
        ranges[-1].rows += row_count
    return ranges


def _pieces(
    seconds_df: DataFrame, bucket_seconds: int, span_seconds: int, parallelism: int
) -> list[Row]:
    """Group consecutive time buckets within each span into segments, and collect them.

    Each segment has its ``first`` second, its row count ``rows``, and ``alone``, which marks a single oversized bucket.
    Bucket counts and their running totals stay on the executors, in a window partitioned by span. Only candidate split
    points reach the driver: one per low-volume span, and one per range-sized share of a high-volume span.
    """
    bucket_counts_df = (
        seconds_df.groupBy(_time_bucket_start(bucket_seconds).alias("_second"))
        .count()
        .withColumn("span", _time_bucket_start(span_seconds))
    )
    span_window = Window.partitionBy("span").orderBy("_second")
    bucket_rows = F.col("count")
    span_rows = F.sum(bucket_rows).over(
        span_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_rows = (
        F.sum(bucket_rows).over(span_window.rowsBetween(Window.unboundedPreceding, 0))
        - bucket_rows
    )
    target_rows = F.least(
        F.greatest(span_rows / parallelism, F.lit(MIN_RANGE_ROWS)),
        F.lit(MAX_RANGE_ROWS),
    )
    assigned_df = bucket_counts_df.withColumns(
        {
            "piece": F.floor(preceding_rows / target_rows),
            "alone": bucket_rows > target_rows,
        }
    )
    segments_df = assigned_df.groupBy("span", "piece", "alone").agg(
        F.min("_second").alias("first"), F.sum(bucket_rows).alias("rows")
    )
    return segments_df.select("first", "rows", "alone").collect()


def _time_bucket_start(bucket_seconds: int) -> Column:
    return F.col("_second") - F.pmod("_second", F.lit(bucket_seconds))


def _file_row_index(df: DataFrame) -> Column:
    """Return each row's index in its Parquet file, or 0 if ``df`` is not read directly from Parquet."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return F.lit(0)
    return (
        metadata["row_index"]
        if "row_index" in df.select(metadata).schema[0].dataType.names
        else F.lit(0)
    )


def _with_range_id(seconds_df: DataFrame, range_starts: Sequence[float]) -> DataFrame:
    if len(range_starts) == 1:
        return seconds_df.withColumn("_range", F.lit(0))
    bucketizer = Bucketizer(
        splits=[*map(float, range_starts), math.inf],
        inputCol="_second",
        outputCol="_range",
    )
    return bucketizer.transform(seconds_df).withColumn(
        "_range", F.col("_range").cast("int")
    )


def _lookup_by_index(values: Sequence[int], index_col: str) -> Column:
    # Use a single JSON literal, because ``lit`` would call into the JVM for every element of a long list.
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")[F.col(index_col)]
