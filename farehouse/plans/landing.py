"""Batch processing of a queue of landing requests.

A request's outcome depends only on row counts and earlier requests, so one window resolves the whole queue.
The trips are then landed in a few batches per feed, regardless of queue length.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from farehouse.operators.combine import join_aggregates
from farehouse.operators.joins import lookup_join
from farehouse.operators.marts import count_rows
from farehouse.session import run_concurrently
from farehouse.sources.months import FILE_MONTH, Month, file_month_filter
from farehouse.sources.raw_zone import TRIP_TYPES, RawZone
from farehouse.sources.scratch import materialize

PARTITION_KEYS = ("trip_type", *FILE_MONTH)


class Feed(NamedTuple):
    """Source data for one trip type: the months as originally published, and any reissued months."""

    published: DataFrame
    reissued: DataFrame | None = None


def apply_landing_requests(
    raw: RawZone, requests: DataFrame, feeds: Mapping[str, Feed]
) -> DataFrame:
    """Apply requests to the raw zone as if run in ``request_id`` order; return each one's status and row count.

    A request has a ``trip_type``, a file month and a ``forced`` flag. A forced request uses the month's reissued data,
    if any. The statuses are those of :meth:`RawZone.land`, plus ``invalid``.
    """
    resolved = materialize(_resolve_requests(requests, _row_counts(raw, feeds)))
    # Only the last overwrite of a month affects the result, so each month needs at most two writes.
    writes = (
        resolved.filter(F.col("status").isin("landed", "replaced"))
        .groupBy(*PARTITION_KEYS, (F.col("status") == "replaced").alias("replaces"))
        .agg(F.max_by("takes_reissue", "request_id").alias("takes_reissue"))
        .collect()
    )
    run_concurrently(
        raw.spark,
        (
            partial(_land_feed, raw, trip_type, feed, writes)
            for trip_type, feed in feeds.items()
        ),
    )
    return resolved.select("request_id", "status", "rows_after")


def _row_counts(raw: RawZone, feeds: Mapping[str, Feed]) -> DataFrame:
    """Count published, reissued and landed rows per trip type and month. A count is null if there are no rows."""

    def count_feed(trip_type: str, feed: Feed) -> list[DataFrame]:
        empty_df = feed.published.limit(0)
        sources = {
            "published_rows": feed.published,
            "reissued_rows": empty_df if feed.reissued is None else feed.reissued,
            "landed_rows": raw.read(trip_type) if raw.months(trip_type) else empty_df,
        }
        label = F.lit(trip_type)
        return [
            count_rows(trips, name, FILE_MONTH).withColumn("trip_type", label)
            for name, trips in sources.items()
        ]

    return materialize(
        join_aggregates(
            (df for feed in feeds.items() for df in count_feed(*feed)), PARTITION_KEYS
        )
    )


def _resolve_requests(requests: DataFrame, row_counts: DataFrame) -> DataFrame:
    is_valid = (
        F.col("trip_type").isin(*TRIP_TYPES)
        & F.isnotnull("file_year")
        & F.col("file_month").between(1, 12)
    )
    is_forced = F.col("forced").eqNullSafe(True)
    use_reissue = is_forced & F.isnotnull("reissued_rows")
    row_count = F.when(use_reissue, F.col("reissued_rows")).otherwise(
        F.col("published_rows")
    )

    window = Window.partitionBy(*PARTITION_KEYS).orderBy("request_id")
    has_prior_fetch = (
        F.count(row_count).over(window.rowsBetween(Window.unboundedPreceding, -1)) > 0
    )
    was_landed = F.isnotnull("landed_rows") | has_prior_fetch
    status = (
        F.when(~is_valid.eqNullSafe(True), "invalid")
        .when(was_landed & ~is_forced, "skipped")
        .when(row_count.isNull(), "empty")
        .when(was_landed, "replaced")
        .otherwise("landed")
    )
    latest_count = F.last(
        F.when(F.col("status").isin("landed", "replaced"), row_count), ignorenulls=True
    ).over(window)
    return (
        lookup_join(requests, row_counts, PARTITION_KEYS)
        .withColumns({"status": status, "takes_reissue": use_reissue})
        .withColumn(
            "rows_after",
            F.when(is_valid, F.coalesce(latest_count, "landed_rows", F.lit(0))),
        )
    )


def _land_feed(raw: RawZone, trip_type: str, feed: Feed, writes: Sequence[Row]) -> None:
    batches: dict[tuple[bool, bool], list[Month]] = {}
    for write in writes:
        if write.trip_type == trip_type:
            month = Month(write.file_year, write.file_month)
            batches.setdefault((write.replaces, write.takes_reissue), []).append(month)
    for (overwrite, use_reissue), months in sorted(batches.items()):
        source_df = feed.reissued if use_reissue else feed.published
        raw.land_months(
            source_df.filter(file_month_filter(months)), trip_type, force=overwrite
        )
