"""Spark session defaults and helpers."""

import json
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8
MAX_PIPELINED_ACTIONS = 3
MAX_OPEN_FILES = 16

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
NANOS_AS_LONG_KEY = "spark.sql.legacy.parquet.nanosAsLong"
MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_SETTINGS_LOCK = threading.Lock()
_UNSORTED_WRITES = Counter()

# These defaults are optional: results do not depend on them or on the session time zone.
DEFAULT_SETTINGS = {
    "spark.buffer.pageSize": "4m",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    NANOS_AS_LONG_KEY: "true",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("farehouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def shuffle_partitions_capped(spark: SparkSession, limit: int | None) -> Iterator[None]:
    """Temporarily cap the session's shuffle partitions at ``limit``. A stream started in the block keeps the cap."""
    with _SETTINGS_LOCK:
        original_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
        spark.conf.set(
            SHUFFLE_PARTITIONS_KEY,
            min(original_partitions, limit or original_partitions),
        )
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that partitioned writes in the block skip the sort.

    By default a task buffers and sorts all its rows, at about ten times their size in Parquet. With this setting it
    only sorts rows that arrive after its first :data:`MAX_OPEN_FILES` output partitions. A limit already configured
    on the session is preserved.

    Spark reads the setting at both planning and execution time, so it stays set until the session's last active block
    exits. A concurrent partitioned write of unsorted rows in another thread must also use this context manager.
    """
    jvm_session = spark._jsparkSession
    with _SETTINGS_LOCK:
        owns_setting = (
            jvm_session in _UNSORTED_WRITES
            or spark.conf.get(MAX_OPEN_FILES_KEY, None) is None
        )
        if owns_setting:
            spark.conf.set(MAX_OPEN_FILES_KEY, MAX_OPEN_FILES)
            _UNSORTED_WRITES[jvm_session] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _SETTINGS_LOCK:
                _UNSORTED_WRITES[jvm_session] -= 1
                if not _UNSORTED_WRITES[jvm_session]:
                    del _UNSORTED_WRITES[jvm_session]
                    spark.conf.unset(MAX_OPEN_FILES_KEY)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so one job's straggler tasks do not leave the cluster idle.

    Results are returned in input order. All actions run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    on_result: Callable[[T], object],
) -> None:
    """Run actions concurrently and call ``on_result`` on each result in input order, stopping at the first failure."""
    pool = ThreadPoolExecutor(MAX_PIPELINED_ACTIONS)
    try:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            on_result(future.result())
    finally:
        pool.shutdown(cancel_futures=True)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from plain values. Unlike ``createDataFrame``, this does not start a Python worker."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps(
        [dict(zip(column_names, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
