"""Incremental silver loads: appends, backfills and quarantine replays.

Each adds a *load*: a new ``load_no`` partition whose surrogate keys continue the existing sequence, so stored trips
are never rewritten and keys stay stable. A load is committed once it is in the load log. An uncommitted load is moved
out of the table by the next job in this module, and :func:`read_committed_trips` excludes it until then. A full build
restarts at load 1.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.combine import join_aggregates, union_by_name
from farehouse.operators.contract import (
    YELLOW_CONTRACT,
    TripContract,
    is_accepted,
    quarantine_trips,
)
from farehouse.operators.gates import layer_counts, status_from_failures
from farehouse.operators.marts import count_rows, run_summary
from farehouse.operators.silver import clean_trips
from farehouse.plans.build import CLEAN, REJECTED
from farehouse.session import create_local_df, run_pipelined, run_concurrently
from farehouse.sources.months import FILE_MONTH, Month, file_months, file_month_filter
from farehouse.sources.scratch import materialize
from farehouse.sources.warehouse import Warehouse

LOAD_LOG = "ops.silver_loads"
STAGED_QUARANTINE = "staging.replayed_quarantine"

# One row per load and file month. ``attempt`` numbers the runs that had data to load.
LOAD_LOG_SCHEMA = (
    "file_year int, file_month int, attempt int, raw_rows bigint, clean_rows bigint, rejected_rows bigint, "
    "pickup_zones bigint, airport_trips bigint, gross_revenue double, acceptance_rate_pct double, load_no int"
)


class LoadProgress(NamedTuple):
    """Committed load state: the loaded months, last load number and last surrogate key."""

    months: set[Month]
    last_load: int
    last_key: int

    @property
    def next_load(self) -> dict[str, int]:
        """The partition spec for the next load."""
        return {"load_no": self.last_load + 1}


class PendingLoad(NamedTuple):
    """A load that is fully written but not yet committed to the load log."""

    partition: dict[str, int]
    log_entries: DataFrame


def append_new_months(warehouse: Warehouse, bronze: DataFrame) -> list[Month]:
    """Append the months missing from silver as one load, and return them. Loaded months are skipped entirely."""
    progress = recover_load_state(warehouse)
    new_months = sorted(set(file_months(bronze)) - progress.months)
    if new_months or not warehouse.exists(CLEAN):
        _commit_load(
            warehouse,
            _write_load(
                warehouse,
                bronze.filter(file_month_filter(new_months)),
                progress,
                _start_attempt(warehouse),
            ),
        )
    return new_months


def backfill(
    warehouse: Warehouse, bronze: DataFrame, max_months: int | None = None
) -> DataFrame:
    """Backfill the months missing from silver, oldest first with one load per month, and return the load log.

    Valid trips are counted first to assign each month's key range, so a few months can be written concurrently. An
    interruption loses only the in-flight months. ``max_months`` caps the run, for example to fit a maintenance window.
    """
    progress = recover_load_state(warehouse)
    pending_by_month = bronze.filter(~file_month_filter(progress.months)).groupBy(
        *FILE_MONTH
    )
    month_counts = sorted(
        pending_by_month.agg(F.count_if(is_accepted(YELLOW_CONTRACT.rules()))).collect()
    )
    if month_counts:
        attempt = _start_attempt(warehouse)
        write_tasks = []
        for year, month, valid_count in month_counts[:max_months]:
            write_tasks.append(
                partial(
                    _write_load,
                    warehouse,
                    bronze.filter(file_month_filter([Month(year, month)])),
                    progress,
                    attempt,
                )
            )
            progress = progress._replace(
                last_load=progress.last_load + 1,
                last_key=progress.last_key + valid_count,
            )
        run_pipelined(warehouse.spark, write_tasks, partial(_commit_load, warehouse))
    return warehouse.read(LOAD_LOG)


def replay_quarantine(warehouse: Warehouse, contract: TripContract) -> DataFrame:
    """Revalidate the quarantine against ``contract``, move valid rows to the clean table, and report per month.

    The recovered rows form a new load. Rows that still fail are staged until that load is committed, so an interrupted
    replay either has no effect or is completed by the next job.
    """
    progress = recover_load_state(warehouse)
    partition = progress.next_load
    quarantined = warehouse.read(REJECTED)
    valid_trips = clean_trips(quarantined, FILE_MONTH, progress.last_key + 1, contract)
    write_tasks = [
        partial(warehouse.replace_partition, CLEAN, valid_trips, partition, FILE_MONTH),
        partial(
            warehouse.replace,
            STAGED_QUARANTINE,
            quarantine_trips(quarantined, contract.rules()),
        ),
    ]
    recovered, still_rejected = run_concurrently(warehouse.spark, write_tasks)
    warehouse.write_tag(STAGED_QUARANTINE, "awaits", str(partition["load_no"]))
    entries = _build_log_entries(
        quarantined, recovered, still_rejected, _start_attempt(warehouse)
    )
    committed_entries = _commit_load(warehouse, PendingLoad(partition, entries))
    recover_load_state(warehouse)
    return _replay_report(warehouse, committed_entries)


def reconcile_months(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Reconcile row counts between the current raw files and stored silver for each month.

    ``total_failed_rows`` is the difference the table-level quality gate would report. It can be lower than any single
    month's difference, because positive and negative differences cancel out.
    """
    counts = materialize(
        layer_counts(
            bronze, warehouse.read(CLEAN), warehouse.read(REJECTED), FILE_MONTH
        )
    )
    difference = F.col("raw_rows") - F.col("clean_rows") - F.col("rejected_rows")
    return counts.withColumns(
        {
            "failed_rows": F.abs(difference),
            "status": status_from_failures(difference),
            "total_failed_rows": counts.agg(F.abs(F.sum(difference))).scalar(),
        }
    )


def read_committed_trips(warehouse: Warehouse) -> DataFrame:
    """Read the clean table, excluding in-progress or interrupted loads."""
    clean = warehouse.read(CLEAN)
    return (
        clean.filter(F.col("load_no") <= _read_progress(warehouse).last_load)
        if _has_log(warehouse)
        else clean
    )


def recover_load_state(warehouse: Warehouse) -> LoadProgress:
    """Make both silver tables consistent with the load log, however the last job ended, and return the progress."""
    if not _has_log(warehouse):
        warehouse.replace(LOAD_LOG, _initial_log_entries(warehouse), ["load_no"])
        warehouse.write_tag(STAGED_QUARANTINE, "awaits", "")
        warehouse.write_tag(CLEAN, "logged", "yes")
    progress = _read_progress(warehouse)
    for table in (CLEAN, REJECTED):
        for load_no in warehouse.partition_values(table, "load_no"):
            if load_no > progress.last_load:
                warehouse.set_aside(table, {"load_no": load_no})
    if replay_load_no := warehouse.read_tag(STAGED_QUARANTINE, "awaits"):
        if int(replay_load_no) == progress.last_load:
            warehouse.replace(
                REJECTED, warehouse.read(STAGED_QUARANTINE), ["load_no", *FILE_MONTH]
            )
        warehouse.write_tag(STAGED_QUARANTINE, "awaits", "")
    return progress


def _write_load(
    warehouse: Warehouse, trips: DataFrame, progress: LoadProgress, attempt: int
) -> PendingLoad:
    partition = progress.next_load
    write_partition = partial(
        warehouse.replace_partition, partition=partition, partition_by=FILE_MONTH
    )
    write_tasks = [
        lambda: write_partition(
            CLEAN, clean_trips(trips, FILE_MONTH, progress.last_key + 1)
        ),
        lambda: write_partition(
            REJECTED, quarantine_trips(trips, YELLOW_CONTRACT.rules())
        ),
    ]
    clean, rejected = run_concurrently(warehouse.spark, write_tasks)
    # Clear the full build's file filter: silver is now expected to contain every landed month.
    if warehouse.read_tag(CLEAN, "raw-pattern"):
        warehouse.write_tag(CLEAN, "raw-pattern", "")
    return PendingLoad(
        partition, materialize(_build_log_entries(trips, clean, rejected, attempt))
    )


def _commit_load(warehouse: Warehouse, stored: PendingLoad) -> DataFrame:
    # Write a single file so that all months of a load are committed atomically.
    return warehouse.replace_partition(
        LOAD_LOG, stored.log_entries.coalesce(1), stored.partition
    )


def _build_log_entries(
    input_trips: DataFrame, clean: DataFrame, rejected: DataFrame, attempt: int
) -> DataFrame:
    summary = run_summary(input_trips, clean, rejected, FILE_MONTH)
    return summary.select(
        *FILE_MONTH, F.lit(attempt).alias("attempt"), *summary.drop(*FILE_MONTH).columns
    )


def _has_log(warehouse: Warehouse) -> bool:
    # A full build clears the clean table's tags, which invalidates the previous load log.
    return bool(warehouse.read_tag(CLEAN, "logged"))


def _initial_log_entries(warehouse: Warehouse) -> DataFrame:
    """Return log entries for the last full build, or an empty log if there was none."""
    if not warehouse.exists(CLEAN):
        return create_local_df(warehouse.spark, [], LOAD_LOG_SCHEMA)
    clean = warehouse.read(CLEAN)
    rejected = warehouse.read(REJECTED)
    input_trips = union_by_name(df.select(*FILE_MONTH) for df in (clean, rejected))
    return _build_log_entries(input_trips, clean, rejected, attempt=0).withColumn(
        "load_no", F.lit(1)
    )


def _read_progress(warehouse: Warehouse) -> LoadProgress:
    entries = (
        warehouse.read(LOAD_LOG).select(*FILE_MONTH, "load_no", "clean_rows").collect()
    )
    return LoadProgress(
        months={Month(entry.file_year, entry.file_month) for entry in entries},
        last_load=max((entry.load_no for entry in entries), default=0),
        last_key=sum(entry.clean_rows for entry in entries),
    )


def _start_attempt(warehouse: Warehouse) -> int:
    attempt = int(warehouse.read_tag(CLEAN, "attempts") or 0) + 1
    warehouse.write_tag(CLEAN, "attempts", str(attempt))
    return attempt


def _replay_report(warehouse: Warehouse, committed_entries: DataFrame) -> DataFrame:
    aggregates = [
        committed_entries,
        count_rows(warehouse.read(CLEAN), "clean_after", FILE_MONTH),
        count_rows(warehouse.read(REJECTED), "rejected_after", FILE_MONTH),
    ]
    monthly_stats = join_aggregates(aggregates, FILE_MONTH).fillna(0)
    return monthly_stats.select(
        *FILE_MONTH,
        (F.col("clean_after") - F.col("clean_rows")).alias("clean_before"),
        F.col("raw_rows").alias("rejected_before"),
        F.col("clean_rows").alias("recovered_rows"),
        F.col("gross_revenue").alias("recovered_revenue"),
        "clean_after",
        "rejected_after",
    )
