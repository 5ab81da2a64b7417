"""The scheduled monthly job: land, build, check, and publish if the quality gates pass."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from farehouse.plans import build, increments, quality
from farehouse.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)

TASKS = ("land", "silver", "gold", "check")
MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 300


def run_monthly(
    lake: Lakehouse,
    incoming: DataFrame,
    stop_after: str | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
    incremental: bool = False,
) -> str:
    """Run the tasks in order and return ``PASS``, ``FAIL`` (a quality gate failed) or ``STOPPED`` (at ``stop_after``).

    ``incoming`` contains yellow trips with their file months. Only one run may be active. A task that raises is retried
    up to :data:`MAX_RETRIES` times; a failed quality gate is not retried. Rerunning after any interruption is safe:
    landed months are skipped, and so is silver if it was built from the currently landed files.

    An ``incremental`` run appends new months instead of rebuilding silver, and reads no historical trips. Its marts
    match a full run's, but surrogate keys follow load order and republished months are not reloaded.
    """
    if stop_after not in (None, *TASKS):
        raise ValueError(f"There is no task {stop_after!r}")
    actions = {
        "land": lambda: lake.raw.land_months(incoming, "yellow"),
        "silver": lambda: _refresh_silver(lake),
        "gold": lambda: build.build_gold(
            lake.warehouse, build.raw_rows(lake), lake.zones()
        ),
        "check": lambda: quality.check(lake),
    }
    if incremental:
        actions |= {
            "silver": lambda: increments.append_landed_months(lake),
            "gold": lambda: increments.refresh_gold(lake),
            "check": lambda: quality.check(
                lake, lake.warehouse.read(increments.GATE_COUNTS)
            ),
        }
    with lake.exclusive():
        for task in TASKS:
            with_retries(task, actions[task], retry_delay)
            if task == stop_after:
                return "STOPPED"
        status = quality.read_saved_report(lake)["status"]
        if status == "PASS":
            with_retries("publish", lambda: build.export_gold(lake), retry_delay)
        return status


def with_retries(task: str, action: Callable[[], object], delay: float) -> None:
    """Call ``action``, retrying on failure up to :data:`MAX_RETRIES` times with ``delay`` seconds between attempts."""
    for retries_left in range(MAX_RETRIES, -1, -1):
        try:
            action()
            return
        except Exception:
            if not retries_left:
                raise
            log.warning(
                "Task %s failed; %d retries left", task, retries_left, exc_info=True
            )
            time.sleep(delay)


def _refresh_silver(lake: Lakehouse) -> None:
    raw_fingerprint = lake.raw.fingerprint("yellow")
    if lake.warehouse.read_tag(build.CLEAN, "built-from") == raw_fingerprint:
        log.info("Silver already holds the landed files")
        return
    bronze, _ = build.read_inputs(lake)
    build.build_silver(lake.warehouse, bronze)
    lake.warehouse.write_tag(build.CLEAN, "built-from", raw_fingerprint)
