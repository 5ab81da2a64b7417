"""Command-line interface. Exits with 0 on success, 1 when a quality check fails, and 2 when the job itself fails."""

import argparse
import json
import sys
import traceback
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.catalog import named_queries
from farehouse.operators.contract import YELLOW_CONTRACT
from farehouse.operators.services import unify_services
from farehouse.operators.silver import MissingFieldsError
from farehouse.plans import (
    build,
    drill,
    housekeeping,
    lineage,
    loads,
    lookup,
    merge,
    models,
    monthly_run,
    other_feeds,
    quality,
    release,
    sql_access,
)
from farehouse.session import build_session
from farehouse.sources.exports import export_csv
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.lock import RunInProgressError
from farehouse.sources.months import (
    FILE_MONTH,
    Month,
    folder_pattern,
    file_month_filter,
)
from farehouse.sources.parquet import scan_partitioned_parquet
from farehouse.sources.raw_zone import (
    TRIP_TYPES,
    InvalidLandingError,
    MisplacedFileError,
)
from farehouse.sources.zone_lookup import read_lookup_lines
from farehouse.streaming import records, totals
from farehouse.streaming.corrections import MonthCorrectionJob
from farehouse.streaming.job import MonthReplacedError, read_trip_stream

LAYOUT_PARTS = ("raw", "lookup", "warehouse", "exports", "reports")
MAX_DISPLAY_ROWS = 50

# These commands modify silver, the marts, their exports or the stored lookup, so they take the monthly run's lock.
EXCLUSIVE_COMMANDS = (
    "build gold models release append backfill replay merge upsert-lookup demo".split()
)

# Input and usage errors with self-explanatory messages, reported without a traceback.
EXPECTED_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    InvalidLandingError,
    MisplacedFileError,
    MissingFieldsError,
    MonthReplacedError,
    RunInProgressError,
)

CORRECTED_MONTHS = "corrected-months"
STREAM_JOBS = {
    "validation": lambda lake: records.ValidationJob(lake.warehouse),
    "repeat-filter": lambda lake: records.DeduplicationJob(lake.warehouse),
    "refund-links": lambda lake: records.RefundMatchingJob(lake.warehouse),
    "hourly-demand": lambda lake: totals.HourlyDemandJob(lake.warehouse),
    "zone-revenue": lambda lake: totals.ZoneRevenueJob(lake.warehouse, lake.zones()),
    "airport-windows": lambda lake: totals.AirportWindowsJob(lake.warehouse),
    "quality-alerts": lambda lake: totals.QualityAlertsJob(lake.warehouse),
    "busy-spells": lambda lake: totals.ZoneSessionizationJob(lake.warehouse),
    "late-trips": lambda lake: totals.LateTripRoutingJob(lake.warehouse),
}


def land(lake: Lakehouse, args: Namespace) -> None:
    """Land one monthly Parquet file in the raw zone."""
    trips = lake.spark.read.parquet(args.source)
    result = lake.raw.land(
        trips, args.trip_type, Month(args.year, args.month), args.force
    )
    if result.status == "empty":
        raise InvalidLandingError(f"{args.source} has no rows")
    print(f"{result.status}: the month holds {result.rows} rows")


def full_build(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Rebuild bronze, silver, gold and the CSV exports from all or part of the raw zone."""
    if not args.months:
        return build.build(lake, pattern=args.raw_glob)
    start, end = args.months
    selected_months = [
        month for month in lake.raw.months("yellow") if start <= month <= end
    ]
    if not selected_months:
        raise FileNotFoundError(f"No month from {start} to {end} is landed")
    return build.build(lake, pattern=folder_pattern(selected_months))


def refresh_gold(lake: Lakehouse, _: Namespace) -> DataFrame:
    """Rebuild gold and the CSV exports from the silver tables, e.g. after an append, backfill or replay."""
    summary = build.build_gold(lake.warehouse, build.raw_rows(lake), lake.zones())
    build.export_gold(lake)
    return summary


def check(lake: Lakehouse, _: Namespace) -> None:
    """Run the release quality checks and save the report."""
    quality.check(lake)
    _print_and_enforce_report(quality.read_saved_report(lake))


def check_marts(lake: Lakehouse, _: Namespace) -> None:
    """Check that the stored marts are consistent with the silver tables."""
    _require_checks_passed(quality.compare_marts(lake.warehouse))


def build_models(lake: Lakehouse, _: Namespace) -> DataFrame:
    """Rebuild the analyst models from the silver tables."""
    return models.describe_models(models.build_models(lake.warehouse))


def check_models(lake: Lakehouse, _: Namespace) -> None:
    """Run the declared column tests on the stored models."""
    _require_checks_passed(models.check_models(models.read_models(lake.warehouse)))


def monthly(lake: Lakehouse, args: Namespace) -> None:
    """Land, build, validate and publish in one restartable run."""
    source_trips = lake.spark.read.parquet(args.source)
    if args.month:
        source_trips = source_trips.withColumns(
            {name: F.lit(value) for name, value in args.month._asdict().items()}
        )
    elif not set(FILE_MONTH) <= set(source_trips.columns):
        raise InvalidLandingError(
            f"{args.source} does not say which month it holds; give --month"
        )
    status = monthly_run.run_monthly(
        lake, source_trips, args.stop_after, args.retry_delay, args.incremental
    )
    if status != "STOPPED":
        _print_and_enforce_report(quality.read_saved_report(lake))


def release_months(lake: Lakehouse, _: Namespace) -> DataFrame:
    """Validate each landed month independently and publish those that pass."""
    return release.release_months(lake, *build.read_inputs(lake))


def backfill(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Backfill silver one landed month at a time, resuming from the log."""
    return loads.backfill(lake.warehouse, lake.raw.read("yellow"), args.max_months)


def reconcile(lake: Lakehouse, _: Namespace) -> None:
    """Reconcile the raw zone with silver by month."""
    _require_checks_passed(
        loads.reconcile_months(lake.warehouse, lake.raw.read("yellow"))
    )


def replay(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Revalidate quarantined records with the given thresholds."""
    contract = replace(
        YELLOW_CONTRACT, min_miles=args.min_miles, max_minutes=args.max_minutes
    )
    return loads.replay_quarantine(lake.warehouse, contract)


def append_months(lake: Lakehouse, _: Namespace) -> None:
    """Append newly landed months to silver, keeping existing trip keys."""
    months = loads.append_new_months(lake.warehouse, lake.raw.read("yellow"))
    print(f"appended: {', '.join(map(str, months)) or 'nothing'}")


def merge_months(lake: Lakehouse, args: Namespace) -> None:
    """Merge the given landed months, new or republished, into the three incremental marts."""
    bronze, zones = build.read_inputs(lake)
    source_trips = bronze.filter(file_month_filter(args.months))
    merge.merge_hourly(lake.warehouse, source_trips)
    merge.merge_zone_revenue(lake.warehouse, source_trips, zones)
    merge.merge_airport(lake.warehouse, source_trips)


def upsert_lookup(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Upsert a release into the zone lookup table and export the lookup CSV that later builds use."""
    changes = lookup.upsert_release(
        lake.warehouse, read_lookup_lines(lake.spark, args.release)
    )
    export_csv(lake.warehouse.read(build.ZONES), lake.lookup_csv, ["locationid"])
    return changes.filter("action IN ('inserted', 'updated')")


def trace_lineage(lake: Lakehouse, _: Namespace) -> DataFrame:
    """Record each monthly file's contribution to each row of the gold marts."""
    return lineage.write_lineage(
        lake.warehouse,
        lake.warehouse.read(build.CLEAN),
        lake.warehouse.read(build.ZONES),
    )


def deduplicate(lake: Lakehouse, _: Namespace) -> None:
    """Write the accepted trips with duplicates and superseded versions removed."""
    housekeeping.deduplicate(lake.warehouse, lake.raw.read("yellow"))


def compact(lake: Lakehouse, _: Namespace) -> DataFrame:
    """Compact the accepted trips, partitioned by actual pickup month."""
    return housekeeping.compaction_manifest(
        housekeeping.compact(lake.warehouse, lake.raw.read("yellow"))
    )


def build_other_feeds(lake: Lakehouse, _: Namespace) -> None:
    """Build the green and for-hire marts and the unified trip table from the landed feeds."""
    feeds = {
        trip_type: lake.raw.read(trip_type)
        for trip_type in TRIP_TYPES
        if lake.raw.months(trip_type)
    }
    if not feeds:
        raise FileNotFoundError(f"Nothing is landed below {lake.raw.root}")
    if "green" in feeds:
        other_feeds.build_green(lake.warehouse, feeds["green"], lake.zones())
    if "fhvhv" in feeds:
        other_feeds.build_hire(lake.warehouse, feeds["fhvhv"])
    other_feeds.write_unified(lake.warehouse, unify_services(feeds))


def stream(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Run a streaming job over the raw zone, either until it catches up or continuously."""
    if args.job == CORRECTED_MONTHS:
        job = MonthCorrectionJob(lake.warehouse, lake.raw)
        source = args.files_per_batch
    else:
        job = STREAM_JOBS[args.job](lake)
        source = read_trip_stream(
            lake.raw, args.files_per_batch, dict(args.column), args.since
        )
    if args.every:
        job.start(source, processingTime=args.every)
        lake.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(source)
    return job.result()


def demo(lake: Lakehouse, args: Namespace) -> None:
    """Land a file's valid trips with a few injected faults, then build and run the quality checks."""
    trips = scan_partitioned_parquet(lake.spark, args.source)
    _print_and_enforce_report(
        drill.run_pipeline_drill(lake, trips, args.month, args.faults, args.force)
    )


def sql(lake: Lakehouse, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement over the lakehouse's tables."""
    return sql_access.run_sql(lake, args.statement)


def list_relations(lake: Lakehouse, _: Namespace) -> DataFrame:
    """List the tables and views available to SQL queries, with their sizes."""
    return sql_access.describe_catalog(lake)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farehouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Lakehouse, Namespace], DataFrame | None]
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        subparser.add_argument("--root", required=True, help="folder of the lakehouse")
        for part in LAYOUT_PARTS:
            subparser.add_argument(
                f"--{part}",
                metavar="PATH",
                help=f"path of the {part}, if not below the root",
            )
        return subparser.add_argument

    add_arg = add_command("land", land)
    add_arg(
        "--source", required=True, help="Parquet file or folder that holds the month"
    )
    add_arg("--trip-type", choices=TRIP_TYPES, default="yellow")
    add_arg("--year", type=int, required=True)
    add_arg("--month", type=int, required=True)
    add_arg("--force", action="store_true", help="replace the month if it is landed")

    add_arg = add_command("build", full_build)
    add_arg(
        "--raw-glob",
        metavar="PATTERN",
        help="take only these raw folders or files, such as 'year=2024'",
    )
    add_arg(
        "--months",
        nargs=2,
        type=Month.parse,
        metavar="YYYY-MM",
        help="or only this first to this last month",
    )

    add_command("gold", refresh_gold)
    add_command("check", check)
    add_command("check-marts", check_marts)
    add_command("models", build_models)
    add_command("check-models", check_models)

    add_arg = add_command("monthly", monthly)
    add_arg("--source", required=True, help="Parquet file or folder of yellow trips")
    add_arg(
        "--month",
        type=Month.parse,
        metavar="YYYY-MM",
        help="its month, unless rows have file_year and file_month",
    )
    add_arg(
        "--incremental",
        action="store_true",
        help="append the new months instead of rebuilding everything",
    )
    add_arg("--stop-after", choices=monthly_run.TASKS)
    add_arg(
        "--retry-delay",
        type=float,
        default=monthly_run.RETRY_DELAY_SECONDS,
        metavar="SECONDS",
    )

    add_command("release", release_months)
    add_command("backfill", backfill)(
        "--max-months", type=int, help="stop after this many months"
    )
    add_command("reconcile", reconcile)

    add_arg = add_command("replay", replay)
    add_arg("--min-miles", type=float, default=YELLOW_CONTRACT.min_miles)
    add_arg("--max-minutes", type=int, default=YELLOW_CONTRACT.max_minutes)

    add_command("append", append_months)
    add_command("merge", merge_months)(
        "months", nargs="+", type=Month.parse, metavar="YYYY-MM"
    )
    add_command("upsert-lookup", upsert_lookup)(
        "release", help="CSV file of the new release"
    )
    add_command("lineage", trace_lineage)
    add_command("deduplicate", deduplicate)
    add_command("compact", compact)
    add_command("other-feeds", build_other_feeds)

    add_arg = add_command("stream", stream)
    add_arg("job", choices=[*STREAM_JOBS, CORRECTED_MONTHS])
    add_arg(
        "--every",
        metavar="INTERVAL",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    add_arg("--files-per-batch", type=int, default=1000)
    add_arg(
        "--column",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "TYPE"),
        help="a drifted or added column",
    )
    add_arg(
        "--since",
        type=Month.parse,
        metavar="YYYY-MM",
        help="leave out the files of earlier months",
    )

    add_arg = add_command("demo", demo)
    add_arg("--source", required=True, help="Parquet file or folder of yellow trips")
    add_arg(
        "--month",
        type=Month.parse,
        required=True,
        metavar="YYYY-MM",
        help="the month to land them as",
    )
    add_arg("--faults", type=int, default=4, help="how many of the trips to corrupt")
    add_arg(
        "--force", action="store_true", help="use a lakehouse that already holds trips"
    )

    add_command("sql", sql)("statement")
    add_command("catalog", list_relations)

    query_parser = subparsers.add_parser(
        "query", help="Run a named query over a lakehouse or a data folder."
    )
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    query_parser.add_argument(
        "data_dir",
        help="root of a lakehouse, or a folder with one Parquet table for each feed",
    )
    query_parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        print(
            "\n".join(
                f"{name:30}{query.__doc__}" for name, query in named_queries().items()
            )
        )
        return 0
    try:
        result = _run(SparkSession.getActiveSession() or build_session(), args)
        if result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=False)
    except quality.ReleaseBlockedError as failure:
        print(failure, file=sys.stderr)
        return 1
    except EXPECTED_ERRORS as error:
        print(error, file=sys.stderr)
        return 2
    except Exception:
        # Python exits with 1 on an uncaught exception, which a scheduler would mistake for a failed quality check.
        traceback.print_exc()
        return 2
    return 0


def _run(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if args.command == "query":
        result = named_queries()[args.name](spark, args.data_dir)
        return result.write.parquet(args.output) if args.output else result
    lake = Lakehouse.under(
        spark, args.root, *(getattr(args, part) for part in LAYOUT_PARTS)
    )
    with lake.exclusive() if args.command in EXCLUSIVE_COMMANDS else nullcontext():
        return args.action(lake, args)


def _print_and_enforce_report(report: dict) -> None:
    print(quality.render_report(report))
    quality.enforce_gates(report)


def _require_checks_passed(results: DataFrame) -> None:
    """Collect and print a small set of check results, and raise if any check failed."""
    checks = [row.asDict() for row in results.collect()]
    print("\n".join(map(json.dumps, checks)))
    failed_count = sum(result["status"] == "FAIL" for result in checks)
    if failed_count:
        raise quality.ReleaseBlockedError(
            f"{failed_count} of {len(checks)} checks failed"
        )
