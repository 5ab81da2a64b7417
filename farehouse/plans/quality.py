"""Run the release gates on a built warehouse and reconcile its marts with silver."""

import json
from collections.abc import Iterable, Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.combine import union_by_name
from farehouse.operators.gates import (
    ROW_GATES,
    key_counts,
    quality_report,
    status_from_failures,
    complete_release_counts,
)
from farehouse.operators.marts import mart_keys
from farehouse.plans.build import (
    CLEAN,
    MARTS,
    REJECTED,
    RUN_SUMMARY,
    ZONES,
    gold_marts,
    raw_rows,
)
from farehouse.sources.exports import export_json
from farehouse.sources.lakehouse import Lakehouse
from farehouse.sources.storage import Storage
from farehouse.sources.warehouse import Warehouse

JSON_REPORT = "quality_report.json"
MARKDOWN_REPORT = "quality_report.md"


class ReleaseBlockedError(RuntimeError):
    """Raised when at least one release gate fails."""


def check(lake: Lakehouse, clean_counts: DataFrame | None = None) -> DataFrame:
    """Evaluate all gates, write the report as JSON and Markdown even on failure, and return the saved report.

    No table is modified. Raw rows are recounted, so files landed since the build fail reconciliation.
    The clean table is scanned once, unless precomputed ``clean_counts`` are provided.
    Raises ``FileNotFoundError`` when the warehouse has not been built.
    """
    read = lake.warehouse.read
    summary = read(RUN_SUMMARY)
    clean_counts = (
        key_counts(read(CLEAN), row_gates=ROW_GATES)
        if clean_counts is None
        else clean_counts
    )
    counts = complete_release_counts(
        clean_counts,
        raw_rows(lake),
        read(REJECTED),
        {mart: read(mart) for mart in MARTS},
    )
    report = quality_report(counts, summary)
    path = f"{lake.report_dir}/{JSON_REPORT}"
    export_json(report, path)
    Storage(lake.spark).write_text(
        f"{lake.report_dir}/{MARKDOWN_REPORT}", render_report(read_saved_report(lake))
    )
    return lake.spark.read.schema(report.schema).json(path)


def compare_marts(warehouse: Warehouse) -> DataFrame:
    """Count missing, surplus and outdated rows in each stored mart by recomputing it from the stored silver tables.

    The release gates only require a mart to be non-empty, so they miss one that was not refreshed after a load.
    """

    def count_differences(table: str, expected: DataFrame) -> DataFrame:
        join_keys = mart_keys(expected)
        row_struct = F.struct(*expected.columns)
        stored = warehouse.read(table).select(*join_keys, row_struct.alias("stored"))
        counts = stored.join(
            expected.select(*join_keys, row_struct.alias("due")), join_keys, "full"
        ).agg(
            F.count("stored").alias("stored_rows"),
            F.count_if(F.isnull("stored")).alias("missing_rows"),
            F.count_if(F.isnull("due")).alias("surplus_rows"),
            F.count_if(F.col("stored") != F.col("due")).alias("outdated_rows"),
        )
        status = status_from_failures(
            F.expr("missing_rows + surplus_rows + outdated_rows")
        )
        return counts.select(
            F.lit(table).alias("table_name"), "*", status.alias("status")
        )

    return union_by_name(
        starmap(
            count_differences,
            gold_marts(warehouse.read(CLEAN), warehouse.read(ZONES)).items(),
        )
    )


def read_saved_report(lake: Lakehouse) -> dict:
    """Load the JSON report written by the latest :func:`check`."""
    return json.loads(Storage(lake.spark).read_text(f"{lake.report_dir}/{JSON_REPORT}"))


def enforce_gates(report: dict) -> None:
    """Raise :class:`ReleaseBlockedError` listing the failed gates, if there are any."""
    failed_gates = [
        f"{gate['name']} ({gate['failed_rows']})"
        for gate in report["checks"]
        if gate["failed_rows"]
    ]
    if failed_gates:
        raise ReleaseBlockedError(f"Release gates failed: {', '.join(failed_gates)}")


def render_report(report: dict) -> str:
    """Render the quality report as Markdown."""
    sections = [
        f"# Release gates: {report['status']}\n\nChecked at {report['generated_at']}.",
        _table(
            "Gates",
            ("Gate", "Verdict", "Failures"),
            (gate.values() for gate in report["checks"]),
        ),
        _table("Run", ("Figure", "Value"), report["metrics"].items()),
        _table("Marts", ("Mart", "Rows"), report["mart_row_counts"].items()),
    ]
    return "\n\n".join(sections) + "\n"


def _table(title: str, header: Sequence[str], rows: Iterable[Iterable]) -> str:
    lines = (
        f"| {' | '.join(map(str, cells))} |"
        for cells in (header, ["---"] * len(header), *rows)
    )
    return f"## {title}\n\n" + "\n".join(lines)
