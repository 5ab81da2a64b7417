"""The nine data quality gates for a release, and the quality report.

Tables are first aggregated to one row of counts, and every gate is an expression over that row. All gates are therefore
evaluated together, and no column is scanned twice. With ``by``, each group is evaluated separately.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import sum_columns, zero_if_null
from farehouse.operators.combine import join_aggregates
from farehouse.operators.enrich import UNKNOWN
from farehouse.operators.marts import count_rows

HOURLY_MART = "gold.mart_hourly_demand"
ZONE_MART = "gold.mart_zone_revenue"
AIRPORT_MART = "gold.mart_airport_trips"

# The row count column for each mart.
MART_ROW_COUNT_COLUMNS = {
    HOURLY_MART: "hourly_rows",
    ZONE_MART: "zone_rows",
    AIRPORT_MART: "airport_rows",
}

# Failure predicates for clean rows. These are defined separately from the row contract so that they can catch bugs
# in it, and they differ from it: a trip within one clock minute is accepted, but fails the duration gate.
ROW_GATES = {
    "no_negative_amounts": "least(fare_amount, total_amount) < 0",
    "valid_trip_duration": "duration_minutes NOT BETWEEN 1 AND 360",
    "valid_distance": "trip_distance <= 0 OR trip_distance > 100",
    "location_keys_present": "pickup_location_id IS NULL OR dropoff_location_id IS NULL",
}

# Each gate's failure count as a SQL expression over the count columns, in report order.
GATES = {
    "silver_has_rows": "clean_rows = 0",
    **{name: name for name in ROW_GATES},
    "trip_key_unique": "clean_rows - distinct_keys",
    "raw_rows_reconciled": "abs(raw_rows - clean_rows - rejected_rows)",
    "pickup_zones_resolved": "unknown_zone_rows",
    "gold_marts_have_rows": "least(hourly_rows, zone_rows, airport_rows) = 0",
}

# The run summary metrics, in report order.
REPORT_METRICS = (
    "raw_rows",
    "clean_rows",
    "rejected_rows",
    "acceptance_rate_pct",
    "pickup_zones",
    "airport_trips",
    "gross_revenue",
)


class ReconciliationError(RuntimeError):
    """Raised when the clean and quarantined row counts do not add up to the raw row count."""


def status_from_failures(failure_count: Column) -> Column:
    """Return ``PASS`` if there are no failures, otherwise ``FAIL``."""
    return F.when(failure_count == 0, "PASS").otherwise("FAIL")


def row_counts(clean_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``clean_rows`` and the rows that fail each row-level gate. A null predicate is not a failure."""
    return clean_df.groupBy(*by).agg(*_row_count_exprs(ROW_GATES))


def key_counts(
    clean_df: DataFrame, by: Sequence[str] = (), row_gates: Collection[str] = ()
) -> DataFrame:
    """Count ``clean_rows``, exact ``distinct_keys`` and the failures of ``row_gates`` in a single scan.

    Each block of 64 consecutive keys is packed into one bitmap before the shuffle. Keys are stored in order, so only
    about one row in 64 is shuffled.
    """
    key_bit = F.expr("shiftleft(1L, int(trip_sk & 63))")
    bitmaps_df = clean_df.groupBy(*by, F.shiftright("trip_sk", 6)).agg(
        *_row_count_exprs(row_gates), F.bit_or(key_bit).alias("seen")
    )
    return bitmaps_df.groupBy(*by).agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in ("clean_rows", *row_gates)),
        zero_if_null(F.sum(F.bit_count("seen"))).alias("distinct_keys"),
    )


def layer_counts(
    bronze_df: DataFrame,
    clean_df: DataFrame,
    rejected_df: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``raw_rows``, ``clean_rows`` and ``rejected_rows``, each from its own table."""
    layers = {
        "raw_rows": bronze_df,
        "clean_rows": clean_df,
        "rejected_rows": rejected_df,
    }
    return join_aggregates(
        (count_rows(df, name, by) for name, df in layers.items()), by
    ).fillna(0, list(layers))


def require_reconciled(
    bronze_df: DataFrame, clean_df: DataFrame, rejected_df: DataFrame
) -> None:
    """Raise :class:`ReconciliationError` unless the clean and rejected row counts add up to the raw row count."""
    counts = layer_counts(bronze_df, clean_df, rejected_df).first()
    if counts.raw_rows != counts.clean_rows + counts.rejected_rows:
        raise ReconciliationError(f"Rows were lost or doubled: {counts.asDict()}")


def mart_counts(marts: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Count the rows of each mart, and ``unknown_zone_rows``: zone mart rows (not trips) with an unknown zone."""
    count_dfs = [
        count_rows(mart_df, MART_ROW_COUNT_COLUMNS[name], by)
        for name, mart_df in marts.items()
    ]
    unknown_count_df = count_rows(
        marts[ZONE_MART].filter(F.col("pickup_zone") == UNKNOWN),
        "unknown_zone_rows",
        by,
    )
    return join_aggregates([*count_dfs, unknown_count_df], by)


def release_counts(
    bronze_df: DataFrame,
    clean_df: DataFrame,
    rejected_df: DataFrame,
    marts: Mapping[str, DataFrame],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute every count that the nine gates need, scanning the clean table once."""
    return complete_release_counts(
        key_counts(clean_df, by, ROW_GATES), bronze_df, rejected_df, marts, by
    )


def complete_release_counts(
    clean_counts_df: DataFrame,
    bronze_df: DataFrame,
    rejected_df: DataFrame,
    marts: Mapping[str, DataFrame],
    by: Sequence[str] = (),
) -> DataFrame:
    """Build :func:`release_counts` from precomputed clean table counts. Only the footers of trip files are read."""
    count_dfs = [
        count_rows(bronze_df, "raw_rows", by),
        count_rows(rejected_df, "rejected_rows", by),
        mart_counts(marts, by),
    ]
    return join_aggregates([clean_counts_df, *count_dfs], by).fillna(0)


def evaluate_gates(
    counts_df: DataFrame, gates: Iterable[str] = GATES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per given gate with the ``keep`` columns, ``check_name``, ``status`` and ``failed_rows``."""
    return explode_report_checks(
        counts_df.withColumn("checks", _build_checks_array(gates)), keep
    )


def quality_report(
    counts_df: DataFrame, summary_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the quality report: overall status, all nine checks, run metrics and the row count of each mart."""
    metrics_df = summary_df.select(*by, F.struct(*REPORT_METRICS).alias("metrics"))
    return join_aggregates([counts_df, metrics_df], by).select(
        *by,
        F.current_timestamp().alias("generated_at"),
        status_from_failures(
            sum_columns(_failed_rows_expr(gate) for gate in GATES)
        ).alias("status"),
        _build_checks_array(GATES).alias("checks"),
        "metrics",
        F.map_from_arrays(
            F.lit(list(MART_ROW_COUNT_COLUMNS)),
            F.array(*MART_ROW_COUNT_COLUMNS.values()),
        ).alias("mart_row_counts"),
    )


def explode_report_checks(report_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode a report's checks into rows of ``check_name``, ``status`` and ``failed_rows``."""
    return report_df.select(*keep, F.inline("checks")).withColumnRenamed(
        "name", "check_name"
    )


def get_reported_failures(gate: str) -> Column:
    """Extract one gate's ``failed_rows`` from a quality report."""
    return F.col("checks")[list(GATES).index(gate)]["failed_rows"]


def _row_count_exprs(row_gates: Iterable[str]) -> list[Column]:
    return [
        F.count("*").alias("clean_rows"),
        *(F.count_if(F.expr(ROW_GATES[gate])).alias(gate) for gate in row_gates),
    ]


def _build_checks_array(gates: Iterable[str]) -> Column:
    def build_check_struct(gate: str) -> Column:
        failure_count = _failed_rows_expr(gate)
        return F.struct(
            F.lit(gate).alias("name"),
            status_from_failures(failure_count).alias("status"),
            failure_count.alias("failed_rows"),
        )

    return F.array(*map(build_check_struct, gates))


def _failed_rows_expr(gate: str) -> Column:
    return F.expr(GATES[gate]).cast("long")
