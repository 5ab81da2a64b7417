"""File-level audits, intended to run before any downstream tables are built."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from farehouse.functions.amounts import exact_sum, finite_or_null, round_money
from farehouse.functions.clock import elapsed_seconds, trip_duration_minutes
from farehouse.operators.combine import explode_variants, union_by_name
from farehouse.operators.contract import YELLOW_CONTRACT
from farehouse.operators.gates import ROW_GATES, evaluate_gates, row_counts
from farehouse.operators.silver import CONTRACTED_FIELDS
from farehouse.session import create_local_df
from farehouse.sources.months import FILE_MONTH, file_months, file_month_filter


def summarise_month_partitions(raw_df: DataFrame) -> DataFrame:
    """Return the row count, pickup range and billed total for each ``year``/``month`` partition of the raw zone."""
    return raw_df.groupBy("year", "month").agg(
        F.count("*").alias("raw_rows"),
        F.min(YELLOW_CONTRACT.pickup).alias("first_pickup_at"),
        F.max(YELLOW_CONTRACT.pickup).alias("last_pickup_at"),
        round_money(exact_sum("total_amount")).alias("raw_total"),
    )


def precheck_files(bronze: DataFrame) -> DataFrame:
    """Evaluate the row-level release gates on each unfiltered monthly file. Skips casting to avoid cast errors."""
    renamed = bronze.withColumnsRenamed(
        {field: name for field, (name, _) in CONTRACTED_FIELDS.items()}
    )
    with_duration = renamed.withColumn(
        "duration_minutes", trip_duration_minutes("pickup_at", "dropoff_at")
    )
    counts = row_counts(with_duration, FILE_MONTH).withColumnRenamed(
        "clean_rows", "rows_tested"
    )
    results = evaluate_gates(counts, ROW_GATES, keep=[*FILE_MONTH, "rows_tested"])
    return results.select(
        *FILE_MONTH, "check_name", "rows_tested", "failed_rows", "status"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, distinct and duplicate counts for every column, reading each column once.

    Columns of the same type are unpivoted and counted together, so values are never cast to strings for comparison.
    """
    frequency = F.col("count")
    is_null = F.isnull("value")

    def profile_dtype(dtype: str) -> DataFrame:
        indexed_cols = [
            F.col(name).alias(str(i))
            for i, (name, col_type) in enumerate(df.dtypes)
            if col_type == dtype
        ]
        value_counts = (
            df.unpivot([], indexed_cols, "column_no", "value")
            .groupBy("column_no", "value")
            .count()
        )
        return value_counts.groupBy("column_no").agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(is_null, frequency)).alias("null_rows"),
            F.count_if(~is_null).alias("distinct_values"),
            F.count_if(~is_null & (frequency > 1)).alias("repeated_values"),
        )

    indexed_names = [(str(i), name.lower()) for i, name in enumerate(df.columns)]
    columns = create_local_df(
        df.sparkSession, indexed_names, "column_no string, column_name string"
    )
    profile = columns.join(
        union_by_name(map(profile_dtype, sorted({dtype for _, dtype in df.dtypes}))),
        "column_no",
        "left",
    )
    return (
        profile.drop("column_no")
        .fillna(0)
        .withColumn("surplus_rows", F.expr("row_count - distinct_values"))
    )


def compare_schemas(
    expected: DataFrame, candidates: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each candidate's schema with the expected schema and count the affected rows per column."""
    return union_by_name(
        _diff_schema(expected, df).select(F.lit(name).alias("candidate"), "*")
        for name, df in candidates.items()
    )


def _diff_schema(expected: DataFrame, candidate: DataFrame) -> DataFrame:
    old_types, new_types = (
        {f.name.lower(): f.dataType for f in df.schema} for df in (expected, candidate)
    )

    def diff_column(name: str) -> dict[str, Column]:
        change = _classify_type_change(old_types.get(name), new_types.get(name))
        is_populated = F.lit(False) if change == "missing" else F.isnotnull(name)
        is_lossy = F.lit(False)
        if change == "numeric" and isinstance(old_types[name], IntegralType):
            is_lossy = is_populated & ~F.rint(name).eqNullSafe(finite_or_null(name))
        return {
            "column_name": F.lit(name),
            "change": F.lit(change),
            "breaks_build": F.lit(
                name in CONTRACTED_FIELDS and change in ("missing", "incompatible")
            ),
            "filled_rows": F.count_if(is_populated),
            "lossy_rows": F.count_if(is_lossy),
        }

    return candidate.select(explode_variants(map(diff_column, old_types | new_types)))


def _classify_type_change(old: DataType | None, new: DataType | None) -> str:
    if old is None:
        return "added"
    if new is None:
        return "missing"
    if old == new:
        return "same"
    return (
        "numeric"
        if isinstance(old, NumericType) and isinstance(new, NumericType)
        else "incompatible"
    )


def diff_reissue(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ between two versions, comparing only common months and columns."""
    common_cols = [
        name for name in old.columns if name.lower() in map(str.lower, new.columns)
    ]
    reissued_months = file_months(old.filter(file_month_filter(file_months(new))))
    versions = union_by_name(
        [old.withColumn("is_new", F.lit(False)), new.withColumn("is_new", F.lit(True))]
    )
    return (
        versions.filter(file_month_filter(reissued_months))
        .groupBy(*common_cols)
        .agg(
            F.count_if(~F.col("is_new")).alias("old_copies"),
            F.count_if("is_new").alias("new_copies"),
        )
        .filter(F.col("old_copies") != F.col("new_copies"))
    )


def count_hire_time_conflicts(
    rides: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Count for-hire records with inconsistent times per file and company. Null times do not count as conflicts."""
    request = F.col("request_datetime")
    arrival = F.col("on_scene_datetime")
    pickup = F.col("pickup_datetime")
    duration_mismatch = (
        F.abs(elapsed_seconds(pickup, "dropoff_datetime") - F.col("trip_time"))
        > tolerance_seconds
    )
    return rides.groupBy(*FILE_MONTH, "hvfhs_license_num").agg(
        F.count("*").alias("rides"),
        F.count_if(request > pickup).alias("requested_after_pickup"),
        F.count_if(arrival > pickup).alias("arrived_after_pickup"),
        F.count_if(arrival.isNull()).alias("arrival_missing"),
        F.count_if(duration_mismatch).alias("duration_misreported"),
    )
