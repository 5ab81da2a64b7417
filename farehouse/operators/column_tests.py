"""Declarative column-level data quality tests for any table.

Results have the columns ``column_name``, ``test``, ``rows_tested``, ``failed_rows`` and ``status``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from farehouse.functions.columns import sum_columns, zero_if_null
from farehouse.operators.gates import status_from_failures

BITMAP_BUCKET_BITS = 4


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each column in a single scan."""
    null_counts = (F.count_if(F.col(name).isNull()).alias(name) for name in columns)
    return _format_test_results(
        df.agg(F.count("*").alias("rows_tested"), *null_counts), "not_null"
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Count duplicated non-null values. Each duplicated value is one failure, however often it occurs.

    Consecutive integers are grouped into buckets, so keys stored in sorted order shuffle only one row per bucket.
    """
    value = F.col(column)
    if isinstance(df.select(value).schema[0].dataType, IntegralType):
        bucket = F.shiftright(value, BITMAP_BUCKET_BITS)
        predicates = [
            value.bitwiseAND(2**BITMAP_BUCKET_BITS - 1) == offset
            for offset in range(2**BITMAP_BUCKET_BITS)
        ]
    else:
        bucket, predicates = value, [value.isNotNull()]
    duplicate_count = sum_columns(
        (F.count_if(predicate) > 1).cast("int") for predicate in predicates
    )
    buckets = df.groupBy(bucket.alias("run")).agg(
        F.count("*").alias("rows"), duplicate_count.alias("repeated")
    )
    totals = buckets.agg(
        zero_if_null(F.sum("rows")).alias("rows_tested"),
        zero_if_null(F.sum("repeated")).alias(column),
    )
    return _format_test_results(totals, "unique")


def _format_test_results(failure_counts: DataFrame, test_name: str) -> DataFrame:
    return failure_counts.unpivot(
        "rows_tested", None, "column_name", "failed_rows"
    ).select(
        "column_name",
        F.lit(test_name).alias("test"),
        "rows_tested",
        "failed_rows",
        status_from_failures(F.col("failed_rows")).alias("status"),
    )
