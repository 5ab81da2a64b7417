"""Exact order statistics for groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.columns import any_of
from farehouse.operators.joins import null_safe_join


def values_at_ranks(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
    band_width: float,
) -> DataFrame:
    """Compute exact order statistics: each group's ``size`` and the value at each requested rank.

    ``rank_fns`` maps each output column to a function from group size to a 1-based ascending rank. Null values are
    ignored. To avoid sorting whole groups, a histogram with buckets of width ``band_width`` locates the target ranks,
    and only the distinct values in those buckets are sorted.
    """
    value_counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    value_counts_df = value_counts_df.withColumn(
        "_band", F.floor(F.col(value_col) / band_width)
    )
    target_ranks = {name: rank_fn(F.col("size")) for name, rank_fn in rank_fns.items()}

    group_window = Window.partitionBy(*group_keys)
    buckets_df = value_counts_df.groupBy(*group_keys, "_band").agg(
        F.sum("_copies").alias("_in_band")
    )
    buckets_df = buckets_df.withColumns(
        {
            "_below": F.sum("_in_band").over(group_window.orderBy("_band"))
            - F.col("_in_band"),
            "size": F.sum("_in_band").over(group_window),
        }
    )
    buckets_df = buckets_df.filter(
        any_of(
            (rank - F.col("_below")).between(1, F.col("_in_band"))
            for rank in target_ranks.values()
        )
    )

    cumulative_count = F.col("_below") + F.sum("_copies").over(
        Window.partitionBy(*group_keys, "_band").orderBy(value_col)
    )
    ranked_df = null_safe_join(
        value_counts_df, buckets_df, [*group_keys, "_band"]
    ).withColumn("_reached", cumulative_count)
    rank_aggs = (
        F.min(F.when(F.col("_reached") >= rank, F.col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    )
    return ranked_df.groupBy(*group_keys).agg(F.max("size").alias("size"), *rank_aggs)


def quantile_rank(numerator: int, denominator: int) -> Callable[[Column], Column]:
    """Return the nearest-rank function of the quantile ``numerator / denominator``, for :func:`values_at_ranks`."""
    return lambda group_size: F.ceil(group_size * numerator / denominator)
