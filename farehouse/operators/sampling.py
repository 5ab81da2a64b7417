"""Deterministic stratified sampling with exact sample sizes, uniform within each stratum and without replacement.

Every row gets a pseudo-random sort key from a hash, and the rows with the lowest keys are selected, so the sample is
stable across task retries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.operators.joins import lookup_join
from farehouse.sources.scratch import materialize

HASH_BUCKET_BITS = 14
COPIES_PER_RUN = 100_000


def hash_row(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns. ``xxhash64`` skips nulls, so each column's null flag is hashed too."""
    return F.xxhash64(*df.columns, *(F.isnull(name) for name in df.columns))


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add ``copy_no``, which numbers identical rows from 1.

    Duplicates are counted and regenerated in batches rather than shuffled to a single task.
    """
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    batches_df = counts_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_copies", F.lit(COPIES_PER_RUN)))
    )
    copy_numbers = F.sequence(
        "_first", F.least("_copies", F.col("_first") + COPIES_PER_RUN - 1)
    )
    return batches_df.repartition(*df.columns, "_first").select(
        *df.columns, F.explode(copy_numbers).alias("copy_no")
    )


def stratified_sample_small(
    df: DataFrame, strata: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows from each stratum, numbered by ``sample_no``, independently of input row order.

    Duplicate rows share a hash, but each needs its own chance of selection. They are counted instead, and the lowest
    sort keys among ``n`` duplicates are generated directly: exponential order statistics are spaced E/n, E/(n-1), ...
    apart. Spark limits each task's output to ``size`` rows per stratum before the shuffle.
    """

    def draw_exponential_spacing(copy_no: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64("_digest", copy_no, F.lit(seed)), 11) + 1
        ) / 2.0**53
        return -F.log(uniform) / (F.col("_copies") - copy_no + 1)

    def take_lowest_per_stratum(keyed_df: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*strata).orderBy("_lot", *df.columns)
        )
        return keyed_df.withColumn("sample_no", rank).filter(F.col("sample_no") <= size)

    counts_df = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_digest", hash_row(df))
    )
    candidates_df = take_lowest_per_stratum(
        counts_df.withColumn("_lot", draw_exponential_spacing(F.lit(1)))
    )

    copy_numbers = F.sequence(F.lit(1), F.least("_copies", F.lit(size)).cast("int"))
    copy_window = Window.partitionBy(*strata, "sample_no").orderBy("_copy_no")
    exploded_df = candidates_df.withColumn("_copy_no", F.explode(copy_numbers))
    sample_df = take_lowest_per_stratum(
        exploded_df.withColumn(
            "_lot", F.sum(draw_exponential_spacing(F.col("_copy_no"))).over(copy_window)
        )
    )
    return sample_df.select(*df.columns, "sample_no")


def stratified_sample_large(
    df: DataFrame,
    strata: Sequence[str],
    identity: Sequence[str],
    size: Callable[[Column], Column],
    seed: int = 0,
) -> DataFrame:
    """Sample ``size(stratum_rows)`` rows from each stratum, however large, and add ``stratum_rows`` and ``weight``.

    ``identity`` must be a unique key, and strata must not be null. A first pass counts rows per hash bucket to find the
    cutoff. Only rows in buckets up to the cutoff are shuffled, and only the last of those buckets is sorted.
    """
    hashed_df = df.withColumn("_lot", F.xxhash64(*identity, F.lit(seed)))
    hashed_df = hashed_df.withColumn(
        "_band", F.shiftright("_lot", 64 - HASH_BUCKET_BITS)
    )
    stratum_window = Window.partitionBy(*strata)
    buckets_df = hashed_df.groupBy(*strata, "_band").agg(F.count("*").alias("_in_band"))
    buckets_df = buckets_df.withColumn(
        "stratum_rows", F.sum("_in_band").over(stratum_window)
    )
    sample_size = F.least(size(F.col("stratum_rows")), F.col("stratum_rows"))
    preceding_rows = F.sum("_in_band").over(stratum_window.orderBy("_band")) - F.col(
        "_in_band"
    )
    buckets_df = buckets_df.withColumns(
        {
            "_open": sample_size - preceding_rows,
            "weight": F.try_divide("stratum_rows", sample_size),
        }
    )

    candidates_df = lookup_join(
        hashed_df,
        materialize(buckets_df.filter(F.col("_open") > 0)),
        [*strata, "_band"],
        "inner",
    )
    # A fully sampled bucket needs no sorting, so each of its rows gets its own window partition.
    split_key = F.when(F.col("_open") >= F.col("_in_band"), F.col("_lot"))
    rank = F.row_number().over(
        Window.partitionBy(*strata, "_band", split_key).orderBy("_lot", *identity)
    )
    sample_df = candidates_df.withColumn("_place", rank).filter(
        F.col("_place") <= F.col("_open")
    )
    return sample_df.select(*df.columns, "stratum_rows", "weight")
