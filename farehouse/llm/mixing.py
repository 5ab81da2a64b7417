"""Mix sources to target weights by upsampling or downsampling their documents.

Aggregating sizes by source is the only shuffle. A source's sampling *rate* is its target divided by its size. Each
document is emitted ``floor(rate)`` times, plus once more with probability equal to the fractional part. Sampling uses
a hash of the document id, so it is deterministic across reruns and task retries, and a larger target yields a superset
of the copies from a smaller one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import zero_if_null
from farehouse.llm.frames import unique_column_name
from farehouse.operators.joins import null_safe_join, lookup_join
from farehouse.sources.scratch import materialize

PLAN_COLUMNS = ("source_size", "target", "rate")
DRAW_BITS = 53


def compute_source_sizes(
    docs: DataFrame, size_col: str = "size", source_col: str = "source"
) -> DataFrame:
    """Return the total ``source_size`` per ``source``. Null is its own source; null and negative sizes count as 0."""
    sizes_df = docs.select(
        F.col(source_col).alias("source"),
        F.greatest(size_col, F.lit(0)).cast("long").alias("size"),
    )
    return materialize(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )


def plan_mix(
    sizes_df: DataFrame, weights_df: DataFrame, budget: float, max_rate: float
) -> DataFrame:
    """Allocate ``budget`` times the total size across sources in proportion to their weights.

    ``sizes_df`` comes from :func:`compute_source_sizes`, and ``weights_df`` has ``source`` and ``weight`` columns.

    Each ``target`` is capped at ``max_rate`` times the source's size. Any excess is redistributed by weight until no
    source exceeds its cap; if all are capped, the remaining budget is unused. A source with size 0 or without a
    positive, finite weight gets a target and ``rate`` of 0. Multiple weights for the same source are summed.
    """
    # Spark orders NaN above infinity, so this also filters out NaN.
    valid_weights_df = weights_df.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights_df = valid_weights_df.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = materialize(
        null_safe_join(sizes_df, source_weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_rate)

    # ``scale`` is the target per unit of weight. It never decreases, so every iteration but the last caps a source.
    scale, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (weight * scale < cap)
        total_size, capped_size, uncapped_weight, n_uncapped = sources_df.select(
            zero_if_null(F.sum(size)),
            zero_if_null(F.sum(F.when((weight > 0) & ~is_uncapped, size))),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            break
        scale = max(
            scale, (budget * total_size - max_rate * capped_size) / uncapped_weight
        )
        prev_n_uncapped = n_uncapped

    target = F.least(weight * scale, cap)
    rate = (
        F.when(size == 0, 0.0)
        .when(target == cap, float(max_rate))
        .otherwise(target / size)
    )
    return sources_df.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    plan_df: DataFrame,
    *,
    seed: int = 0,
    keep_unused: bool = False,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return one row per sampled document copy, with ``copy_no`` (1 to ``n_copies``) and its source's plan columns.

    With ``keep_unused``, unsampled documents appear once with a null ``copy_no``, including those whose source is not
    in the plan. Rows with the same id, or with null ids, get the same random value. The text is not read, and empty
    input gives empty output.
    """
    join_key = unique_column_name(docs, "source")

    def add_join_key(df: DataFrame, col_name: str) -> DataFrame:
        # Wrap the source in an array to make the join null-safe.
        return df.withColumn(join_key, F.array(col_name))

    joined_df = lookup_join(
        add_join_key(docs, source_col).drop(*PLAN_COLUMNS),
        add_join_key(plan_df, "source").drop("source"),
        [join_key],
    )
    random_value = (
        F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 64 - DRAW_BITS)
        / 2.0**DRAW_BITS
    )
    n_copies = F.floor("rate") + (random_value < F.col("rate") - F.floor("rate")).cast(
        "int"
    )
    with_counts_df = joined_df.drop(join_key).withColumn(
        "n_copies", zero_if_null(n_copies).cast("int")
    )
    copy_numbers = F.when(F.col("n_copies") > 0, F.sequence(F.lit(1), "n_copies"))
    return with_counts_df.withColumn(
        "copy_no",
        F.explode_outer(copy_numbers) if keep_unused else F.explode(copy_numbers),
    )
