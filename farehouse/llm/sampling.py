"""Deterministic sampling of training data with a strict limit on sample size."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 1024
SAMPLING_HASH_RANGE = 2**62


def sampling_hash(key_col: str) -> Column:
    """Hash the key to a deterministic pseudorandom integer in ``[0, SAMPLING_HASH_RANGE)``."""
    return F.pmod(
        F.xxhash64(key_col, F.lit("training sample")), F.lit(SAMPLING_HASH_RANGE)
    )


def count_by_class(df: DataFrame, label: Column) -> dict[str, int]:
    """Count rows per non-null label, in label order. Raises ``ValueError`` for more than ``MAX_CLASSES`` labels."""
    class_counts = (
        df.filter(label.isNotNull()).groupBy(label).count().take(MAX_CLASSES + 1)
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"A classifier takes at most {MAX_CLASSES} different labels")
    return dict(sorted(class_counts))


def stratified_sample(
    df: DataFrame,
    key_col: str,
    label: Column,
    class_counts: dict[str, int],
    per_class: int,
) -> DataFrame:
    """Sample the ``per_class`` keys with the lowest sampling hashes for each label, returning one row per key.

    ``class_counts`` comes from :func:`count_by_class` and sets an initial hash threshold for each class, so only about
    twice the requested number of hashes are collected and compared, regardless of class size.
    """
    if not class_counts:
        return df.limit(0)

    def filter_by_hash(thresholds: dict[str, int]) -> DataFrame:
        threshold_map = F.create_map(
            *(F.lit(item) for entry in thresholds.items() for item in entry)
        )
        return df.filter(sampling_hash(key_col) <= threshold_map[label])

    thresholds = {
        name: min(
            SAMPLING_HASH_RANGE, SAMPLING_HASH_RANGE * (2 * per_class + 64) // count
        )
        for name, count in class_counts.items()
    }
    hashes_by_class = defaultdict(list)
    for name, hash_value in (
        filter_by_hash(thresholds)
        .select(label, sampling_hash(key_col))
        .distinct()
        .collect()
    ):
        hashes_by_class[name].append(hash_value)
    thresholds |= {
        name: sorted(hashes)[:per_class][-1] for name, hashes in hashes_by_class.items()
    }
    deduplicated_df = (
        filter_by_hash(thresholds)
        .groupBy(key_col)
        .agg(F.min(F.struct(*df.columns)).alias("row"))
    )
    return deduplicated_df.select("row.*")
