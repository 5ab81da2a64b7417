"""Joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.clock import MICROS_PER_MINUTE, epoch_micros
from farehouse.functions.columns import all_of, bit_mask, hash_prefixed_window
from farehouse.operators.combine import union_by_name

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
NUM_SALT_BUCKETS = 32
TOLERANCES_PER_BUCKET = 6
FILTER_WORDS = 2**21


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file sizes for a stored table, or a very large value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def lookup_join(
    fact_df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: Literal["left", "inner"] = "left",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a fact table to a much smaller lookup table.

    A lookup within the size limit is broadcast. Otherwise the join shuffles on the join keys plus a salt, so a hot key
    is spread over many tasks. The salt is derived from the input partition ID, so it separates identical rows and is
    stable across task retries.
    """
    if estimate_size_bytes(lookup) <= broadcast_limit:
        return fact_df.join(F.broadcast(lookup), list(join_keys), how)
    salted_df = fact_df.withColumn("_salt", F.spark_partition_id() % NUM_SALT_BUCKETS)
    replicated_lookup_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_lookup_df, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[Column | str]
) -> DataFrame:
    """Keep rows whose keys occur in ``keys_df``, plus some false positives, without shuffling ``df``. Null keys match.

    A Bloom filter of at most ``FILTER_WORDS`` 64-bit words is built from ``keys_df`` and broadcast. Its size is capped,
    so the false positive rate is about 1% at ten million keys and rises with more keys.
    """
    key_hash = F.xxhash64(*join_keys)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52, 58)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (bit_mask(position) for position in bit_positions),
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        "semi",
    )


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join with null-safe equality, so null keys match each other. Key columns are taken from the left side."""
    right_aliases = {name: f"_right_{name}" for name in join_keys}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())


def asof_join(
    left_df: DataFrame,
    events_df: DataFrame,
    join_keys: Sequence[str],
    direction: Literal["at_or_before", "after"],
    tolerance_minutes: int,
) -> DataFrame:
    """As-of join each left row to the nearest event with the same keys, adding its columns and ``seconds_apart``.

    Both sides must have a timestamp column ``at`` and one row per key and timestamp, and events must contain no nulls.
    If no event is within the tolerance, the added columns are null. Time is split into buckets a few times as wide as
    the tolerance, and events near a boundary are replicated to the adjacent bucket, so a window partition holds only
    the timestamps of one key in one bucket.
    """
    tolerance_micros = tolerance_minutes * MICROS_PER_MINUTE
    position = F.col("_position")
    is_left_row = F.isnotnull("at")
    # A forward search is a backward search on negated timestamps that excludes exact timestamp matches.
    sign, tiebreaker = (
        (1, is_left_row.asc())
        if direction == "at_or_before"
        else (-1, is_left_row.desc())
    )

    def get_time_bucket(micros: Column) -> Column:
        return F.floor(micros / (tolerance_micros * TOLERANCES_PER_BUCKET))

    event_buckets = F.explode(
        F.sequence(
            get_time_bucket(position), get_time_bucket(position + tolerance_micros)
        )
    )
    timeline_df = union_by_name(
        [
            left_df.withColumn("_position", sign * epoch_micros("at")).withColumn(
                "_slot", get_time_bucket(position)
            ),
            events_df.withColumn("_position", sign * epoch_micros("at"))
            .withColumn("_slot", event_buckets)
            .drop("at"),
        ]
    )
    value_cols = [name for name in events_df.columns if name not in (*join_keys, "at")]
    fill_exprs = {
        "_event_position": F.when(~is_left_row, position),
        **{name: F.col(name) for name in value_cols},
    }
    fill_window = (
        hash_prefixed_window(*join_keys, "_slot")
        .orderBy(position, tiebreaker)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = timeline_df.withColumns(
        {
            name: F.last(value, True).over(fill_window)
            for name, value in fill_exprs.items()
        }
    )

    gap_micros = position - F.col("_event_position")
    output_exprs = {
        "seconds_apart": gap_micros / 1e6,
        **{name: F.col(name) for name in value_cols},
    }
    matched_cols = (
        F.when(gap_micros <= tolerance_micros, value).alias(name)
        for name, value in output_exprs.items()
    )
    return filled_df.filter(is_left_row).select(*left_df.columns, *matched_cols)
