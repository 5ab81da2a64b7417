"""DataFrame helpers that handle column name collisions, skewed keys, and join inputs too large to broadcast."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import bit_mask
from farehouse.operators.joins import BROADCAST_LIMIT_BYTES, estimate_size_bytes

NUM_SALTS = 64


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column, field_names: Sequence[str]) -> DataFrame:
    """Evaluate a struct once per row and add the named fields as columns."""
    temp_col = unique_column_name(df, "fields")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its files are small, to avoid shuffling the texts it joins."""
    return F.broadcast(df) if estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES else df


def aggregate_with_salts(
    df: DataFrame, key: str, salt_by: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by ``key`` and add ``salts``, a bitmask of the salts each group uses in :func:`salted_join`."""
    return df.groupBy(key).agg(
        *agg_exprs, F.bit_or(bit_mask(_salt(salt_by))).alias("salts")
    )


def salted_join(
    df: DataFrame, aggregates: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates from :func:`aggregate_with_salts`.

    A skewed key is spread over ``NUM_SALTS`` tasks. Aggregates are replicated only to the salts their group uses, so
    there are never more replicas than input rows.
    """
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
        lambda salt: F.getbit("salts", salt) == 1,
    )
    replicated = aggregates.withColumn("salt", F.explode(used_salts)).drop("salts")
    return (
        df.withColumn("salt", _salt(salt_by))
        .join(replicated, [key, "salt"], how)
        .drop("salt")
    )


def _salt(salt_by: str) -> Column:
    return F.pmod(F.hash(salt_by), F.lit(NUM_SALTS))
