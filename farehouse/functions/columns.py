"""Small helpers for composing column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, passing an existing ``Column`` through."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if empty."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if empty. Uses a balanced tree to limit depth with thousands of terms."""
    terms = list(conditions) or [F.lit(False)]
    return (
        terms[0]
        if len(terms) == 1
        else any_of(terms[: len(terms) // 2]) | any_of(terms[len(terms) // 2 :])
    )


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more expressions."""
    return reduce(add, columns)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def hash_prefixed_window(*keys: Column | str) -> WindowSpec:
    """Build a window for many small groups. Prepends a hash of the keys, as Spark sorts fast only on the first key."""
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))
