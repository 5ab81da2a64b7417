"""Operators that combine and reshape DataFrames without a join."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.functions.columns import as_column


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_aggregates(dfs: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge aggregates that each have at most one row per key. Null keys match, and missing measures are null."""
    unioned = union_by_name(dfs)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def sum_totals(
    totals: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Roll up partial totals to a coarser grain, keeping the measure names."""
    return totals.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def overlay(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``existing`` with ``updates`` upserted by key. Each input must have one row per key."""
    unioned = existing.withColumn("_age", F.lit(1)).unionByName(
        updates.withColumn("_age", F.lit(0))
    )
    recency_rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_age"))
    return (
        unioned.withColumn("_age", recency_rank).filter(F.col("_age") == 1).drop("_age")
    )


def explode_variants(variants: Iterable[Mapping[str, Column | str]]) -> Column:
    """Build an expression that explodes each row into one per variant. Variants must share column names and order."""
    structs = (
        F.struct(*(as_column(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return F.inline(F.array(*structs))


def densify(
    totals: DataFrame, keys: Sequence[str], dimension: str, values: Column
) -> DataFrame:
    """Return one row per group for each of the ``values`` of ``dimension``, filling gaps with null measures.

    Each group is collected into a map, so the dimension must have low cardinality, like hours of the week or dates.
    """
    measures = F.struct(
        *(name for name in totals.columns if name not in (*keys, dimension))
    )
    grouped = totals.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(dimension, measures))).alias(
            "_cells"
        )
    )
    grid = grouped.withColumn(dimension, F.explode(values)).withColumn(
        "_cell", F.try_element_at("_cells", dimension)
    )
    return grid.select(*keys, dimension, "_cell.*")
