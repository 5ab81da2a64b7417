"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards, and each block-shard pair is scored in a task of
bounded size. The task runs a tiled matrix multiplication and keeps only the top k per tile. Each query's partial
results are then combined in a tree merge. Neither side is broadcast or collected, so both can scale with the data.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

TILE_QUERIES = 256
TILE_CANDIDATES = 4096
MAX_SAFE_DOUBLE_INT = 2**52
MAX_INT_SCORE = 2**63 - 1


def is_valid_vector(vector: Column | str) -> Column:
    """Check whether a vector is non-null and all its components are finite numbers."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to the integer ``floor(scale * x)``. Returns null for an invalid vector."""
    return F.when(
        is_valid_vector(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    block_rows: int = 32_768,
    merge_width: int = 8,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` candidates (all, if fewer) as ``query_id``, ``rank``, ``id_col`` and ``score``.

    Ties are broken by ascending id. Integer vectors produce exact ``long`` scores, clamped to that type's range; other
    vectors produce doubles. ``exclude_self`` skips candidates with the same id as the query. Each task holds about
    ``block_rows`` vectors per side, and each merge combines at most ``merge_width`` result lists.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are treated as
    zero-padded. Duplicate candidates can occupy several ranks, and queries with the same id share one result list. If
    either input is empty, the result is empty. Other columns are ignored.
    """
    if k < 1 or merge_width < 2:
        raise ValueError("k must be at least 1 and merge_width at least 2")
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema[vector_col].dataType.elementType, IntegralType)
        for df in inputs
    )
    score_type = "long" if is_integral else "double"

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast(f"array<{score_type}>")
        vectors_df = df.select(
            F.col(id_col).cast("long").alias("id"), vector.alias("vector")
        )
        return vectors_df.filter(F.isnotnull("id") & is_valid_vector("vector"))

    num_blocks = max(1, ceil(queries.count() / block_rows))
    num_shards = max(
        ceil(candidates.count() / block_rows),
        ceil(2 * _default_parallelism(candidates) / num_blocks),
    )
    query_blocks = (
        select_valid_vectors(queries)
        .distinct()
        .withColumns(
            {
                "block": _hash_partition_id(num_blocks),
                "shard": _explode_partition_ids(num_shards),
            }
        )
    )
    candidate_shards = select_valid_vectors(candidates).withColumns(
        {
            "block": _explode_partition_ids(num_blocks),
            "shard": _hash_partition_id(num_shards),
        }
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_self)

    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        candidate_shards.groupBy("block", "shard")
    )
    shard_results = cogrouped.applyInArrow(
        search, f"query_id long, shard int, id array<long>, score array<{score_type}>"
    )
    hits = F.zip_with(
        "score",
        "id",
        lambda score, hit_id: F.struct((-score).alias("cost"), hit_id.alias("id")),
    )
    merged_df = _tree_merge_top_k(
        shard_results.select("query_id", "shard", hits.alias("hits")),
        num_shards,
        k,
        merge_width,
    )
    ranked_df = merged_df.select("query_id", F.posexplode("hits").alias("place", "hit"))
    return ranked_df.selectExpr(
        "query_id", "place + 1 AS rank", f"hit.id AS `{id_col}`", "-hit.cost AS score"
    )


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _tree_merge_top_k(
    hits_df: DataFrame, num_shards: int, k: int, width: int
) -> DataFrame:
    """Recursively merge the hits of ``width`` adjacent shards until each query has one top-k list, best first."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k)
    merged_df = hits_df.groupBy(
        "query_id", F.floor(F.col("shard") / width).alias("shard")
    ).agg(top_k.alias("hits"))
    return (
        merged_df
        if num_shards <= width
        else _tree_merge_top_k(merged_df, ceil(num_shards / width), k, width)
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return the ids and scores of the top ``k`` candidates in ``shard`` for each query in ``block``."""
    block = block if len(shard) else block.slice(0, 0)
    shard = shard.sort_by("id")
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    queries = _as_matrix(block["vector"])
    candidates = _as_matrix(shard["vector"])
    best_ids, best_scores = [], []
    for row_start in range(0, len(block), TILE_QUERIES):
        rows = slice(row_start, row_start + TILE_QUERIES)
        tile_query_ids = query_ids[rows, None]
        tile_ids, tile_scores = [], []
        for column_start in range(0, len(shard), TILE_CANDIDATES):
            columns = slice(column_start, column_start + TILE_CANDIDATES)
            scores = _inner_products(queries[rows], candidates[columns])
            if exclude_self:
                scores[tile_query_ids == candidate_ids[columns]] = (
                    -np.inf if scores.dtype.kind == "f" else -MAX_INT_SCORE - 1
                )
            top_indices = _top_k_indices(scores, k)
            tile_ids.append(candidate_ids[columns][top_indices])
            tile_scores.append(np.take_along_axis(scores, top_indices, axis=1))
        top_indices = _top_k_indices(np.hstack(tile_scores), k)
        hit_ids, scores = (
            np.take_along_axis(np.hstack(tiles), top_indices, axis=1)
            for tiles in (tile_ids, tile_scores)
        )
        keep_mask = (hit_ids != tile_query_ids) | (not exclude_self)
        best_ids.extend(map(np.compress, keep_mask, hit_ids))
        best_scores.extend(map(np.compress, keep_mask, scores))
    return pa.table(
        {
            "query_id": block["id"],
            "shard": block["shard"],
            "id": pa.array(best_ids, pa.list_(pa.int64())),
            "score": pa.array(best_scores, pa.list_(block["vector"].type.value_type)),
        }
    )


def _as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    values = list_array.flatten().to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute one tile of scores. For speed, integers are multiplied as doubles whenever no precision is lost."""
    num_dims = min(queries.shape[1], candidates.shape[1])
    left = queries[:, :num_dims]
    right = candidates[:, :num_dims].T
    if left.dtype.kind == "f":
        return np.nan_to_num(left @ right)
    left_doubles = left.astype(float)
    right_doubles = right.astype(float)
    left_l1_norms = np.abs(left_doubles).sum(axis=1)
    right_max_norms = np.abs(right_doubles).max(axis=0, initial=0)
    if left_l1_norms.max() * right_max_norms.max() < MAX_SAFE_DOUBLE_INT:
        return (left_doubles @ right_doubles).astype(np.int64)
    may_lose_precision = np.outer(left_l1_norms, right_max_norms) >= MAX_SAFE_DOUBLE_INT
    scores = np.where(may_lose_precision, 0, left_doubles @ right_doubles).astype(
        np.int64
    )
    for row in np.flatnonzero(may_lose_precision.any(axis=1)):
        exact_scores = left[row].astype(object) @ right[
            :, may_lose_precision[row]
        ].astype(object)
        scores[row, may_lose_precision[row]] = exact_scores.clip(
            -MAX_INT_SCORE, MAX_INT_SCORE
        )
    return scores


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` scores in column order, without sorting. Ties go to lower indices."""
    k = min(k, scores.shape[1])
    cutoff = np.partition(scores, -k, axis=1)[:, -k, None]
    above_cutoff = scores > cutoff
    at_cutoff = scores == cutoff
    remaining_slots = k - above_cutoff.sum(axis=1, keepdims=True)
    return np.nonzero(
        above_cutoff | (at_cutoff & (at_cutoff.cumsum(axis=1) <= remaining_slots))
    )[1].reshape(-1, k)
