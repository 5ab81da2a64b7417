"""Tests for exact top-k search, checked against a brute-force reference."""

import math
import random

import pytest

from farehouse.llm import search
from farehouse.llm.search import quantize, top_k_search
from tests.llm.corpus import table, add_conflicting_columns
from tests.rows import values

INTEGERS = "vec_id long, embedding array<long>"
FLOATS = "vec_id long, embedding array<float>"


def brute_force_knn(queries, candidates, k, exclude_self=True):
    results = []
    for query_id, query_vector in sorted(queries):
        eligible_candidates = [
            (candidate_id, vector)
            for candidate_id, vector in candidates
            if candidate_id != query_id or not exclude_self
        ]
        ranked_candidates = sorted(
            (
                -sum(map(math.prod, zip(query_vector, vector, strict=False))),
                candidate_id,
            )
            for candidate_id, vector in eligible_candidates
        )
        results += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(
                ranked_candidates[:k], start=1
            )
        ]
    return results


@pytest.mark.parametrize(("k", "exclude_self"), [(5, True), (9, False)])
def test_breaks_ties_consistently_across_tiles_blocks_shards_and_merge_levels(
    spark, monkeypatch, k, exclude_self
):
    monkeypatch.setattr(search, "TILE_QUERIES", 3)
    monkeypatch.setattr(search, "TILE_CANDIDATES", 7)
    rng = random.Random(k)
    rows = [
        (vec_id, rng.choices(range(-2, 3), k=3) if vec_id % 3 else [2, 2, 2])
        for vec_id in range(-20, 220)
    ]
    queries_df, candidates_df = (
        add_conflicting_columns(table(spark, input_rows, INTEGERS))
        for input_rows in (rows[::4], rows)
    )
    result_df = top_k_search(
        queries_df,
        candidates_df,
        k,
        exclude_self=exclude_self,
        block_rows=25,
        merge_width=3,
    )
    assert values(result_df) == brute_force_knn(rows[::4], rows, k, exclude_self)


def test_scores_are_exact_beyond_double_precision_with_variable_length_vectors(spark):
    rows = [
        (0, [2**31, 1]),
        (1, [2**31, 1]),
        (2, [2**31, 2]),
        (3, []),
        (4, [-1, 0, 5] * 2000),
        (5, [3]),
    ]
    vectors_df = table(spark, rows, INTEGERS)
    assert values(top_k_search(vectors_df, vectors_df, 9)) == brute_force_knn(
        rows, rows, 9
    )


def test_scores_saturate_on_overflow(spark):
    vectors_df = table(spark, [(0, [1e30]), (1, [1e30]), (2, [-1e30])], FLOATS)
    quantized_df = vectors_df.withColumn("embedding", quantize("embedding", 256))
    assert values(
        top_k_search(quantized_df.filter("vec_id = 0"), quantized_df, 5), "score"
    ) == [1 - 2**63, 2**63 - 1]


def test_skips_invalid_vectors_and_ranks_duplicate_candidates_separately(spark):
    valid_rows = [(0, [0.5, -1.0]), (1, [0.25, 2.0]), (1, [0.25, 2.0])]
    invalid_rows = [
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan, 1.0]),
        (5, [1.0, -math.inf]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = table(spark, valid_rows + invalid_rows, FLOATS)
    assert values(top_k_search(vectors_df, vectors_df, 5)) == [
        (0, 1, 1, -1.875),
        (0, 2, 1, -1.875),
        (1, 1, 0, -1.875),
    ]
    assert values(vectors_df.select(quantize("embedding", 3)).distinct()) == [
        None,
        [0, 6],
        [1, -3],
        [27, 27],
    ]


def test_returns_no_rows_without_queries_or_eligible_candidates(spark):
    single_row_df = table(spark, [(0, [1])], INTEGERS)
    for input_dfs in (
        (single_row_df, single_row_df),
        (single_row_df.limit(0), single_row_df),
        (single_row_df, single_row_df.limit(0)),
    ):
        assert top_k_search(*input_dfs, 5).count() == 0
