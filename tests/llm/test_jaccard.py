"""Tests for the Jaccard join and its helpers, checked against brute-force reference implementations."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.llm import frames, jaccard
from farehouse.llm.components import connected_components
from farehouse.llm.jaccard import drop_near_duplicates, jaccard_join, find_similar_pairs
from farehouse.llm.minhash import SimilarityConfig, pairwise_intersection_sizes
from tests.llm.corpus import (
    ZERO_RUN,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
    replace_random_words,
    table,
    add_conflicting_columns,
)
from tests.rows import values


def ngrams(text: str | None) -> frozenset:
    words = (text or "").lower().encode().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def all_links(texts: list) -> dict[tuple[int, int], float]:
    ngram_sets = [
        (doc_id, ngrams(text)) for doc_id, text in enumerate(texts) if ngrams(text)
    ]
    similarities = {
        (i, j): len(left & right) / len(left | right)
        for (i, left), (j, right) in combinations(ngram_sets, 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def find_connected_components(nodes, edges) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


@pytest.fixture(scope="module")
def texts() -> list:
    """Return a shuffled corpus for deduplication tests.

    Includes a near-duplicate cluster, exact duplicates (a third of the corpus), a chain of successive
    edits, texts sharing a passage, a pair exactly at the similarity threshold, and edge cases.
    """
    near_duplicates = [
        replace_random_words(generate_text("crowd", 150), seed, seed % 5)
        for seed in range(60)
    ]
    edit_chain = [generate_text("chain", 200)]
    for seed in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 3))
    overlapping_texts = [
        f"{generate_text('passage', 60)} {generate_text(seed, 10 + seed)}"
        for seed in range(20)
    ]
    threshold_cases = ["a b c d e f g h", "a b c d e f g h i", "a b c d e f g h i j k"]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Hi there",
        "hi\tTHERE",
        "Hi",
        generate_text("long", 30_000),
        generate_text("long", 30_000) + " more",
    ]
    corpus = [
        *near_duplicates,
        *edit_chain,
        *overlapping_texts,
        *threshold_cases,
        *edge_cases,
        *[near_duplicates[1]] * 55,
    ]
    random.Random(0).shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "tiled", [False, True], ids=["whole buckets", "tiles and no broadcast"]
)
def test_clusters_and_edge_counts_match_brute_force(spark, monkeypatch, texts, tiled):
    if tiled:
        monkeypatch.setattr(jaccard, "BLOCK_LOAD", 6 * jaccard.MIN_LOAD)
        monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", 0)
    edges = all_links(texts)
    component_ids = find_connected_components(range(len(texts)), edges)
    expected = [
        (doc_id, component_ids[doc_id], sum(doc_id in edge for edge in edges))
        for doc_id in range(len(texts))
    ]
    assert (
        values(jaccard_join(add_conflicting_columns(create_documents_df(spark, texts))))
        == expected
    )


def test_detects_near_duplicates_with_zero_hash_ngrams(spark):
    assert SimilarityConfig().ngrams(ZERO_RUN)[0] >> 32 == 0
    texts = [
        generate_text(1, 200),
        f"{generate_text(1, 200)} {ZERO_RUN}",
        f"{generate_text(2, 200)} {ZERO_RUN}",
    ]
    assert values(jaccard_join(create_documents_df(spark, texts))) == [
        (0, 0, 1),
        (1, 0, 1),
        (2, 2, 0),
    ]


def test_similar_pairs_link_exact_duplicates_through_representatives(spark, texts):
    ngram_sets = list(map(ngrams, texts))
    is_representative = [
        ngram_sets.index(ngram_set) == doc_id
        for doc_id, ngram_set in enumerate(ngram_sets)
    ]
    edges = all_links(texts).items()
    expected = [
        (i, j, similarity)
        for (i, j), similarity in edges
        if is_representative[i] and (is_representative[j] or similarity == 1)
    ]
    assert 0.8 in dict(edges).values()
    assert values(find_similar_pairs(create_documents_df(spark, texts))) == expected


def test_skipping_connected_blocks_preserves_clusters(spark, monkeypatch, texts):
    monkeypatch.setattr(jaccard, "BLOCK_LOAD", 3 * jaccard.MIN_LOAD)
    component_ids = find_connected_components(range(len(texts)), all_links(texts))
    assert values(
        drop_near_duplicates(create_documents_df(spark, texts)), "doc_id"
    ) == sorted(set(component_ids.values()))


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (7, replace_random_words(text, 1, 1)),
        (7, text),
        (8, generate_text(2)),
        (9, None),
        (None, text),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    )
    assert values(deduplicated_df, "doc_id") == [None, 5, 8, 9]
    assert_extra_columns_preserved(deduplicated_df)


def test_duplicate_ids_keep_text_used_for_comparison(spark):
    short_text = generate_text(1, 20)
    long_text = generate_text(2, 200)
    docs_df = table(
        spark,
        [(5, short_text), (5, long_text), (5, short_text), (6, short_text)],
        "doc_id long, text string",
    )
    assert values(drop_near_duplicates(docs_df)) == [(5, long_text), (6, short_text)]


def test_lsh_bands_meet_target_recall():
    config = SimilarityConfig(recall=0.9, max_hashes=64)
    assert 1 - (1 - 0.8**config.rows) ** config.bands >= 0.9
    assert config.bands * config.rows <= 64
    unions = np.random.default_rng(3).integers(2**64, size=(2000, 50), dtype=np.uint64)
    collisions = [
        (config.band_hashes(union[:45]) == config.band_hashes(union[5:])).any()
        for union in unions
    ]
    assert np.mean(collisions) > 0.88
    with pytest.raises(ValueError, match="cannot give"):
        SimilarityConfig(threshold=0.01)


@pytest.mark.parametrize("ngram", [0, 2**32 - 1, 2**32, 2**63, 2**64 - 1])
def test_band_hashes_are_distinct_within_a_set(ngram):
    assert (
        len(set(SimilarityConfig().band_hashes(np.array([ngram], np.uint64))))
        == SimilarityConfig().bands
    )


def test_intersection_sizes_are_exact():
    rng = np.random.default_rng(4)
    sets = [
        np.unique(rng.integers(9000, size=size, dtype=np.uint64))
        for size in (1, 40, 5000, 8000)
    ]
    intersection_sizes = pairwise_intersection_sizes(sets)
    for i, j in combinations(range(4), 2):
        assert (
            intersection_sizes[i, j]
            == intersection_sizes[j, i]
            == len(np.intersect1d(sets[i], sets[j]))
        )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((399, leaf) for leaf in range(100, 300)),
        (500, 500),
    ]
    edges += [(rng.randrange(-99, 0), rng.randrange(-99, 0)) for _ in range(60)]
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(table(spark, edges, "one long, other long"))
    assert values(result_df) == sorted(
        (node, root) for node, root in component_ids.items() if node != root
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(9000).selectExpr("id", "if(id % 10 = 0, id, -1) AS key")
    joined_df = frames.salted_join(
        skewed_df,
        frames.aggregate_with_salts(skewed_df, "key", "id", F.count("*").alias("n")),
        "key",
        "id",
    )
    assert values(joined_df.groupBy("n").count()) == [(1, 900), (8100, 8100)]
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 2500
    )
