"""Tests that source mix targets match an exact reference and that sampling meets those targets."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from farehouse.llm.mixing import mix_sources, plan_mix, compute_source_sizes
from farehouse.llm.queries import plan_default_mix
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    table,
    add_conflicting_columns,
)
from tests.rows import values

SIZED = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def compute_exact_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.mark.parametrize("seed", range(2))
def test_targets_match_exact_budget_redistribution(spark, seed):
    rng = random.Random(seed)
    sources = [
        None,
        "",
        "Z",
        "a",
        "é",
        "\N{FULLWIDTH TILDE}",
        "😀",
        *(f"src{i}" for i in range(14)),
    ]
    sizes = {source: rng.choice([0, 1, 30, 200, 900, 3000]) for source in sources}
    plan_df = plan_default_mix(
        table(spark, [(0, *entry) for entry in sizes.items()], SIZED)
    )
    assert dict(values(plan_df, "source", "target")) == pytest.approx(
        compute_exact_targets(sizes)
    )


def test_sampling_matches_rates_and_is_independent_of_partitioning(spark):
    source_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 30 = 1 THEN 'rare' WHEN id % 3 = 1 THEN 'thinned' END AS source"
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", source_expr, "1 + id % 7 AS size"
    )
    weights_df = table(
        spark, [("hot", 6), ("rare", 9), ("thinned", 1), (None, 4)], WEIGHTS
    )
    plan_df = plan_mix(
        compute_source_sizes(docs_df), weights_df, budget=1.3, max_rate=3
    )
    mixed_df = mix_sources(docs_df, plan_df)
    totals = values(
        mixed_df.groupBy("source", "target", "rate").agg(
            F.sum("size"), F.max("copy_no")
        )
    )
    assert all(
        sampled_size == pytest.approx(target, rel=0.05)
        for _, target, _, sampled_size, _ in totals
    )
    assert (
        [max_copies for *_, max_copies in totals]
        == [math.ceil(rate) for _, _, rate, *_ in totals]
        == [2, 2, 3, 1]
    )
    assert values(mixed_df, "doc_id", "copy_no") == values(
        mix_sources(docs_df.repartition(7), plan_df), "doc_id", "copy_no"
    )
    assert values(mixed_df, "doc_id") != values(
        mix_sources(docs_df, plan_df, seed=1), "doc_id"
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (0, "full", 5),
        (0, "full", 5),
        (None, "full", None),
        (2, "empty", -3),
        (3, "unlisted", 4),
        (4, "zero", 1),
    ]
    docs_df = add_conflicting_columns(table(spark, rows, SIZED))
    weights_df = table(
        spark,
        [
            ("full", 1),
            ("full", 1),
            ("empty", 5),
            ("zero", 0),
            ("absent", 2),
            (None, None),
        ],
        WEIGHTS,
    )
    plan_df = plan_mix(compute_source_sizes(docs_df), weights_df, budget=10, max_rate=2)
    assert values(plan_df) == [
        ("empty", 0, 0, 0),
        ("full", 10, 20, 2),
        ("unlisted", 4, 0, 0),
        ("zero", 1, 0, 0),
    ]
    expected_copies = [(None, 1), (None, 2), (0, 1), (0, 1), (0, 2), (0, 2)]
    assert values(mix_sources(docs_df, plan_df), "doc_id", "copy_no") == expected_copies
    with_unused_df = mix_sources(docs_df, plan_df, keep_unused=True)
    assert values(with_unused_df, "doc_id", "copy_no") == [
        *expected_copies,
        (2, None),
        (3, None),
        (4, None),
    ]
    assert_extra_columns_preserved(with_unused_df, ["size", "rate", "target"])


def test_non_finite_weights_receive_no_budget(spark):
    weights = {"endless": math.inf, "sound": 1, "undefined": math.nan}
    sizes_df = compute_source_sizes(
        table(spark, [(0, source, 10) for source in weights], SIZED)
    )
    plan_df = plan_mix(
        sizes_df, table(spark, weights.items(), WEIGHTS), budget=0.5, max_rate=2
    )
    assert values(plan_df, "source", "target") == [
        ("endless", 0),
        ("sound", 15),
        ("undefined", 0),
    ]
