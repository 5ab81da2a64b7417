"""Tests for factorisation machine correctness and quality scoring on held-out texts."""

from itertools import combinations, product

import numpy as np
import pytest

from farehouse.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from farehouse.llm.quality_model import score_quality, train_quality_model
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_in_id_order,
    create_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
FAST_TRAINING_CONFIG = TrainingConfig(steps=120, batch_rows=32)


def example(number: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair: clean prose (1) or one of three kinds of low-quality text (0)."""
    words = generate_text(number, 30 + number % 90).split(" ")
    low_quality_texts = [
        "### ".join(words),
        " ".join(words[:1] * len(words)),
        "!! ".join(words[:9] * 6).upper(),
    ]
    return (
        (low_quality_texts[number % 9], 0)
        if number % 9 < len(low_quality_texts)
        else (" ".join(words), 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(150)), strict=True)
    docs_df = create_documents_df(spark, [*texts, None])
    labels_df = table(
        spark,
        [*enumerate(labels), (0, 0), (150, 0), (3, None), (4, 7), (None, 1), (999, 1)],
        LABELS_SCHEMA,
    )
    return train_quality_model(
        add_conflicting_columns(docs_df.union(docs_df)),
        add_conflicting_columns(labels_df),
        max_rows=120,
        training=FAST_TRAINING_CONFIG,
    )


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    fm = FactorisationMachine(30, 4)
    fm.weights[:], fm.factors[:] = rng.normal(size=30), rng.normal(size=(30, 4))
    rows = [
        (rng.choice(30, size, replace=False), rng.normal(size=size))
        for size in (1, 2, 9)
    ]

    def compute_margin(feature_indices, feature_values):
        entries = list(zip(feature_indices, feature_values, strict=True))
        interactions = (
            fm.factors[i] @ fm.factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        return fm.weights[feature_indices] @ feature_values + sum(interactions)

    assert fm.margins(SparseRows.of(rows)) == pytest.approx(
        [compute_margin(*row) for row in rows], abs=1e-4
    )


def test_factorisation_machine_learns_xor_interaction():
    cases = list(product((0, 1), (2, 3)))
    rows = [(np.array(case), np.ones(2)) for case in cases]
    labels = np.array([sum(case) % 2 for case in cases])
    fm = FactorisationMachine(4, 4)
    fm.fit(rows, labels, TrainingConfig(factor_learning_rate=0.2))
    assert fm.chances(SparseRows.of(rows)) == pytest.approx(labels, abs=0.1)


def test_classifies_held_out_texts(spark, model):
    texts, labels = zip(*map(example, range(1000, 1090)), strict=True)
    assert collect_in_id_order(
        score_quality(create_documents_df(spark, texts), model), "score"
    ) == pytest.approx(labels, abs=0.25)


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            None,
            "",
            " \n",
            generate_text(1),
            generate_text(1),
            generate_text(1, 2000) + " spam###" * 300_000,
        ],
    )
    scored_df = score_quality(add_conflicting_columns(docs_df), model)
    null_score, empty_score, blank_score, clean_score, duplicate_score, spam_score = (
        collect_in_id_order(scored_df, "score")
    )
    assert null_score == empty_score and 0 <= empty_score <= 1 and 0 <= blank_score <= 1
    assert clean_score == duplicate_score > 0.7 and spam_score < 0.3
    assert_extra_columns_preserved(scored_df, ["Score"])
    assert score_quality(docs_df.limit(0), model).count() == 0


def test_metadata_features_distinguish_identical_texts(spark):
    rows = [
        (doc_id, generate_text(0), ["wiki", "farm", None][doc_id % 3])
        for doc_id in range(30)
    ]
    docs_df = table(spark, rows, "doc_id long, text string, site string")
    labels_df = table(
        spark,
        [(doc_id, int(site != "farm")) for doc_id, _, site in rows],
        LABELS_SCHEMA,
    )
    site_model = train_quality_model(
        docs_df, labels_df, ["site"], training=FAST_TRAINING_CONFIG
    )
    assert collect_in_id_order(score_quality(docs_df, site_model, ["site"]), "score")[
        :3
    ] == pytest.approx([1, 0, 1], abs=0.3)


def test_scores_are_neutral_without_training_labels(spark):
    docs_df = create_documents_df(spark, [generate_text(1), None])
    assert collect_in_id_order(
        score_quality(
            docs_df, train_quality_model(docs_df, table(spark, [], LABELS_SCHEMA))
        ),
        "score",
    ) == [0.5, 0.5]
