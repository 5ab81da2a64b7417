"""Tests for language identification: kernel correctness and accuracy on held-out texts."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.llm import language, sampling
from farehouse.llm.language import (
    LandmarkKernel,
    CharNgramHasher,
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    collect_in_id_order,
    create_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.rows import values

LABELLED_SCHEMA = "doc_id long, text string, lang string"
EXAMPLES = [
    (generate_text(seed, 5 + seed, lang), lang)
    for seed in range(40)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [
        (None, "north"),
        ("", "ghost"),
        ("123", "ghost"),
        (generate_text(0), None),
    ]
    rows = [
        (doc_id, *example) for doc_id, example in enumerate(EXAMPLES + invalid_examples)
    ]
    labelled_df = table(
        spark, [*rows, *rows[:5], (None, *EXAMPLES[0])], LABELLED_SCHEMA
    )
    return train_language_model(
        add_conflicting_columns(labelled_df), max_rows=120, landmarks=30
    )


def test_kernel_matches_cosine_similarity_of_ngram_sets(monkeypatch):
    monkeypatch.setattr(language, "WINDOW_CHARACTERS", 7)
    texts = ["banana bandana", "a nab", "x", "кони и банан"]
    ngram_sets = [
        {
            text[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(text) - size + 1)
        }
        for text in texts
    ]
    expected = [
        [len(left & right) / math.sqrt(len(left) * len(right)) for right in ngram_sets]
        for left in ngram_sets
    ]
    presence = CharNgramHasher(1, 3, bits=20).presence(texts)
    assert LandmarkKernel(presence)(presence) == pytest.approx(np.array(expected))


def test_fit_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    texts, labels = zip(
        *[(" ska ul ", "a"), (" tor vik ", "a"), (" ma li ", "b"), (" no ri ul ", "b")],
        strict=True,
    )
    fitted_model = train_language_model(
        table(spark, zip(range(4), texts, labels, strict=True), LABELLED_SCHEMA),
        ridge=0.5,
    )
    presence = fitted_model.spectrum.presence(texts)
    kernel = LandmarkKernel(presence)(presence)
    expected = kernel @ np.linalg.solve(
        kernel + 0.5 * np.eye(4), [[1, 0], [1, 0], [0, 1], [0, 1]]
    )
    assert fitted_model.kernel(presence) @ fitted_model.coefficients == pytest.approx(
        expected
    )


def test_classifies_held_out_texts_of_varying_length(spark, model):
    expected_languages = [lang for _ in range(30) for lang in SYLLABLES]
    texts = [
        generate_text(f"new {i}", 4 + i**2 // 10, lang)
        for i, lang in enumerate(expected_languages)
    ]
    assert model.languages == ("east", "north", "south")
    assert (
        collect_in_id_order(
            identify_language(create_documents_df(spark, texts), model), "lang_pred"
        )
        == expected_languages
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = "12 " * 400_000 + generate_text("late", language="east")
    docs_df = create_documents_df(
        spark,
        [None, "", " \n", "12 + 3?", long_text, generate_text(1), generate_text(1)],
    )
    result_df = identify_language(add_conflicting_columns(docs_df), model)
    assert collect_in_id_order(result_df, "lang_pred") == ["und"] * 4 + [
        "east",
        "north",
        "north",
    ]
    scores = collect_in_id_order(result_df, "score")
    assert (
        scores[:4] == [0] * 4
        and scores[5] == scores[6]
        and all(0.8 < score <= 1 for score in scores[4:])
    )
    assert_extra_columns_preserved(result_df, ["Score"])
    assert identify_language(docs_df.limit(0), model).count() == 0


def test_filter_drops_invalid_and_low_confidence_texts_and_fills_missing_labels(
    spark, model
):
    multilingual_text = " ".join(generate_text(7, 40, lang) for lang in SYLLABLES)
    rows = [
        (0, generate_text(1), None),
        (1, generate_text(2), "given"),
        (2, None, "north"),
        (3, "§ 12", "north"),
        (4, multilingual_text, "north"),
    ]
    filtered_df = filter_by_language_score(
        add_conflicting_columns(table(spark, rows, LABELLED_SCHEMA)),
        model,
        min_score=0.6,
    )
    assert values(filtered_df, "doc_id", "lang") == [(0, "north"), (1, "given")]
    assert_extra_columns_preserved(filtered_df)


def test_unseen_scripts_score_low(spark, model):
    unseen_scripts_df = create_documents_df(
        spark,
        ["今天天气很好", "καλημέρα σε όλους", "".join(map(chr, range(0x4E00, 0x5400)))],
    )
    assert max(values(identify_language(unseen_scripts_df, model), "score")) < 0.4


def test_untrained_model_predicts_undetermined_and_keeps_valid_texts(spark):
    docs_df = table(
        spark, [(0, generate_text(1), None), (1, None, "north")], LABELLED_SCHEMA
    )
    untrained_model = train_language_model(docs_df)
    assert (
        values(identify_language(docs_df, untrained_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert values(filter_by_language_score(docs_df, untrained_model), "doc_id") == [0]


def test_stratified_sample_is_bounded_and_order_independent(spark):
    df = spark.range(5000).selectExpr("id", "if(id < 7, 'rare', 'common') AS label")
    label_col = F.col("label")
    class_counts = sampling.count_by_class(df, label_col)
    sample = values(sampling.stratified_sample(df, "id", label_col, class_counts, 50))
    assert [label for _, label in sample].count("common") == 50 and len(sample) == 57
    assert sample == values(
        sampling.stratified_sample(
            df.union(df).repartition(5), "id", label_col, class_counts, 50
        )
    )
    with pytest.raises(ValueError, match="at most"):
        sampling.count_by_class(df, F.col("id"))
