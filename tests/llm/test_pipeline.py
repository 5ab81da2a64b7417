"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from farehouse.llm.queries import documents
from farehouse.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    FAKE_SECRET,
    ZERO_RUN,
    generate_text,
    table,
)
from tests.rows import values


def test_stages_produce_expected_output_and_preserve_clean_documents(
    spark, planted_dir
):
    docs_df = documents(spark, planted_dir)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(docs_df := materialize(stage(spark, docs_df, planted_dir)))
    assert all(
        output_df.dtypes == documents(spark, planted_dir).dtypes[:5]
        for output_df in stage_outputs[:-1]
    )
    language_filtered, deduplicated, redacted, mixed, tokenized = map(
        values, stage_outputs
    )

    assert [row[0] for row in language_filtered] == sorted(
        [*range(60), 1, 100, 101, 200, 303]
    )
    assert language_filtered[-1][2] == "east"
    assert [row[0] for row in deduplicated] == [*range(60), 200, 303]

    row_with_secret = deduplicated[60]
    redacted_text = deduplicated[60][1].replace(FAKE_SECRET, '[SECRET]"')
    assert redacted == [
        *deduplicated[:60],
        (200, redacted_text, *row_with_secret[2:4], len(redacted_text)),
        deduplicated[61],
    ]

    copy_counts = Counter(row[0] for row in mixed)
    assert set(mixed) == set(redacted)
    assert set(copy_counts.values()) == {1, 2} and copy_counts[303] == 2

    assert Counter(row[0] for row in tokenized) == copy_counts
    assert all(
        0 < n_tokens == len(token_ids) == len(decoded.split(" "))
        for *_, n_tokens, token_ids, decoded in tokenized
    )


def test_removes_near_duplicates_with_zero_hash_ngrams(spark, tmp_path):
    texts = [
        f"{ZERO_RUN} {generate_text(1, 200)}",
        f"{ZERO_RUN} {generate_text(1, 200)} more",
        generate_text(2),
    ]
    docs_df = table(
        spark,
        [
            (doc_id, text, "north", "clean", len(text))
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENTS_SCHEMA,
    )
    assert values(
        corpus_pipeline.remove_near_duplicates(spark, docs_df, str(tmp_path)), "doc_id"
    ) == [0, 2]


def test_empty_input_returns_no_rows(spark, textless_dir):
    assert corpus_pipeline.run(spark, textless_dir).count() == 0
