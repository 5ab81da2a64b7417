"""End-to-end query tests on typical, edge-case and empty datasets."""

import hashlib
import re
import struct
import zlib
from concurrent.futures import ThreadPoolExecutor
from html import unescape

import pytest

from farehouse.crosscheck import crosscheck_sql
from farehouse.llm import queries, secrets, tasks
from farehouse.llm.quality_rules import build_ledger
from farehouse.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.llm.corpus import make_test_documents
from tests.llm.plain import BASE_FEATURES, load_reference_tokenizer, measure
from tests.rows import values

DOCUMENT_COUNT = len(make_test_documents())
EXPECTED_ROW_COUNTS = {
    queries.document_languages: DOCUMENT_COUNT,
    queries.nearest_embeddings: 1,
    queries.page_texts: 2,
    queries.quality_scores: DOCUMENT_COUNT,
    queries.rule_verdicts: DOCUMENT_COUNT,
    queries.token_counts: DOCUMENT_COUNT,
    queries.near_duplicate_classes: DOCUMENT_COUNT - 1,
    queries.secret_spans: DOCUMENT_COUNT,
    queries.token_digests: DOCUMENT_COUNT,
    queries.source_mix: DOCUMENT_COUNT,
}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, medium_dir) -> dict[int, str]:
    return dict(values(queries.documents(spark, medium_dir), "doc_id", "text"))


def test_all_queries_handle_edge_case_and_empty_tables(
    spark, planted_dir, textless_dir
):
    def get_row_counts(query) -> list[int]:
        return [
            query(spark, data_dir).toArrow().num_rows
            for data_dir in (planted_dir, textless_dir)
        ]

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(get_row_counts, EXPECTED_ROW_COUNTS)) == [
            [row_count, 0] for row_count in EXPECTED_ROW_COUNTS.values()
        ]


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions_df = queries.document_languages(spark, medium_dir).join(
        queries.documents(spark, medium_dir), "doc_id"
    )
    rows = predictions_df.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_quality_recall_per_label_on_held_out_documents(spark, medium_dir):
    scored_df = queries.quality_scores(spark, medium_dir).join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    rows = scored_df.where("held_out").collect()
    for label in (0, 1):
        is_correct = [row.predicted == label for row in rows if row.quality == label]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_nearest_embeddings_match_reference_sql(spark, medium_dir):
    actual = queries.nearest_embeddings(spark, medium_dir).toArrow()
    assert_matches_sql(actual, crosscheck_sql(queries.nearest_embeddings), medium_dir)


def test_page_texts_match_article_blocks(spark, medium_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    pages = values(read_table(spark, medium_dir, "pages"))
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert values(queries.page_texts(spark, medium_dir)) == expected


def test_rule_verdicts_match_python_reference(spark, medium_dir, texts):
    for row in queries.rule_verdicts(spark, medium_dir).collect():
        assert tuple(row[feature] for feature in BASE_FEATURES) == measure(
            texts[row.doc_id]
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_token_counts_and_digests_match_reference_tokenizer(spark, medium_dir, texts):
    tokenizer = load_reference_tokenizer(queries.VOCABULARY_FILE)
    expected_counts, expected_digests = [], []
    for doc_id, text in texts.items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        expected_counts.append(
            (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 2048)
        )
        expected_digests.append(
            (
                doc_id,
                len(token_ids),
                sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
                sha256(decoded.encode()),
            )
        )
    assert values(queries.token_counts(spark, medium_dir)) == expected_counts
    assert values(queries.token_digests(spark, medium_dir)) == expected_digests


def test_secret_digests_match_length_filtered_regex_reference(spark, medium_dir, texts):
    detectors = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    rows = queries.secret_spans(spark, medium_dir).collect()
    for row in rows:
        spans = sorted(
            (match.start(), detector_index, f"{kind}:{match.start()}:{match.end()}")
            for detector_index, (kind, pattern, group, min_length) in enumerate(
                detectors
            )
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        )
        assert row.base_sha256 == sha256(",".join(span for *_, span in spans).encode())
        assert row[1:4] == tuple(
            sum(span[1] == detector_index for span in spans)
            for detector_index in range(3)
        )
        assert {span for *_, span in spans} <= set(row.spans.split(","))
    assert any(row.spans for row in rows)


def test_source_mix_approximates_budget_with_at_most_two_copies_per_document(
    spark, medium_dir, texts
):
    rows = queries.source_mix(spark, medium_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(row.size for row in rows), rel=0.05
    )


def test_source_mix_returns_per_row_sizes_without_shuffle_or_text_rescan(
    spark, planted_dir, capsys
):
    mixed_df = queries.source_mix(spark, planted_dir)
    mixed_df.explain()
    assert not re.search(r"\bExchange|text#", capsys.readouterr().out)
    expected_sizes = sorted(
        (doc_id, len((text or "").split()))
        for doc_id, text, *_ in make_test_documents()
    )
    assert values(mixed_df, "doc_id", "size") == expected_sizes


def test_rules_and_secret_scans_avoid_python_udfs_and_process_text_once(
    spark, small_dir, capsys
):
    docs_df = queries.documents(spark, small_dir)
    dfs_by_plan_marker = {
        "array_distinct(lambda": build_ledger(docs_df).where("failed_rules = 0"),
        "AKIA": secrets._locate_matches(docs_df, secrets.DETECTORS, "doc_id", "text"),
    }
    for marker, df in dfs_by_plan_marker.items():
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("Python|Pandas|Arrow", plan)
        assert sum(marker in node for node in plan.split("\n\n")) == 1


@pytest.mark.parametrize(
    "query", [queries.page_texts, queries.token_counts, queries.token_digests]
)
def test_row_wise_queries_use_one_arrow_eval_and_no_shuffle(
    spark, small_dir, capsys, query
):
    query(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_MODEL_BYTES", 100)
    with pytest.raises(ValueError, match="too large"):
        tasks.share(spark, bytes(200))
