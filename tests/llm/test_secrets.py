"""Test secret scanning against a pure Python reference implementation. All credentials here are fake."""

import random
import re

import pytest

from farehouse.llm import frames
from farehouse.llm.secrets import (
    DETECTORS,
    SCOPE_BREAK,
    SECRET,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_in_id_order,
    create_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.rows import values

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123abcd" * 4
KEY = "MadeUp/0" * 5
URL = "postgres://db.example.test:5432"
USER = "user=nobody"
PASSWORD = "pwd: h4ck"
CONNECTION_STRING = "postgres://nobody:h4ck!@db.example.test/shop"

TEXT_FRAGMENTS = [
    *(
        ACCESS,
        ACCESS[:15],
        HEX,
        HEX[:31],
        KEY,
        URL,
        USER,
        PASSWORD,
        "token = '",
        "API_KEY:",
        "secret=",
        "abcdefg",
    ),
    *(
        " ",
        " ",
        " ",
        "\n",
        "\n\n",
        "\n[other]\n",
        "😀é",
        " and so on" * 3,
        CONNECTION_STRING,
    ),
]


def expected_spans(text: str, reach: int) -> list[tuple[str, int, int]]:
    scope_breaks = [
        match.start() for match in re.finditer(SCOPE_BREAK.pattern, text, re.ASCII)
    ]
    candidates = [
        (
            *match.span(),
            detector_index,
            detector,
            sum(offset <= match.start() for offset in scope_breaks),
        )
        for detector_index, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[detector.group]) >= detector.min_length
    ]

    def has_complementary_match(start, end, _, detector, scope) -> bool:
        return any(
            scope == other_scope
            and (detector.role == SECRET) != (other_detector.role == SECRET)
            and 0 <= max(other_start - end, start - other_end) <= reach
            for other_start, other_end, _, other_detector, other_scope in candidates
        )

    findings = sorted(
        (
            span
            for span in candidates
            if not span[3].weak or has_complementary_match(*span)
        ),
        key=lambda span: span[0:3:2],
    )
    return [(detector.kind, start, end) for start, end, _, detector, _ in findings]


def expected_redaction(text: str, reach: int) -> str:
    redacted_offsets = {
        offset
        for _, start, end in expected_spans(text, reach)
        for offset in range(start, end)
    }
    return re.sub(
        "\0+",
        "[SECRET]",
        "".join(
            "\0" if offset in redacted_offsets else char
            for offset, char in enumerate(text)
        ),
    )


@pytest.mark.parametrize(("reach", "broadcast_limit"), [(256, 2**24), (7, 0)])
def test_spans_and_redactions_match_python_reference(
    spark, monkeypatch, reach, broadcast_limit
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(reach)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(300)
    ]
    docs = create_documents_df(spark, texts)
    assert collect_in_id_order(scan_secrets(docs, reach=reach), "spans") == [
        expected_spans(text, reach) for text in texts
    ]
    assert collect_in_id_order(redact_secrets(docs, reach=reach), "text") == [
        expected_redaction(text, reach) for text in texts
    ]


def test_weak_match_requires_nearby_complementary_match_in_same_scope(spark):
    cases = {
        f"{KEY} alone": [],
        f"{USER} at {URL}": [],
        f"{KEY} and {PASSWORD}": [],
        f"{ACCESS}\n{KEY}": ["access", "key"],
        f"{URL} {USER} {PASSWORD}": ["endpoint", "user", "password"],
        f"{ACCESS}\n\n{KEY}": ["access"],
        f"{USER}\n[other]\n{PASSWORD}": [],
        ACCESS + " " * 256 + KEY: ["access", "key"],
        ACCESS + " " * 257 + KEY: ["access"],
        "token: token = abcdefghi": [],
        f'Token = "{HEX}"': ["assign", "hex"],
        generate_text(1, 500): [],
    }
    actual = collect_in_id_order(
        scan_secrets(create_documents_df(spark, cases)), "spans"
    )
    assert [[span.kind for span in spans] for spans in actual] == list(cases.values())


def test_redacts_connection_url_credentials_and_preserves_other_urls(spark):
    safe_urls = [
        "ssh://git@example.test:22",
        "https://example.test:8080?to=a@example.test",
        f"{URL}/a@b",
        f"{URL},a@b",
    ]
    redacted = collect_in_id_order(
        redact_secrets(
            create_documents_df(
                spark, [CONNECTION_STRING, "redis://:h4ck@cache", *safe_urls]
            )
        ),
        "text",
    )
    assert redacted == [
        "postgres://[SECRET]@db.example.test/shop",
        "redis://[SECRET]@cache",
        *safe_urls,
    ]


def test_spans_are_computed_per_row_with_null_or_duplicate_ids(spark):
    rows = [
        (None, HEX),
        (None, None),
        (1, ""),
        (2, f"😀 {HEX}"),
        (2, f"😀 {HEX}"),
        (2, f"{ACCESS}."),
    ]
    docs = add_conflicting_columns(table(spark, rows, "doc_id long, text string"))
    scanned_df = scan_secrets(docs)
    redacted_df = redact_secrets(docs)
    assert values(scanned_df, "spans") == [
        [],
        [],
        [("access", 0, 20)],
        [("hex", 0, 32)],
        *[[("hex", 2, 34)]] * 2,
    ]
    assert values(redacted_df, "text") == [
        None,
        "",
        "[SECRET]",
        "[SECRET].",
        "😀 [SECRET]",
        "😀 [SECRET]",
    ]
    assert_extra_columns_preserved(scanned_df, ["spans"])
    assert_extra_columns_preserved(redacted_df)
    assert [
        transform(docs.limit(0)).count() for transform in (scan_secrets, redact_secrets)
    ] == [0, 0]


def test_long_texts_with_many_or_large_matches_are_fully_redacted(spark):
    docs = create_documents_df(
        spark,
        [f"é {USER} {PASSWORD}\n" * 10_000, "f" * 2_000_000 + " end", "Z" * 2_000_000],
    )
    expected = ["é [SECRET] [SECRET]\n" * 10_000, "[SECRET] end", "Z" * 2_000_000]
    assert collect_in_id_order(redact_secrets(docs), "text") == expected
