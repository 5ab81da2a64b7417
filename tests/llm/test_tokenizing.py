"""Test token counts, token IDs and decoded text against the tokenizers library."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farehouse.llm import bpe, vocabulary
from farehouse.llm.token_counts import TokenCounter, count_merges, count_tokens
from farehouse.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    collect_in_id_order,
    create_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.llm.plain import load_reference_tokenizer

WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<",
        "</w>",
        "it's",
        "'LL",
        "ΟΔΟΣ",
        "İ",
        "ß",
        "日本語",
        "😀",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\x85",
        "\x1c",
        "\x00",
        "\N{EM SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
    ),
    *(
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING TILDE}",
        "\N{ZERO WIDTH SPACE}",
        "2024",
        "½",
        "aaaaaaa",
        "!!!",
    ),
]


@pytest.fixture(scope="module", params=[WORD_FILE, BYTE_FILE])
def tools(request) -> tuple[Tokenizer, bpe.Codec, TokenCounter]:
    vocab = Vocabulary.load(request.param)
    return (
        load_reference_tokenizer(request.param),
        bpe.Codec(vocab),
        TokenCounter(vocab),
    )


def assert_matches_reference_tokenizer(tools, texts: list[str]) -> None:
    reference, codec, counter = tools
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    batch_slice = pa.array(["before", *texts, "after"])[1:-1]
    token_ids = bpe.unpack_ids(codec.encode(batch_slice))
    assert token_ids.to_pylist() == expected
    assert counter.count(batch_slice).to_pylist() == list(map(len, expected))
    assert codec.decode(token_ids).to_pylist() == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_tokenization_matches_reference_for_arbitrary_text(tools, texts):
    assert_matches_reference_tokenizer(tools, texts)


def test_edge_case_tokenization_matches_reference_under_cache_eviction(
    tools, monkeypatch
):
    monkeypatch.setattr(vocabulary, "MEMO_BYTES", 2000)
    rng = random.Random(9)
    for _ in range(20):
        assert_matches_reference_tokenizer(
            tools,
            [
                "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
                for _ in range(150)
            ],
        )


def test_cache_respects_memory_and_batch_size_limits(monkeypatch):
    for name, limit in {
        "MEMO_BYTES": 2000,
        "MEMO_PARTS": 3,
        "STRINGS_AT_ONCE": 7,
    }.items():
        monkeypatch.setattr(vocabulary, name, limit)
    calls = []

    def compute_lengths(strings: list[str]) -> pa.Array:
        calls.append(strings)
        return pa.array(map(len, strings), pa.int64())

    cache = vocabulary.BatchCache(compute_lengths)
    for batch_index, size in enumerate([0, 0, 7, 14, 3, 3, 3, 900, 0, 20]):
        batch = [
            ["early"],
            [],
            [f"{batch_index}-{i}" for i in range(size)] * 2,
            ["long" * 100],
        ]
        assert cache(pa.array(batch)).to_pylist() == [
            list(map(len, strings)) for strings in batch
        ]
        assert cache.entries.nbytes <= 2000 and cache.entries["key"].num_chunks <= 3
    assert max(map(len, calls)) == 7
    assert sum("early" in strings for strings in calls) == 1


def test_merge_prefers_leftmost_pair_on_ties_and_skips_stale_pairs():
    assert (
        count_merges(list("aaab"), {("a", "a"): 0, ("a", "b"): 1, ("aa", "ab"): 2}) == 3
    )
    assert count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1}) == 1
    assert bpe.merge_ids([0, 0, 0], [{0: 0}, {}, {}], merged_ids=[1]) == [1, 0]


def test_counts_encodes_and_decodes_edge_case_documents(spark, tools):
    reference, codec, _ = tools
    texts = [
        None,
        "",
        " \n",
        "Twice",
        "Twice",
        "a<|endoftext|>b",
        "ab" * 20_000,
        generate_text(1, 60_000),
    ]
    docs = add_conflicting_columns(create_documents_df(spark, texts))
    expected_ids = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected_texts = [
        reference.decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]

    counted_df = count_tokens(docs, codec.vocabulary)
    encoded_df = bpe.encode(docs, codec.vocabulary, decoded_col="again")
    assert collect_in_id_order(counted_df, "n_tokens") == list(map(len, expected_ids))
    rows = sorted(
        bpe.decode(encoded_df, codec.vocabulary)
        .select("doc_id", "token_ids", "again", "decoded")
        .collect()
    )
    assert rows == list(
        zip(
            range(len(texts)), expected_ids, expected_texts, expected_texts, strict=True
        )
    )
    packed_df = bpe.encode(docs, codec.vocabulary, packed=True)
    assert (
        collect_in_id_order(bpe.decode(packed_df, codec.vocabulary), "decoded")
        == expected_texts
    )
    assert not codec.vocabulary.decodes_bytes or expected_texts == [
        text or "" for text in texts
    ]
    assert_extra_columns_preserved(counted_df, ["n_tokens"])
    assert_extra_columns_preserved(encoded_df, ["token_ids"])
    assert [
        transform(docs.limit(0), codec.vocabulary).count()
        for transform in (count_tokens, bpe.encode)
    ] == [0, 0]


def test_decode_skips_invalid_token_ids(spark):
    rows = [
        (0, None, None),
        (1, [], b""),
        (2, [0, None, -1, 10**6, 1], b"\0\0\0\0\xff\xff\xff\xff\1\0\0\0\7"),
    ]
    malformed_df = table(spark, rows, "doc_id long, listed array<int>, packed binary")
    vocab = Vocabulary.load(WORD_FILE)
    for column in ("listed", "packed"):
        assert collect_in_id_order(
            bpe.decode(malformed_df, vocab, column), "decoded"
        ) == ["", "", '! "']


def test_rejects_unsupported_tokenizer_config():
    definition = json.loads(load_reference_tokenizer(WORD_FILE).to_str())
    definition["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        Vocabulary(definition)
