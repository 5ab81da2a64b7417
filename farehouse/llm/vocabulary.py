"""BPE vocabularies in the JSON format of the ``tokenizers`` library, and pre-tokenisation of texts into words.

Normalisation and pre-tokenisation are delegated to that library, since matching its output requires its Unicode tables.
BPE merges are applied in :mod:`farehouse.llm.token_counts` and :mod:`farehouse.llm.bpe`.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MEMO_BYTES = 32 * 1024 * 1024
MAX_CACHE_KEY_BYTES = 64
MEMO_PARTS = 256
STRINGS_AT_ONCE = 16_384

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Vocabulary:
    """Tokens and ranked merges of a BPE tokenizer that only attaches whitespace to the start of a word."""

    def __init__(self, config: dict):
        _require_supported(config)
        model = config["model"]
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.ids: dict[str, int] = model["vocab"] | self.special
        self.merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self.decodes_bytes = config["decoder"] is not None
        self._word_end = model.get("end_of_word_suffix") or ""
        self._cutting = json.dumps(
            config | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
        )
        special_pattern = "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")

    @classmethod
    def load(cls, file: str, directory: str | None = None) -> "Vocabulary":
        """Load a vocabulary from ``file``. Relative paths resolve against ``directory`` or ``$TOKENIZER_DIR``."""
        return cls(
            json.loads(
                Path(
                    directory or os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file
                ).read_text("utf-8")
            )
        )

    def chunks(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into zero-copy chunks that can be tokenised independently.

        A chunk starts at the last whitespace before a word, unless what follows could be whitespace or a special token.
        """
        texts = texts.cast(pa.string())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
        )
        data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
        non_word_bytes = (
            whitespace.encode()
            + _MULTIBYTE_SPACE_LEAD_BYTES
            + bytes(token.encode()[0] for token in self.special)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (
            _byte_lookup_table(whitespace.encode())[data[:-1]]
            & ~_byte_lookup_table(non_word_bytes)[data[1:]]
        )
        # Reset the last byte of each text, since its lookahead byte belongs to the next text.
        is_boundary[offsets[1:] - offsets[0] - 1] = False
        is_boundary[offsets - offsets[0]] = True
        chunk_offsets = (np.flatnonzero(is_boundary) + offsets[0]).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data_buffer
        )
        return pa.ListArray.from_arrays(np.searchsorted(chunk_offsets, offsets), chunks)

    def words(self, chunk: str) -> Iterator[str]:
        """Yield a chunk's special tokens, and the words between them in the vocabulary's byte-level alphabet."""
        normalizer, pre_tokenizer = self._cutters
        for part in self._special.split(chunk):
            if part in self.special:
                yield part
            else:
                for word, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(part) if normalizer else part
                ):
                    yield word

    def symbols(self, word: str) -> list[str]:
        """Split a word into its initial BPE symbols. A special token is a single symbol."""
        return (
            [word] if word in self.special else [*word[:-1], word[-1] + self._word_end]
        )

    @cached_property
    def _cutters(self) -> tuple:
        tokenizer = Tokenizer.from_str(self._cutting)
        return tokenizer.normalizer, tokenizer.pre_tokenizer


class BatchCache:
    """Memoises a batch function over lists of strings, computing values only for cache misses.

    Above ``MEMO_BYTES`` the newer half is evicted, since frequent strings tend to appear early. Each call appends an
    Arrow chunk, and chunks are only compacted above ``MEMO_PARTS``, so growth rarely needs memory for a second copy.
    """

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self.entries = pa.table(
            {"key": pa.array([], pa.string()), "value": compute([])}
        )

    def __call__(self, key_lists: pa.ListArray) -> pa.ListArray:
        encoded = key_lists.values.dictionary_encode()
        dict_indices = pc.index_in(self.entries["key"], encoded.dictionary)
        hit_indices = dict_indices.drop_null().to_numpy()
        cached_values = self.entries["value"].filter(dict_indices.is_valid())
        miss_indices = np.delete(np.arange(len(encoded.dictionary)), hit_indices)
        values = pa.concat_arrays(
            [*cached_values.chunks, self._learn(encoded.dictionary.take(miss_indices))]
        )
        ordered_values = values.take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )
        return pa.ListArray.from_arrays(
            key_lists.offsets, ordered_values.take(encoded.indices)
        )

    def _learn(self, keys: pa.Array) -> pa.Array:
        """Compute and cache values for new keys, in batches to limit the memory overhead of Python objects."""
        starts = range(0, max(len(keys), 1), STRINGS_AT_ONCE)
        values = pa.concat_arrays(
            [
                self._compute(keys.slice(start, STRINGS_AT_ONCE).to_pylist())
                for start in starts
            ]
        )
        is_cacheable = pc.less_equal(pc.binary_length(keys), MAX_CACHE_KEY_BYTES)
        self.entries = pa.concat_tables(
            [
                self.entries,
                pa.table({"key": keys, "value": values}).filter(is_cacheable),
            ]
        )
        while self.entries.nbytes > MEMO_BYTES:
            self.entries = self.entries[: len(self.entries) // 2]
        if self.entries["key"].num_chunks > MEMO_PARTS:
            self.entries = self.entries.combine_chunks()
        return values


def make_word_mapper(
    vocabulary: Vocabulary,
    map_symbols: Callable[[list[str]], object],
    value_type: pa.DataType,
    combine: Callable[[pa.ListArray], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that maps each word's symbols to a value and reduces each text's values with ``combine``.

    Results are cached per chunk and per word, so most of a corpus skips pre-tokenisation and merging.
    """
    word_cache = BatchCache(
        lambda words: pa.array(
            [map_symbols(vocabulary.symbols(word)) for word in words], value_type
        )
    )

    def map_chunks(chunks: list[str]) -> pa.Array:
        return combine(
            word_cache(
                pa.array(
                    [tuple(vocabulary.words(chunk)) for chunk in chunks],
                    pa.list_(pa.string()),
                )
            )
        )

    chunk_cache = BatchCache(map_chunks)
    return lambda texts: combine(chunk_cache(vocabulary.chunks(texts)))


def _byte_lookup_table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _require_supported(config: dict) -> None:
    """Raise ``ValueError`` for unsupported options that affect BPE output, rather than approximating them."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    model_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported = {
        "a model other than BPE": model.get("type") != "BPE",
        "words that are not cut into bytes": last_step.get("type") != "ByteLevel",
        "add_prefix_space": last_step.get("add_prefix_space"),
        "a decoder other than ByteLevel": (config["decoder"] or {}).get(
            "type", "ByteLevel"
        )
        != "ByteLevel",
        "added tokens with white space": any(
            re.search(r"\s", token["content"]) for token in added_tokens
        ),
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token.get(option) for token in added_tokens)
            for option in token_options
        },
    }
    if found := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"The tokenizer uses {', '.join(found)}, which is not supported"
        )
