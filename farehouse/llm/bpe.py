"""Byte-pair encoding and decoding of whole texts.

Token ids are stored as ``array<int>`` or *packed* into a binary of little-endian unsigned 32-bit integers, the format
that training jobs memory-map. No operation shuffles. Duplicate rows are preserved, and empty input gives empty output.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from farehouse.llm.tasks import share, with_arrow_columns
from farehouse.llm.vocabulary import Vocabulary, make_word_mapper
from farehouse.llm.words import text_or_empty

PACKED_ID_DTYPE = np.dtype("<u4")
SENTINEL = -1


def merge_ids(
    symbols: Iterable[int],
    ranks: Sequence[Mapping[int, int]],
    merged_ids: Sequence[int],
) -> list[int]:
    """Merge adjacent pairs, lowest rank first and leftmost on ties, until no merge rule applies.

    ``ranks[left][right]`` is the rank of a pair of ids, and ``merged_ids[rank]`` is the resulting id. The symbols form
    a doubly linked list bounded by ``SENTINEL``, which never merges. A heap entry goes stale when either side is
    merged with another neighbour; it stays in the heap and is skipped when popped (lazy deletion).
    """
    ids = [*symbols, SENTINEL]
    size = len(ids) - 1
    prev_index = list(range(-1, size))
    next_index = list(range(1, size + 1))
    heap = [
        (rank, left)
        for left in range(size)
        if (rank := ranks[ids[left]].get(ids[left + 1])) is not None
    ]
    heapify(heap)
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks[ids[left]].get(ids[right]) != rank:
            continue
        ids[left] = merged = merged_ids[rank]
        ids[right] = SENTINEL
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        if (rank := ranks[ids[prev_index[left]]].get(merged)) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := ranks[merged].get(ids[successor])) is not None:
            heappush(heap, (rank, left))
    return [token_id for token_id in ids if token_id != SENTINEL]


class Codec:
    """Encodes Arrow arrays of texts as packed token ids, and decodes lists of ids back into texts."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.size = max(vocabulary.ids.values()) + 1

    @cached_property
    def encode(self) -> Callable[[pa.Array], pa.Array]:
        token_to_id = self.vocabulary.ids
        merges = self.vocabulary.merges
        merged_ids = [token_to_id[left + right] for left, right in merges]
        ranks: list[dict[int, int]] = [{} for _ in range(self.size + 1)]
        for rank, (left, right) in enumerate(merges):
            ranks[token_to_id[left]][token_to_id[right]] = rank

        def encode_word(symbols: list[str]) -> bytes:
            ids = merge_ids(map(token_to_id.__getitem__, symbols), ranks, merged_ids)
            return pack(f"<{len(ids)}I", *ids)

        return make_word_mapper(
            self.vocabulary,
            encode_word,
            pa.binary(),
            lambda lists: pc.binary_join(lists, b""),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids by joining their tokens with spaces, or as concatenated UTF-8 for a byte-level tokenizer."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = pa.ListArray.from_arrays(offsets, self._strings.take(ids.flatten()))
        if not self.vocabulary.decodes_bytes:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [
                data.decode(errors="replace")
                for data in pc.binary_join(tokens, b"").to_pylist()
            ]
        )

    @cached_property
    def _strings(self) -> pa.Array:
        tokens = [""] * self.size
        for token, token_id in self.vocabulary.ids.items():
            tokens[token_id] = token
        if not self.vocabulary.decodes_bytes:
            return pa.array(tokens)
        symbol_to_byte = _bytes_by_symbol()
        return pa.array(
            [
                (
                    bytes(map(symbol_to_byte.get, token))
                    if symbol_to_byte.keys() >= set(token)
                    else token.encode()
                )
                for token in tokens
            ]
        )


def unpack_ids(packed: pa.Array) -> pa.ListArray:
    """Unpack binary token ids into lists of integers."""
    values = packed.to_pylist()
    offsets = np.cumsum([0, *map(len, values)]) // PACKED_ID_DTYPE.itemsize
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(values), PACKED_ID_DTYPE).astype(np.int32)
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    text_col: str = "text",
    ids_col: str = "token_ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Add each text's token ids and, if ``decoded_col`` is set, their :func:`decode` output in the same pass.

    No BOS or EOS token is added, but a special token that appears literally in a text is encoded as its id. Null and
    empty texts produce no ids.
    """
    shared_codec = share(docs.sparkSession, Codec(vocabulary))

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = shared_codec.value.encode(texts)
        id_lists = unpack_ids(encoded)
        ids = encoded if packed else id_lists
        return [ids, shared_codec.value.decode(id_lists)] if decoded_col else [ids]

    schema = f"`{ids_col}` {'binary' if packed else 'array<int>'}"
    if decoded_col:
        schema += f", `{decoded_col}` string"
    return with_arrow_columns(docs, [text_or_empty(text_col)], encode_batch, schema)


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Decode each row's packed or unpacked token ids into ``text_col``, including special tokens.

    Null ids, unknown ids and trailing bytes of an incomplete id are skipped. A null or empty list decodes to an empty
    string.
    """
    codec = Codec(vocabulary)
    shared_codec = share(df.sparkSession, codec)
    vocab_size = codec.size
    is_packed = isinstance(df.schema[ids_col].dataType, BinaryType)
    if is_packed:
        aligned_length = (
            F.length(ids_col) - F.length(ids_col) % PACKED_ID_DTYPE.itemsize
        )
        ids = F.coalesce(F.col(ids_col).substr(F.lit(1), aligned_length), F.lit(b""))
    else:
        ids = F.coalesce(F.array_compact(ids_col), F.array()).cast("array<long>")

    def decode_batch(values: pa.Array) -> list[pa.Array]:
        id_lists = unpack_ids(values) if is_packed else values
        flat_ids = id_lists.values.to_numpy()
        valid_indices = np.flatnonzero((flat_ids >= 0) & (flat_ids < vocab_size))
        return [
            shared_codec.value.decode(
                pa.ListArray.from_arrays(
                    np.searchsorted(valid_indices, id_lists.offsets),
                    flat_ids[valid_indices],
                )
            )
        ]

    return with_arrow_columns(df, [ids], decode_batch, f"`{text_col}` string")


def _bytes_by_symbol() -> dict[str, int]:
    """Map byte-level symbols to bytes. Visible Latin-1 bytes keep their code point; the rest count up from U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }
