"""BPE token counting without generating token ids: a word's token count is its symbol count minus its merge count."""

from collections.abc import Callable, Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm.tasks import share, with_arrow_columns
from farehouse.llm.vocabulary import Vocabulary, make_word_mapper
from farehouse.llm.words import text_or_empty


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges for ``symbols``, merging the lowest-ranked adjacent pair first (leftmost on ties).

    Symbols are stored in a doubly linked list with a ``None`` sentinel, and mergeable pairs in a min-heap.
    """
    get_rank = ranks.get
    heap = [
        (rank, left, pair)
        for left, pair in enumerate(pairwise(symbols))
        if (rank := get_rank(pair)) is not None
    ]
    heapify(heap)
    nodes = [*symbols, None]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(nodes)))
    num_merges = 0
    while heap:
        _, left, (first, second) = heappop(heap)
        if nodes[left] != first or nodes[right := next_index[left]] != second:
            continue
        num_merges += 1
        nodes[left] = merged = first + second
        nodes[right] = None
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        if (rank := get_rank(pair := (nodes[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left], pair))
        if (rank := get_rank(pair := (merged, nodes[successor]))) is not None:
            heappush(heap, (rank, left, pair))
    return num_merges


class TokenCounter:
    """Counts the tokens in each text of an Arrow array."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    @cached_property
    def count(self) -> Callable[[pa.Array], pa.Array]:
        ranks = {pair: rank for rank, pair in enumerate(self.vocabulary.merges)}
        return make_word_mapper(
            self.vocabulary,
            lambda word: len(word) - count_merges(word, ranks),
            pa.int64(),
            _sum_lists,
        )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    count_col: str = "n_tokens",
) -> DataFrame:
    """Add the token count of each document's full text. No shuffle is required.

    No BOS or EOS token is added, but a special token that appears literally in the text counts as one. Null or empty
    text has a count of 0. Duplicate rows are preserved, and empty input produces empty output.
    """
    broadcast_counter = share(docs.sparkSession, TokenCounter(vocabulary))
    schema = f"`{count_col}` long"
    return with_arrow_columns(
        docs,
        [text_or_empty(text_col)],
        lambda texts: [broadcast_counter.value.count(texts)],
        schema,
    )


def _sum_lists(lists: pa.ListArray) -> pa.Array:
    prefix_sums = np.concatenate([[0], np.cumsum(lists.values.to_numpy())])
    return pa.array(np.diff(prefix_sums[lists.offsets.to_numpy()]))
