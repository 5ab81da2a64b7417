"""Executor-side helpers for the Jaccard similarity join: n-gram sets, MinHash LSH bands and exact intersections."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil, log1p

import numpy as np
from xxhash import xxh3_64_intdigest

from farehouse.llm.words import distinct, ngram_hashes, word_hashes

NGRAM_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts match if the Jaccard similarity of their word n-gram sets is at least ``threshold``.

    ``ngram_words`` is the n-gram length. ``recall`` is the minimum probability that a matching pair becomes an LSH
    candidate; that probability rises quickly above the threshold.
    """

    threshold: float = 0.8
    ngram_words: int = 5
    ignore_case: bool = True
    recall: float = 0.9999
    max_hashes: int = 192

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.ngram_words >= 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], recall in (0, 1), and ngram_words must be positive"
            )
        if self._bands_for(1) > self.max_hashes:
            raise ValueError(
                f"{self.max_hashes} hashes cannot give a recall of {self.recall}"
            )

    @cached_property
    def rows(self) -> int:
        """Hashes per band: as many as ``max_hashes`` allows, since longer bands produce fewer false positives."""
        return max(
            rows
            for rows in range(1, self.max_hashes + 1)
            if rows * self._bands_for(rows) <= self.max_hashes
        )

    @cached_property
    def bands(self) -> int:
        return self._bands_for(self.rows)

    def ngrams(self, text: str) -> np.ndarray:
        """Return the text's distinct n-grams as 64-bit hashes in ascending order."""
        return distinct(
            ngram_hashes(
                word_hashes(text.lower() if self.ignore_case else text),
                self.ngram_words,
            )
        )

    def band_hashes(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one 64-bit hash per band of the set's MinHash signature. Different bands never collide."""
        hash_multipliers, band_multipliers = self._multipliers
        signature = np.full(len(hash_multipliers), np.iinfo(np.uint32).max, np.uint32)
        # Avoid zero: it stays zero under every multiplier, so any set containing it would get an all-zero signature.
        hashes32 = np.maximum(ngrams >> 32, 1).astype(np.uint32)
        for start in range(0, len(hashes32), NGRAM_BATCH_SIZE):
            permuted = np.multiply.outer(
                hash_multipliers, hashes32[start : start + NGRAM_BATCH_SIZE]
            )
            np.minimum(signature, permuted.min(axis=1), out=signature)
        hashes = (
            (signature * band_multipliers)
            .reshape(self.bands, self.rows)
            .sum(axis=1)
            .view(np.int64)
        )
        # Store the band index in the low bits so that two bands never share a bucket, even on a hash collision.
        return hashes << self.bands.bit_length() | np.arange(self.bands)

    def _bands_for(self, rows: int) -> int:
        """Return the smallest band count b such that 1 - (1 - threshold ** rows) ** b >= recall."""
        match_probability = max(self.threshold**rows, 1e-15)
        return (
            1
            if match_probability == 1
            else ceil(log1p(-self.recall) / log1p(-match_probability))
        )

    @cached_property
    def _multipliers(self) -> tuple[np.ndarray, np.ndarray]:
        """Two fixed odd multipliers per hash: one permutes 32-bit values, the other mixes the hash into its band."""
        seeds = range(2 * self.bands * self.rows)
        multipliers = np.array(
            [xxh3_64_intdigest(b"minhash", seed) | 1 for seed in seeds], np.uint64
        )
        return multipliers[::2].astype(np.uint32), multipliers[1::2]


def pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise intersection sizes from the incidence matrix. Only off-diagonal entries are valid."""
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    members = np.concatenate(sets)
    order = np.argsort(members)
    set_ids = set_ids[order]
    is_duplicate = np.diff(members[order]) == 0
    equals_previous = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_previous | equals_next
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    counts = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, columns.max(initial=-1) + 1, NGRAM_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + NGRAM_BATCH_SIZE]))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[set_ids[batch], columns[batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
