"""Word and word n-gram helpers: column expressions, and hash functions that run inside tasks."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# In Java regexes, whitespace only covers the space character and U+0009 to U+000D.
WORD_PATTERN = r"\S+"

# The 64-bit golden ratio, a standard odd multiplier for mixing hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def split_words(text: Column) -> Column:
    """Split a text on whitespace into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.size(split_words(text_or_empty(text))).cast("long")


def word_hashes(text: str) -> np.ndarray:
    """Return a 64-bit hash of each word, in order."""
    words = text.encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashed_words: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash per n-gram. Fewer than ``n`` words yield one shorter n-gram; empty input yields none."""
    n = max(1, min(n, len(hashed_words)))
    num_ngrams = len(hashed_words) - n + 1
    hashes = hashed_words[:num_ngrams]
    for offset in range(1, n):
        hashes = hashes * _HASH_MULTIPLIER + hashed_words[offset : offset + num_ngrams]
    return hashes


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct hashes in ascending order."""
    ordered = np.sort(hashes)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
