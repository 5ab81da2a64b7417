"""Independent reference implementations using plain Python and the tokenizers library."""

import os
import re
from collections import Counter

from tokenizers import Tokenizer

from farehouse.llm.vocabulary import TOKENIZER_DIR_ENV_VAR

BASE_FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(text: str | None) -> tuple[int, ...]:
    words = (text or "").encode().split()
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        len(b"".join(words).decode()),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def load_reference_tokenizer(filename: str) -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], filename)
    )
