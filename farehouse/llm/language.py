"""Language identification with a string kernel.

Text similarity is measured by shared character n-grams, using a blended-spectrum presence kernel normalised so that
self-similarity is 1. The Nystroem method approximates the kernel from a few landmark texts, and kernel ridge
regression fits a one-versus-rest classifier. Scoring a batch takes two matrix products and no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.frames import unique_column_name
from farehouse.llm.sampling import count_by_class, stratified_sample
from farehouse.llm.tasks import share, iter_slices, with_python_columns
from farehouse.llm.words import text_or_empty
from farehouse.sources.scratch import materialized

UNDETERMINED = "und"
WINDOW_CHARACTERS = 1 << 18
FITTING_TASKS = 16

# Raw scores sum to about 1 for a text in a known language. Below this sum, confidence is scaled down proportionally.
MIN_EVIDENCE = 0.5

# The 32-bit golden ratio constant, a standard odd multiplier for hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes character n-grams of length ``shortest`` to ``longest`` into ``2 ** bits`` buckets."""

    shortest: int = 1
    longest: int = 4
    bits: int = 16

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """Return a boolean n-gram presence matrix with one row per text."""
        features = np.zeros((len(texts), 1 << self.bits), bool)
        for row, text in zip(features, texts, strict=True):
            for start in range(0, len(text), WINDOW_CHARACTERS):
                window = text[start : start + WINDOW_CHARACTERS + self.longest - 1]
                code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
                hashes = np.zeros(len(code_points) + 1, np.uint32)
                for length in range(1, self.longest + 1):
                    hashes = (
                        hashes[:-1] + code_points[length - 1 :]
                    ) * _HASH_MULTIPLIER
                    if length >= self.shortest:
                        row[hashes >> (32 - self.bits)] = True
        return features


class LandmarkKernel:
    """Kernel between input texts and the landmarks, built from the landmarks' n-gram presence matrix."""

    def __init__(self, landmarks: np.ndarray):
        self.grams = np.flatnonzero(landmarks.any(axis=0))
        self.landmarks = np.ascontiguousarray(landmarks[:, self.grams].T, np.float32)
        self.sizes = landmarks.sum(axis=1)

    def __call__(self, features: np.ndarray) -> np.ndarray:
        intersection_sizes = (
            features.take(self.grams, axis=1).astype(np.float32) @ self.landmarks
        )
        ngram_counts = [np.count_nonzero(row) for row in features]
        return intersection_sizes / np.sqrt(
            np.maximum(np.outer(ngram_counts, self.sizes), 1)
        )


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with one column of landmark ``coefficients`` per language. Its size is independent of the corpus."""

    languages: Sequence[str]
    spectrum: CharNgramHasher
    kernel: LandmarkKernel | None = None
    coefficients: np.ndarray | None = None

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return the predicted language and confidence for each text. Expects :func:`normalise_text` output."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        raw_scores = self.kernel(self.spectrum.presence(texts)) @ self.coefficients
        clipped_scores = np.maximum(raw_scores, 0)
        confidences = clipped_scores.max(axis=1) / np.maximum(
            clipped_scores.sum(axis=1), MIN_EVIDENCE
        )
        predictions = zip(texts, raw_scores.argmax(axis=1), strict=True)
        return [
            self.languages[index] if text else UNDETERMINED
            for text, index in predictions
        ], confidences.round(6)


def normalise_text(text: Column | str) -> Column:
    """Lowercase the text and keep only runs of letters, with one space around each. Empty if there are no letters."""
    padded = F.concat(F.lit(" "), F.lower(text_or_empty(text)), F.lit(" "))
    return F.when(
        _has_letter(text), F.regexp_replace(padded, r"[^\p{L}\p{M}]+", " ")
    ).otherwise("")


def train_language_model(
    labelled_df: DataFrame,
    *,
    max_rows: int = 16_000,
    landmarks: int = 128,
    ridge: float = 0.01,
    hasher: CharNgramHasher = CharNgramHasher(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit a model on a deterministic sample of at most ``max_rows`` untruncated texts.

    The sample and the ``landmarks`` are split evenly across languages, with at least one per language. The id is used
    only for sampling and deduplication. Rows with no label or no letters are ignored; if no rows remain, the model has
    no languages.
    """
    label = F.col("label")
    examples_df = labelled_df.select(
        F.col(id_col).alias("id"),
        F.col(label_col).cast("string").alias("label"),
        F.col(text_col).alias("text"),
    )
    class_counts = count_by_class(examples_df, label)
    sample_df = stratified_sample(
        examples_df, "id", label, class_counts, _per_class_quota(max_rows, class_counts)
    )
    with materialized(
        sample_df.filter(_has_letter("text")).withColumn("text", normalise_text("text"))
    ) as train_df:
        class_counts = count_by_class(train_df, label)
        if not class_counts:
            return LanguageModel((), hasher)
        landmark_features = _collect_landmark_features(
            stratified_sample(
                train_df,
                "id",
                label,
                class_counts,
                _per_class_quota(landmarks, class_counts),
            ),
            hasher,
        )
        kernel = LandmarkKernel(landmark_features)
        languages = tuple(class_counts)
        gram, moments = _normal_equations(train_df, languages, hasher, kernel)
    return LanguageModel(
        languages,
        hasher,
        kernel,
        _solve_ridge(kernel(landmark_features), gram, moments, ridge),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    language_col: str = "lang_pred",
    score_col: str = "score",
) -> DataFrame:
    """Add the predicted language and a confidence score from 0 to 1, based only on the text.

    Null texts, texts with no letters, and all texts when the model has no languages get ``und`` and 0. Ties are broken
    alphabetically. Duplicate rows are preserved, and empty input gives empty output.
    """
    shared_model = share(docs.sparkSession, model)
    schema = f"`{language_col}` string, `{score_col}` double"
    return with_python_columns(
        docs,
        [normalise_text(text_col)],
        lambda texts: shared_model.value.predict(texts),
        schema,
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text_col: str = "text",
    label_col: str = "lang",
) -> DataFrame:
    """Drop texts with no letters or a score below ``min_score``, and fill null labels with the predicted language.

    If the model has no languages, only texts with no letters are dropped.
    """
    with_letters_df = docs.filter(_has_letter(text_col))
    if not model.languages:
        return with_letters_df
    language_col = unique_column_name(docs, "language")
    score_col = unique_column_name(docs, "score")
    filtered_df = identify_language(
        with_letters_df, model, text_col, language_col, score_col
    ).filter(F.col(score_col) >= min_score)
    return filtered_df.withColumn(label_col, F.coalesce(label_col, language_col)).drop(
        language_col, score_col
    )


def _has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))


def _per_class_quota(total: int, class_counts: dict[str, int]) -> int:
    return max(1, total // max(1, len(class_counts)))


def _collect_landmark_features(
    landmarks: DataFrame, hasher: CharNgramHasher
) -> np.ndarray:
    """Collect the landmarks' presence matrix as packed bits, so the transfer size is independent of text length."""

    def pack_features(texts: list[str]) -> list[list[bytes]]:
        return [[np.packbits(row).tobytes() for row in hasher.presence(texts)]]

    packed = (
        with_python_columns(landmarks, [F.col("text")], pack_features, "bits binary")
        .select("bits")
        .collect()
    )
    return np.array(
        [np.unpackbits(np.frombuffer(bits, np.uint8)) for (bits,) in sorted(packed)],
        bool,
    )


def _normal_equations(
    train_df: DataFrame,
    languages: Sequence[str],
    hasher: CharNgramHasher,
    kernel: LandmarkKernel,
) -> list[np.ndarray]:
    """Compute ``K.T @ K`` and ``K.T @ Y`` from per-partition sums, for kernel rows K and one-versus-rest targets Y."""
    shared_kernel = share(train_df.sparkSession, kernel)
    n_landmarks = len(kernel.sizes)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            for chunk in iter_slices(batch):
                similarities = shared_kernel.value(
                    hasher.presence(chunk["text"].to_pylist())
                )
                targets = [
                    [label == language for language in languages]
                    for label in chunk["label"].to_pylist()
                ]
                sums += similarities.T @ np.hstack([similarities, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        train_df.coalesce(FITTING_TASKS)
        .mapInArrow(compute_partial_sums, "sums binary")
        .collect()
    )
    total = sum(np.frombuffer(row.sums) for row in partial_sums)
    return np.hsplit(total.reshape(n_landmarks, -1), [n_landmarks])


def _solve_ridge(
    landmark_kernel: np.ndarray, gram: np.ndarray, moments: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve ridge regression on Nystroem features and return kernel coefficients. Tolerates duplicate landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_tolerance = eigenvalues > 1e-8 * eigenvalues.max()
    projection = eigenvectors[:, above_tolerance] / np.sqrt(
        eigenvalues[above_tolerance]
    )
    regularised_gram = projection.T @ gram @ projection + ridge * np.eye(
        above_tolerance.sum()
    )
    return projection @ np.linalg.solve(regularised_gram, projection.T @ moments)
