"""Document quality scoring with a factorisation machine over word, structural and metadata features.

Pairwise terms capture feature interactions; for example, duplicate lines matter little in a very short text. The model
is fitted on a bounded sample whose features are extracted on the executors, and scoring needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log1p
from string import ascii_uppercase, digits, punctuation

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import as_column
from farehouse.llm.factorisation import FactorisationMachine, SparseRows, TrainingConfig
from farehouse.llm.sampling import count_by_class, stratified_sample
from farehouse.llm.tasks import share, with_python_columns
from farehouse.llm.words import distinct, ngram_hashes, text_or_empty, word_hashes

NUM_HASHED_FEATURES = 1 << 16

# Clip z-scores to this magnitude so that a single outlier cannot dominate the other features.
MAX_Z_SCORE = 3

# Byte classes whose relative frequencies are used as structural features.
BYTE_CLASSES = (
    ascii_uppercase.encode(),
    digits.encode(),
    b".,;:",
    b"!?",
    bytes(set(punctuation.encode()) - set(b".,;:!?'\"()-")),
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in BYTE_CLASSES], float
)


@dataclass(frozen=True)
class Features:
    """A document's structural features, plus the indices and values of its hashed word and metadata features."""

    structure: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, text: str, metadata_indices: Sequence[int] = ()) -> "Features":
        words = word_hashes(text.lower())
        indices, counts = np.unique(
            (words % NUM_HASHED_FEATURES).astype(np.int32), return_counts=True
        )
        # Use word presence rather than frequency, so repeating a high-weight word cannot inflate the score.
        values = np.repeat(
            np.float32([max(len(words), 1) ** -0.5, 1]),
            [len(indices), len(metadata_indices)],
        )
        indices = np.concatenate([indices, np.array(metadata_indices, np.int32)])
        return cls(_structural_features(text, words, counts), indices, values)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and its feature scaling.

    ``centre`` and ``spread`` are the training mean and standard deviation of the structural features.
    """

    machine: FactorisationMachine
    centre: np.ndarray
    spread: np.ndarray

    def row(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Build a sparse input row: hashed features, then standardised structural features and a bias term.

        Each structural feature has separate indices for values above and below its mean, so that learning "too long
        is bad" does not imply "very short is good".
        """
        z_scores = np.clip(
            (features.structure - self.centre) / self.spread, -MAX_Z_SCORE, MAX_Z_SCORE
        )
        values = np.append(z_scores, 1).astype(np.float32)
        indices = (
            NUM_HASHED_FEATURES
            + 2 * np.arange(len(values), dtype=np.int32)
            + (values < 0)
        )
        return np.concatenate([features.slots, indices]), np.concatenate(
            [features.values, values]
        )

    def scores(self, doc_features: Sequence[Features]) -> np.ndarray:
        return self.machine.chances(
            SparseRows.of([self.row(features) for features in doc_features])
        )


def train_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    metadata: Sequence[Column | str] = (),
    *,
    max_rows: int = 20_000,
    training: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a model on a deterministic sample of at most ``max_rows`` labelled, untruncated texts.

    ``metadata`` holds categorical expressions over ``docs``; null is its own category. The id is used only as the join
    and sampling key. Labels other than 0 and 1, and labels with no matching document, are ignored. Rows are
    deduplicated by id, keeping the lowest label. With no training data, the model scores every text 0.5.
    """
    targets_df = labels_df.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    targets_df = targets_df.filter(F.isnotnull("id") & F.col("label").isin(0, 1))
    single_stratum = F.lit("all")
    sample_df = stratified_sample(
        targets_df,
        "id",
        single_stratum,
        count_by_class(targets_df, single_stratum),
        max_rows,
    )
    texts_df = docs.select(
        F.col(id_col).alias("id"), *_input_columns(text_col, metadata)
    )

    def extract_features(
        texts: list[str], metadata_indices: list[list[int]]
    ) -> list[list[np.ndarray]]:
        doc_features = list(map(Features.of, texts, metadata_indices))
        return [
            [getattr(features, name) for features in doc_features]
            for name in ("structure", "slots", "values")
        ]

    # ``max_rows`` bounds both the broadcast labels and the feature rows collected to the driver.
    labelled_df = texts_df.join(F.broadcast(sample_df), "id")
    schema = "structure array<float>, slots array<int>, values array<float>"
    features_df = with_python_columns(
        labelled_df, [F.col("text"), F.col("metadata")], extract_features, schema
    )
    deduped_df = features_df.groupBy("id").agg(
        F.min(F.struct("label", "structure", "slots", "values")).alias("row")
    )
    train_table = deduped_df.select("id", "row.*").toArrow()
    order = np.argsort(train_table["id"].to_numpy())
    columns = (
        train_table[name].to_numpy()[order] for name in ("structure", "slots", "values")
    )
    return _fit(
        list(map(Features, *columns)), train_table["label"].to_numpy()[order], training
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    metadata: Sequence[Column | str] = (),
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add each document's predicted probability of label 1. ``metadata`` must match the one used in training.

    Null text is scored as an empty string. Scoring is deterministic and needs no shuffle. Duplicate rows are
    preserved, and empty input gives empty output.
    """
    shared_model = share(docs.sparkSession, model)

    def score_batch(
        texts: list[str], metadata_indices: list[list[int]]
    ) -> list[np.ndarray]:
        return [
            shared_model.value.scores(list(map(Features.of, texts, metadata_indices)))
        ]

    return with_python_columns(
        docs, _input_columns(text_col, metadata), score_batch, f"`{score_col}` double"
    )


def _input_columns(text_col: str, metadata: Sequence[Column | str]) -> list[Column]:
    hashes = (
        F.xxhash64(F.lit(position), as_column(value).cast("string"))
        for position, value in enumerate(metadata)
    )
    indices = F.array(
        *(F.pmod(value, F.lit(NUM_HASHED_FEATURES)) for value in hashes)
    ).cast("array<int>")
    return [text_or_empty(text_col).alias("text"), indices.alias("metadata")]


def _fit(
    doc_features: Sequence[Features], labels: np.ndarray, training: TrainingConfig
) -> QualityModel:
    statistics = np.array(
        [features.structure for features in doc_features or [Features.of("")]]
    )
    machine = FactorisationMachine(
        NUM_HASHED_FEATURES + 2 * statistics.shape[1] + 1, training.rank
    )
    model = QualityModel(
        machine, statistics.mean(axis=0), np.maximum(statistics.std(axis=0), 0.01)
    )
    if doc_features:
        machine.fit(
            [model.row(features) for features in doc_features], labels, training
        )
    return model


def _structural_features(
    text: str, words: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Compute lengths, repetition ratios (word, 4-gram, line), the terminal punctuation ratio and byte class ratios."""
    text_bytes = np.frombuffer(text.encode(), np.uint8)
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    ngrams = ngram_hashes(words, 4)
    n_bytes = max(len(text_bytes), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    lengths = [len(words), len(lines), len(text_bytes) / n_words, len(words) / n_lines]
    ratios = [
        (len(words) - len(word_counts)) / n_words,
        word_counts.max(initial=0) / n_words,
        (len(ngrams) - len(distinct(ngrams))) / max(len(ngrams), 1),
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith((".", "?", '"')) for line in lines) / n_lines,
    ]
    byte_ratios = _BYTE_CLASS_MATRIX @ np.bincount(text_bytes, minlength=256) / n_bytes
    return np.array([*map(log1p, lengths), *ratios, *np.sqrt(byte_ratios)], np.float32)
