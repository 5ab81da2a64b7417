"""Pipeline that turns raw documents into token ids for a training mix.

Every stage takes ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and read back as the next stage's
``docs``, so losing an executor recomputes part of one stage at most. All stages but the last return
``DOCUMENT_COLUMNS``.

Extra columns are dropped regardless of name, and texts are never truncated. Unless documented otherwise, a stage passes
through nulls in any column, empty texts and duplicate rows unchanged, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm import bpe, queries
from farehouse.llm.jaccard import drop_near_duplicates
from farehouse.llm.language import filter_by_language_score, train_language_model
from farehouse.llm.mixing import mix_sources
from farehouse.llm.secrets import redact_secrets
from farehouse.llm.vocabulary import Vocabulary
from farehouse.llm.words import word_count
from farehouse.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters (including null and empty texts) or no clear match to a labelled language.

    A missing ``lang`` is filled with the predicted language, with ties broken alphabetically. If no document has a
    ``lang``, every document that contains a letter is kept.
    """
    return filter_by_language_score(
        docs.select(*DOCUMENT_COLUMNS), train_language_model(docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each group and one copy of identical rows.

    Documents with a null id or no words are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with placeholders and recompute ``n_chars`` for changed texts. No rows are dropped."""
    redacted = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, F.xxhash64("text").alias("original"))
    )
    n_chars = F.when(
        F.xxhash64("text") == F.col("original"), F.col("n_chars")
    ).otherwise(F.length("text"))
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Upsampled copies keep their ``doc_id``.

    A null source is treated as a separate source, and sources with no words are dropped. Rows with the same id are
    sampled the same way.
    """
    plan = queries.plan_default_mix(
        docs.select("source", word_count("text").alias("size"))
    )
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), plan).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return its token ids and decoded text. A null text produces no tokens."""
    encoded = bpe.encode(
        docs, Vocabulary.load(queries.VOCABULARY_FILE), decoded_col="decoded"
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "token_ids", "decoded")


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mix", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = queries.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
