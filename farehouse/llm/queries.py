"""Queries that run each operator on a full table in a data directory, using production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.functions.columns import zero_if_null
from farehouse.llm import bpe, mixing, quality_rules, search
from farehouse.llm.extraction import extract_main_text
from farehouse.llm.jaccard import jaccard_join
from farehouse.llm.language import identify_language, train_language_model
from farehouse.llm.quality_model import score_quality, train_quality_model
from farehouse.llm.secrets import BASE_DETECTORS, scan_secrets
from farehouse.llm.token_counts import count_tokens
from farehouse.llm.vocabulary import Vocabulary
from farehouse.llm.words import text_or_empty, word_count
from farehouse.operators.numbering import add_row_numbers
from farehouse.sources.scratch import materialize
from farehouse.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET, MAX_REPEATS = 1.5, 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    docs = documents(spark, data_dir)
    is_held_out = _fold_id(4) == 2
    predictions = identify_language(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, find the top five other vectors by inner product, with components quantized to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", search.quantize("embedding", 256)
    )
    return search.top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score each document. A fifth of the documents are held out for evaluation."""
    docs = documents(spark, data_dir)
    is_held_out = _fold_id(5) == 0
    length_features = [F.floor(F.log2("n_chars"))]
    model = train_quality_model(
        docs,
        read_table(spark, data_dir, "labels").filter(~is_held_out),
        length_features,
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model, length_features).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, policy result and deciding rule, and how many documents that rule alone rejects."""
    ledger = quality_rules.store_ledger(
        quality_rules.build_ledger(documents(spark, data_dir))
    )
    results_df = quality_rules.apply_policy(ledger).withColumn(
        "rule", quality_rules.deciding_rule()
    )
    # The ablation has one row per rule, so it is small enough to broadcast.
    return results_df.join(
        F.broadcast(quality_rules.ablate_rules(ledger)),
        ["policy_version", "rule"],
        "left",
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.passes_policy(quality_rules.BASE_POLICY)).alias("base_failed"),
        *("kept", "failed_rules", "policy_version"),
        F.col("rule").alias("deciding_rule"),
        F.col("rescued_docs").alias("docs_lost_to_rule"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the context window."""
    return count_tokens(
        documents(spark, data_dir), Vocabulary.load(VOCABULARY_FILE)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard_join(documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of those found by the base detectors."""
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute digests of each document's token ids and decoded text, for comparing tokenised copies."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    encoded_df = bpe.encode(
        documents(spark, data_dir), vocabulary, packed=True, decoded_col="decoded"
    )
    return encoded_df.select(
        "doc_id",
        (F.length("token_ids") / bpe.PACKED_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes under :func:`plan_default_mix`. Duplicate rows are preserved.

    Word counts are materialized so that planning and applying the mix share a single scan of the text.
    """
    docs = materialize(
        documents(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    copies = mixing.mix_sources(docs, plan_default_mix(docs), keep_unused=True)
    copy_no = zero_if_null("copy_no")
    last_copies = copies.filter(copy_no == F.col("n_copies")).withColumn(
        "taken", copy_no * F.col("size")
    )
    return last_copies.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def plan_default_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan a mix from (source, size) rows, assigning weights round-robin to sources sorted by name, nulls last."""
    source_sizes = mixing.compute_source_sizes(doc_sizes)
    indexed_sources = add_row_numbers(
        source_sizes.select("source"), [F.asc_nulls_last("source")], "place", start=0
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("place") % len(SOURCE_WEIGHTS)]
    return mixing.plan_mix(
        source_sizes,
        indexed_sources.withColumn("weight", weight),
        MIX_BUDGET,
        MAX_REPEATS,
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
