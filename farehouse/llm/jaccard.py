"""Self-join of a corpus on the Jaccard similarity of word n-grams.

1. Documents with the same n-gram set (*copies*) are deduplicated. The lowest id represents them in later steps.
2. Each set is hashed into MinHash bands, and sets with a matching band share an LSH *bucket*.
3. A large bucket is split into blocks, and each pair of blocks forms a *tile*, which bounds the load per task without
   losing candidates. A small bucket is a single tile.
4. A pair is a candidate only in its first matching band. Texts are shuffled only to the tiles in which they have a
   candidate pair, where the full n-gram sets are compared.

Only :func:`find_similar_pairs` emits the individual pairs (*links*) of a group. Counting every link in a large group
of *distinct* near duplicates still requires all its tiles. :func:`drop_near_duplicates` needs no counts, and skips
tiles whose members are already known to be connected.

In all functions here, a text shorter than n words is a single n-gram. A null or wordless text has no n-grams and
matches nothing. Rows that share an id are treated as one document, represented by one of their texts. Rows with a null
id are never linked. Other columns are ignored, and empty input gives empty output.
"""

from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from farehouse.functions.columns import zero_if_null
from farehouse.llm.components import connected_components
from farehouse.llm.frames import (
    broadcast_if_small,
    salted_join,
    aggregate_with_salts,
    unique_column_name,
)
from farehouse.llm.minhash import (
    SimilarityConfig,
    find_component_roots,
    pairwise_intersection_sizes,
)
from farehouse.llm.tasks import map_groups, with_python_columns
from farehouse.llm.words import text_or_empty
from farehouse.sources.scratch import materialize

# Target n-grams per block, and the minimum load counted per set, which bounds the number of sets in a block.
BLOCK_LOAD, MIN_LOAD = 1_000_000, 1000
TILE_KEYS = ("bucket", "low_block", "high_block")


def jaccard_join(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents that it is similar to, including its copies. A class is a connected
    component of linked documents, identified by its lowest id.
    """
    texts = _prepare_texts(docs, id_col, text_col)
    sketches = _compute_sketches(texts, config)
    ngram_sets = _deduplicate_sets(sketches)
    link_summaries = _summarise_links(
        texts, _replicate_to_all_tiles(_assign_buckets(ngram_sets)), config
    )
    link_counts = link_summaries.groupBy("id").agg(F.sum("links").alias("links"))
    n_links = (F.col("copies") - 1 + zero_if_null("links")).alias("n_links")
    classes = (
        _with_class_id(ngram_sets, link_summaries)
        .join(link_counts, "id", "left")
        .select("fingerprint", "salts", "class_id", n_links)
    )
    members = salted_join(
        sketches, classes.filter("n_links > 0"), "fingerprint", "id", "left"
    )
    return members.select(
        "id", F.coalesce("class_id", "id"), zero_if_null("n_links")
    ).toDF(id_col, "class_id", "n_links")


def find_similar_pairs(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return similar document pairs, with ``id`` < ``other_id``, and their ``jaccard`` similarity.

    Copies are paired only with their lowest-id representative, and only representatives are paired with other texts.
    """
    texts = _prepare_texts(docs, id_col, text_col)
    sketches = _compute_sketches(texts, config)
    ngram_sets = _deduplicate_sets(sketches)

    def emit_pairs(members: list[dict], jaccard: np.ndarray) -> Iterator[dict]:
        for i, j in zip(*np.nonzero(np.triu(jaccard)), strict=True):
            yield {
                "id": members[i]["id"],
                "other_id": members[j]["id"],
                "jaccard": jaccard[i, j],
            }

    tiles = _replicate_to_all_tiles(_assign_buckets(ngram_sets))
    representative_pairs = _verify_candidates(
        texts, tiles, config, emit_pairs, "id long, other_id long, jaccard double"
    )
    members = sketches.select(F.col("id").alias("other_id"), "fingerprint")
    duplicated_sets = ngram_sets.filter("copies > 1").select(
        "fingerprint", "salts", "id"
    )
    duplicate_pairs = salted_join(members, duplicated_sets, "fingerprint", "other_id")
    return representative_pairs.union(
        duplicate_pairs.filter("id < other_id").select("id", "other_id", F.lit(1.0))
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the lowest-id row of each :func:`jaccard_join` class, and all rows with a null id.

    If several rows share that id, keep one whose text was used for the comparison.
    """
    texts = _prepare_texts(docs, id_col, text_col)
    sketches = _compute_sketches(texts, config)
    ngram_sets = _deduplicate_sets(sketches)
    classes = _with_class_id(
        ngram_sets, _find_connecting_links(texts, ngram_sets, config)
    ).filter("copies > 1 OR id != class_id")
    members = salted_join(
        sketches,
        classes.select("fingerprint", "salts", "class_id"),
        "fingerprint",
        "id",
        "left",
    )
    is_representative = F.col("id") == F.coalesce("class_id", "id")
    duplicates = members.filter(~is_representative | (F.col("repeats") > 1))
    duplicate_keys = materialize(
        duplicates.select("id", "text_hash", is_representative.alias("stays"))
    )
    id_key = unique_column_name(docs, "id")
    text_key = unique_column_name(docs, "text_hash")
    same_id = F.col(id_col) == F.col(id_key)
    same_text = F.hash(text_or_empty(text_col)) == F.col(text_key)

    unique_docs = docs.join(
        broadcast_if_small(duplicate_keys.select("id").toDF(id_key)),
        same_id,
        "left_anti",
    )
    repeated_id_keys = (
        duplicate_keys.filter("stays").select("id", "text_hash").toDF(id_key, text_key)
    )
    if repeated_id_keys.isEmpty():
        return unique_docs
    repeated_id_docs = docs.join(
        broadcast_if_small(repeated_id_keys), same_id & same_text, "left_semi"
    )
    return unique_docs.union(repeated_id_docs.dropDuplicates([id_col]))


def _prepare_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    return texts.filter(F.isnotnull("id")).withColumn("text_hash", F.hash("text"))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each id's row count (``repeats``) and the ``fingerprint``, ``size`` and ``bands`` of its n-gram set."""

    def sketch_batch(batch: list[str]) -> list[list]:
        ngram_sets = [config.ngrams(text) for text in batch]
        return [
            [xxh3_128_digest(ngrams) for ngrams in ngram_sets],
            list(map(len, ngram_sets)),
            list(map(config.band_hashes, ngram_sets)),
        ]

    sketches = with_python_columns(
        texts,
        [F.col("text")],
        sketch_batch,
        "fingerprint binary, size int, bands array<long>",
    )
    largest_sketch = F.max(F.struct("size", "fingerprint", "text_hash", "bands")).alias(
        "sketch"
    )
    sketches_by_id = sketches.groupBy("id").agg(
        F.count("*").alias("repeats"), largest_sketch
    )
    return materialize(sketches_by_id.select("id", "repeats", "sketch.*"))


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty n-gram set, with its number of ``copies`` and its lowest-id sketch."""
    representative = F.min(F.struct("id", "text_hash", "size", "bands")).alias("first")
    ngram_sets = aggregate_with_salts(
        sketches.filter("size > 0"),
        "fingerprint",
        "id",
        F.count("*").alias("copies"),
        representative,
    )
    return materialize(ngram_sets.select("fingerprint", "salts", "copies", "first.*"))


def _with_class_id(df: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Add ``class_id``, the root of each id's connected component in the output of :func:`_summarise_links`."""
    roots = connected_components(
        link_summaries.select("id", "reaches")
    ).withColumnRenamed("node", "id")
    return (
        df.join(roots, "id", "left")
        .withColumn("class_id", F.coalesce("root", "id"))
        .drop("root")
    )


def _find_connecting_links(
    texts: DataFrame, ngram_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Run :func:`_summarise_links` on enough tiles to connect every class.

    Comparing each block with its neighbours is exhaustive for buckets of one or two blocks, and connects most of a
    large group. In larger buckets, only the sets outside the largest class then need comparing with all others.
    """
    members = materialize(_assign_buckets(ngram_sets))
    block = F.col("block")
    adjacent_tiles = _replicate_to_tiles(
        members,
        F.greatest(block - 1, F.lit(0)),
        F.least(block + 1, F.col("blocks") - 1),
    )
    link_summaries = _summarise_links(texts, adjacent_tiles, config)
    large_buckets = members.filter("blocks > 2")
    if large_buckets.isEmpty():
        return link_summaries
    return link_summaries.union(
        _summarise_links(
            texts,
            _tiles_outside_largest_class(_with_class_id(large_buckets, link_summaries)),
            config,
        )
    )


def _assign_buckets(ngram_sets: DataFrame) -> DataFrame:
    """Assign each set to its LSH buckets, dropping singleton buckets.

    Each row has the set's ``block``, the bucket's number of ``blocks``, and the hashes of earlier bands (``before``).
    """
    sets_with_load = ngram_sets.withColumn("load", F.greatest("size", F.lit(MIN_LOAD)))
    assignments = sets_with_load.select(
        "id", "load", F.posexplode("bands").alias("band", "bucket")
    )
    num_blocks = F.ceil(F.sum("load") / BLOCK_LOAD).alias("blocks")
    buckets = (
        aggregate_with_salts(
            assignments, "bucket", "id", F.count("*").alias("sets"), num_blocks
        )
        .filter("sets > 1")
        .drop("sets")
    )
    members = salted_join(assignments.drop("load"), buckets, "bucket", "id").join(
        sets_with_load, "id"
    )
    member_cols = [
        _hash_block_id(F.col("blocks")).alias("block"),
        F.slice("bands", 1, F.col("band")).alias("before"),
    ]
    return members.select(
        "bucket", "blocks", "id", "text_hash", "copies", "load", *member_cols
    )


def _hash_block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_blocks)


def _replicate_to_tiles(
    members: DataFrame, first_block: Column, last_block: Column
) -> DataFrame:
    """Replicate each member to the tiles that pair its block with ``first_block`` through ``last_block``."""
    replicated = members.withColumn(
        "partner", F.explode(F.sequence(first_block, last_block))
    )
    tile_cols = [
        F.least("block", "partner").alias("low_block"),
        F.greatest("block", "partner").alias("high_block"),
    ]
    return replicated.select(
        "bucket", *tile_cols, "block", "id", "text_hash", "copies", "before"
    )


def _replicate_to_all_tiles(members: DataFrame) -> DataFrame:
    return _replicate_to_tiles(members, F.lit(0), F.col("blocks") - 1)


def _tiles_outside_largest_class(members: DataFrame) -> DataFrame:
    """Re-tile each bucket with its largest class in the last blocks, skipping the tiles among those blocks."""
    keyed_members = members.withColumn("part", F.struct("bucket", "class_id"))
    class_loads = aggregate_with_salts(
        keyed_members, "part", "id", F.sum("load").alias("load")
    ).select("part.*", "load", "salts")
    buckets = class_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "class_id"))["class_id"].alias("main_class"),
        F.ceil(F.max("load") / BLOCK_LOAD).alias("main_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / BLOCK_LOAD).alias("other_blocks"),
        F.bit_or("salts").alias("salts"),
    )
    is_main = F.col("class_id") == F.col("main_class")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(is_main, other_blocks + _hash_block_id(main_blocks)).otherwise(
        _hash_block_id(other_blocks)
    )
    reassigned = salted_join(
        members, buckets.filter(other_blocks > 0), "bucket", "id"
    ).withColumn("block", block)
    return _replicate_to_tiles(
        reassigned,
        F.lit(0),
        F.when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )


def _summarise_links(
    texts: DataFrame, tiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per linked set in each tile, rather than one per link.

    ``links`` is the set's link count within the tile, and ``reaches`` is the lowest id in its component there.
    """

    def summarise_tile(members: list[dict], jaccard: np.ndarray) -> Iterator[dict]:
        adjacency = jaccard > 0
        copy_counts = np.array([member["copies"] for member in members])
        for member, neighbours, root in zip(
            members, adjacency, find_component_roots(adjacency), strict=True
        ):
            if neighbours.any():
                yield {
                    "id": member["id"],
                    "reaches": members[root]["id"],
                    "links": copy_counts[neighbours].sum(),
                }

    return materialize(
        _verify_candidates(
            texts, tiles, config, summarise_tile, "id long, reaches long, links long"
        )
    )


def _candidate_pair_mask(members: list[dict]) -> np.ndarray:
    """Return a mask of the pairs to compare in a tile: those that span its blocks and match in no earlier band."""
    blocks = np.array([member["block"] for member in members])
    on_diagonal = members[0]["low_block"] == members[0]["high_block"]
    candidates = (
        ~np.eye(len(members), dtype=bool) if on_diagonal else blocks[:, None] != blocks
    )
    for band in np.array([member["before"] for member in members], np.int64).T:
        candidates &= band[:, None] != band
        if not candidates.any():
            break
    return candidates


def _verify_candidates(
    texts: DataFrame,
    tiles: DataFrame,
    config: SimilarityConfig,
    emit_rows: Callable[[list[dict], np.ndarray], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Compute the exact Jaccard similarity of all candidate pairs.

    ``emit_rows`` receives a tile's members sorted by id and their similarity matrix, in which non-candidates and
    pairs below the threshold are 0.
    """

    def filter_candidates(members: list[dict]) -> list[dict]:
        return [
            members[index]
            for index in np.flatnonzero(_candidate_pair_mask(members).any(axis=1))
        ]

    def verify_tile(members: list[dict]) -> Iterator[dict]:
        members.sort(key=itemgetter("id"))
        ngram_sets = [config.ngrams(member["text"]) for member in members]
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        intersection_sizes = pairwise_intersection_sizes(ngram_sets)
        jaccard = intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
        jaccard[(jaccard < config.threshold) | ~_candidate_pair_mask(members)] = 0
        return emit_rows(members, jaccard)

    candidates = materialize(
        map_groups(tiles, TILE_KEYS, filter_candidates, tiles.schema)
    )
    join_keys = ["id", "text_hash"]
    candidate_keys = broadcast_if_small(
        materialize(candidates.select(*join_keys).distinct())
    )
    candidates_with_text = candidates.join(
        texts.join(candidate_keys, join_keys, "left_semi").dropDuplicates(join_keys),
        join_keys,
    )
    return map_groups(
        candidates_with_text, TILE_KEYS, verify_tile, StructType.fromDDL(schema)
    )
