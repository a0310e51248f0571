"""Clusters exact and near-duplicate documents using ProbMinHash signatures, LSH banding and exact verification."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import sizes_to_offsets
from marketlens.llm.columns import map_texts, slice_by_bytes, text_column
from marketlens.llm.components import connected_components
from marketlens.llm.mixed_buckets import TILE_BYTES, find_cross_group_edges
from marketlens.llm.probminhash import (
    compute_band_keys,
    probability_jaccard,
    shingle_texts,
    compute_signatures,
)
from marketlens.llm.words import SHINGLE_WORDS, WORD_PATTERN
from marketlens.operators.joins import lookup_join
from marketlens.runtime import new_scratch_path
from marketlens.sources.parquet_files import store_table

# Allows a similarity equal to the threshold to pass despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts with similarity s share a bucket with probability 1 - (1 - s ** band_rows) ** n_bands. With the defaults,
    the false negative rate is one pair in 20,000 at 0.8 and one in five billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    n_bands: int = 25
    band_rows: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_rows) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes at least 1"
            )


def near_duplicate_classes(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Assign each document to a duplicate class: its connected component in the similarity graph.

    Two texts share an edge if their signatures match in a band and the exact probability Jaccard similarity of their
    count-weighted shingles meets the threshold. Exact duplicates are collapsed first. Each text is then verified
    against the most central text in its buckets, which resolves a duplicate group of any size with one comparison per
    member. Buckets that still contain multiple groups are resolved exactly by `find_cross_group_edges`.

    Returns one row per input row with `doc_id`, `class_id` (the minimum `doc_id` in the class) and `is_duplicate`
    (whether the two differ). Other columns are ignored. Duplicate rows get identical results. A null or blank text
    matches nothing and forms its own class. A text shorter than a shingle is a single shingle, and long texts are not
    truncated. A row with a null `doc_id` joins its text's class but never represents a class that has a non-null id.
    Empty input returns no rows.
    """
    classes = _cluster_texts(documents, similarity, tile_bytes)
    document_keys = documents.select(_document_key().alias("identity")).select(
        "identity.*"
    )
    class_id = F.coalesce("leader.doc_id", "doc_id")
    return lookup_join(document_keys, classes, "digest").select(
        "doc_id",
        class_id.alias("class_id"),
        (~class_id.eqNullSafe(F.col("doc_id"))).alias("is_duplicate"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each class from `near_duplicate_classes`, preserving all columns.

    Rows with the same id and text are deduplicated. Null and blank texts are kept, once per id.
    """
    leaders = _cluster_texts(documents, similarity, tile_bytes).where(
        F.col("digest") == F.col("leader.digest")
    )
    leaders = leaders.select(
        F.col("leader").alias("identity"), F.lit(True).alias("leads")
    )
    keyed_rows = documents.select(
        _document_key().alias("identity"), F.struct("*").alias("row")
    )
    retained = keyed_rows.join(leaders, "identity", "left").where(
        F.col("leads") | F.col("identity.digest").isNull()
    )
    return retained.dropDuplicates(["identity"]).select("row.*")


def _document_key() -> Column:
    """Build a composite key of `doc_id` and the text's SHA-256 digest. The digest is null if the text has no words."""
    digest = F.when(
        text_column().rlike(WORD_PATTERN), F.unhex(F.sha2(text_column(), 256))
    )
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")
    )


def _cluster_texts(
    documents: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Map the `digest` of each distinct text to `leader`, the document key of its class representative."""
    scratch_dir = new_scratch_path(documents.sparkSession, "near-duplicates")
    threshold = similarity.threshold - _ROUNDING_TOLERANCE

    def materialize(name: str, df: DataFrame) -> DataFrame:
        return store_table(df, f"{scratch_dir}/{name}")

    distinct = materialize("distinct", _deduplicate_texts(documents, similarity))
    members = materialize("members", _find_shared_buckets(distinct))
    texts = materialize(
        "texts",
        _lookup_texts(
            documents, distinct.join(members.select("text_id").distinct(), "text_id")
        ),
    )
    groups = materialize(
        "groups",
        _assign_to_centres(members, texts, similarity.shingle_words, threshold),
    )
    edges = find_cross_group_edges(
        members, groups, texts, similarity.shingle_words, threshold, tile_bytes
    )
    merged_groups = lookup_join(
        groups, connected_components(edges).toDF("group_id", "root"), "group_id"
    )

    labelled = distinct.join(merged_groups, "text_id", "left").select(
        "identity", F.coalesce("root", "group_id", "text_id").alias("label")
    )
    labelled = materialize("labelled", labelled)
    nulls_last_key = F.struct(F.col("identity.doc_id").isNull(), "identity")
    leaders = labelled.groupBy("label").agg(
        F.min(nulls_last_key)["identity"].alias("leader")
    )
    return lookup_join(labelled, leaders, "label", "inner").select(
        "identity.digest", "leader"
    )


def _deduplicate_texts(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text with a `text_id`, its first document's key (`identity`) and its LSH `buckets`.

    `text_id` is only stable once the result has been materialized.
    """
    buckets = map_texts(
        text_column(), partial(_compute_lsh_buckets, similarity), "array<long>"
    )
    return (
        documents.select(_document_key().alias("identity"), buckets.alias("buckets"))
        .groupBy(F.col("identity.digest").alias("digest"))
        .agg(
            F.min("identity.doc_id").alias("doc_id"),
            F.first("buckets").alias("buckets"),
        )
        .where(F.size("buckets") > 0)
        .select(
            F.monotonically_increasing_id(), F.struct("doc_id", "digest"), "buckets"
        )
        .toDF("text_id", "identity", "buckets")
    )


def _compute_lsh_buckets(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = shingle_texts(texts, similarity.shingle_words)
    band_keys = compute_band_keys(
        compute_signatures(shingle_sets, similarity.n_bands * similarity.band_rows),
        similarity.n_bands,
    )
    has_words = np.array([len(shingles.hashes) > 0 for shingles in shingle_sets])
    return pa.ListArray.from_arrays(
        sizes_to_offsets(has_words * similarity.n_bands), band_keys[has_words].ravel()
    )


def _find_shared_buckets(distinct_texts: DataFrame) -> DataFrame:
    """Return one row per (`bucket`, `text_id`), with the bucket's `size`, for buckets containing multiple texts."""
    members = distinct_texts.select("text_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    return lookup_join(members, bucket_sizes, "bucket", "inner")


def _lookup_texts(documents: DataFrame, candidates: DataFrame) -> DataFrame:
    texts = documents.select(
        _document_key().alias("identity"), text_column().alias("text")
    )
    matched = texts.join(candidates.select("identity", "text_id"), "identity")
    return matched.dropDuplicates(["identity"]).select("text_id", "text")


def _assign_to_centres(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Set each text's `group_id` to its most frequent bucket centre if they meet the threshold, else to its own id.

    A bucket's centre is the member with the largest total bucket size. Among edited copies, that is the original.
    """
    centrality = members.groupBy("text_id").agg(F.sum("size").alias("reach"))
    centres = (
        members.join(centrality, "text_id")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "text_id")).alias("centre"))
    )
    assignments = (
        lookup_join(members, centres, "bucket", "inner")
        .groupBy("text_id")
        .agg(
            F.mode(F.nullif("centre.text_id", "text_id"), deterministic=True).alias(
                "centre_id"
            )
        )
        .withColumn("centre_id", F.coalesce("centre_id", "text_id"))
    )
    pairs = lookup_join(
        texts.join(assignments, "text_id"),
        texts.toDF("centre_id", "centre_text"),
        "centre_id",
        "inner",
    )
    is_similar = _make_similarity_udf(shingle_words)("text", "centre_text") >= threshold
    return pairs.select(
        "text_id",
        F.when(is_similar, F.col("centre_id"))
        .otherwise(F.col("text_id"))
        .alias("group_id"),
    )


def _make_similarity_udf(shingle_words: int) -> Callable[..., Column]:
    def iter_shingles(texts: pa.Array) -> Iterator:
        for batch_slice in slice_by_bytes(texts):
            yield from shingle_texts(texts[batch_slice], shingle_words)

    @F.arrow_udf("double")
    def exact_similarity(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(probability_jaccard, iter_shingles(texts), iter_shingles(other_texts)),
            pa.float64(),
        )

    return exact_similarity
