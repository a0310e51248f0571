"""Finds the remaining near-duplicate edges in LSH buckets that span several groups, without materializing all pairs.

Shared boilerplate produces large buckets of dissimilar texts. The similarity of two texts is bounded by the weight of
their shared shingles, so a text is pruned if too little of its weight occurs in other groups. The few remaining
candidates, such as heavily edited members of a large duplicate cluster, are compared in tiles of bounded size.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import KeyGroups
from marketlens.llm.blocks import DocumentBlocks
from marketlens.llm.probminhash import (
    Shingles,
    probability_jaccard,
    shingle_texts,
    stack_shingles,
)
from marketlens.operators.joins import lookup_join
from marketlens.runtime import new_scratch_path
from marketlens.sources.parquet_files import store_table

TILE_BYTES = 1 << 20
_MIN_TILE_BYTES = 1 << 17

# Minimum size counted per text. This bounds the number of texts per tile, and so the size of the pairwise matrices.
_MIN_TEXT_BYTES = 2048
_SHINGLES_PER_MATMUL = 2048
_FLOAT32_TOLERANCE = 1e-3


def find_cross_group_edges(
    members: DataFrame,
    groups: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    tile_bytes: int,
) -> DataFrame:
    """Return edges between group ids that connect all groups with similar texts in a shared bucket.

    `members`, `groups` and `texts` map each `text_id` to its `bucket` values, `group_id` and `text`, respectively.
    """
    scratch_dir = new_scratch_path(members.sparkSession, "mixed-buckets")
    sizes_df = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    members_df = members.select("bucket", "text_id").join(
        lookup_join(groups, sizes_df, "group_id", "inner"), "text_id"
    )
    mixed_df = store_table(
        _filter_mixed_buckets(members_df).drop("anchor"), f"{scratch_dir}/mixed"
    )

    mixed_texts_df = store_table(
        texts.join(mixed_df.select("text_id", "group_id").distinct(), "text_id"),
        f"{scratch_dir}/texts",
    )
    candidates_df = store_table(
        _filter_by_shared_weight(mixed_texts_df, shingle_words, threshold),
        f"{scratch_dir}/contenders",
    )
    # Buckets with the same anchor (largest group) overlap heavily, so merge them and search once.
    anchors_df = (
        _filter_mixed_buckets(mixed_df.join(candidates_df, "text_id", "left_semi"))
        .select("anchor", "text_id")
        .distinct()
    )

    def find_tile_pair_edges(tile_pair: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile_pair, shingle_words, threshold)

    n_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiled_df = _assign_tile_pairs(
        anchors_df.join(candidates_df, "text_id"), tile_bytes, n_tasks
    ).repartitionById(n_tasks, "task")
    return tiled_df.groupBy("task", "anchor", "pair").applyInArrow(
        find_tile_pair_edges, "group_id long, other_id long"
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that span several groups, adding each bucket's largest group as `anchor`."""
    buckets_df = members.groupBy("bucket").agg(
        (F.min("group_id") < F.max("group_id")).alias("mixed"),
        F.max(F.struct("group_size", "group_id"))["group_id"].alias("anchor"),
    )
    return lookup_join(
        members, buckets_df.where("mixed").drop("mixed"), "bucket", "inner"
    )


def _filter_by_shared_weight(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Keep the texts with at least `threshold` of their weight in shingles that also occur in another group."""

    def group_by_shingle(block: pa.Table) -> tuple[np.ndarray, KeyGroups, np.ndarray]:
        rows, hashes, weights = stack_shingles(
            shingle_texts(block["text"], shingle_words)
        )
        return rows, KeyGroups(hashes), weights

    def compute_group_id_ranges(block: pa.Table) -> tuple[np.ndarray, ...]:
        rows, by_shingle, _ = group_by_shingle(block)
        group_ids = block["group_id"].to_numpy()[rows]
        return (
            *by_shingle.keys,
            by_shingle.reduce(np.minimum, group_ids),
            by_shingle.reduce(np.maximum, group_ids),
        )

    def flag_shared_shingles(
        hashes: np.ndarray, min_group_ids: np.ndarray, max_group_ids: np.ndarray
    ) -> np.ndarray:
        by_shingle = KeyGroups(hashes)
        is_shared = by_shingle.reduce(np.minimum, min_group_ids) != by_shingle.reduce(
            np.maximum, max_group_ids
        )
        return by_shingle.spread(is_shared.astype(np.uint64))

    def filter_block(block: pa.Table, is_shared: np.ndarray) -> pa.Table:
        rows, by_shingle, weights = group_by_shingle(block)
        shared_weight = np.bincount(
            rows, weights * by_shingle.spread(is_shared), len(block)
        )
        return block.drop_columns("block").filter(shared_weight >= threshold)

    return (
        DocumentBlocks.deal(texts, "text_id")
        .look_up(compute_group_id_ranges, flag_shared_shingles, 2**64)
        .apply(filter_block, texts.schema)
    )


def _assign_tile_pairs(texts: DataFrame, tile_bytes: int, n_tasks: int) -> DataFrame:
    """Hash-partition each anchor's texts into tiles, and replicate each text for every tile `pair` it belongs to.

    Texts outside the anchor group get non-negative tile ids. Texts in the anchor group get negative tile ids, which are
    never paired with each other. For a large anchor, tiles are made small enough to give every `task` a pair, and the
    pairs are assigned to tasks round-robin.
    """
    in_anchor = F.col("group_id") == F.col("anchor")
    text_bytes = F.greatest(F.octet_length("text"), F.lit(_MIN_TEXT_BYTES))
    target_bytes = F.least(
        F.greatest(F.sum(text_bytes) / math.sqrt(n_tasks), F.lit(_MIN_TILE_BYTES)),
        F.lit(tile_bytes),
    )
    tile_counts_df = texts.groupBy("anchor").agg(
        F.ceil(F.sum(F.when(in_anchor, text_bytes)) / target_bytes).alias("n_inside"),
        F.ceil(F.sum(F.when(~in_anchor, text_bytes)) / target_bytes).alias("n_outside"),
    )
    n_inside = F.col("n_inside")
    n_outside = F.col("n_outside")
    hash_mod = partial(F.pmod, F.xxhash64("text_id"))
    tile_id = F.when(in_anchor, -1 - hash_mod(n_inside)).otherwise(hash_mod(n_outside))
    partner_tile_ids = F.sequence(
        F.when(in_anchor, 0).otherwise(-n_inside), n_outside - 1
    )
    return (
        lookup_join(texts, tile_counts_df, "anchor", "inner")
        .withColumn("partner", F.explode(partner_tile_ids))
        .withColumn(
            "pair",
            F.greatest(tile_id, "partner") * (n_inside + n_outside)
            + F.least(tile_id, "partner"),
        )
        .withColumn(
            "task", F.pmod(F.hash("anchor") + F.col("pair"), F.lit(n_tasks)).cast("int")
        )
        .select("task", "anchor", "pair", "group_id", "text")
    )


def _find_spanning_edges(
    texts: pa.Table, shingle_words: int, threshold: float
) -> pa.Table:
    """Return a spanning forest of verified edges between the groups that have similar texts in this table."""
    shingles = shingle_texts(texts["text"], shingle_words)
    group_ids = texts["group_id"].to_numpy()
    candidate_mask = (
        _similarity_upper_bounds(shingles, group_ids) >= threshold - _FLOAT32_TOLERANCE
    )
    component_ids, edges = group_ids.copy(), []
    for i, is_candidate in enumerate(np.triu(candidate_mask, 1)):
        for j in np.flatnonzero(is_candidate & (component_ids != component_ids[i])):
            if (
                component_ids[j] != component_ids[i]
                and probability_jaccard(shingles[i], shingles[j]) >= threshold
            ):
                edges.append((group_ids[i], group_ids[j]))
                component_ids[component_ids == component_ids[j]] = component_ids[i]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["group_id", "other_id"]
    )


def _similarity_upper_bounds(
    texts: list[Shingles], group_ids: np.ndarray
) -> np.ndarray:
    """Compute pairwise upper bounds on the similarity of texts in different groups, exact when no shingle repeats.

    If the shared shingles have weight a in one text and b in the other, the similarity is at most ab / (a + b - ab).
    """
    rows, hashes, weights = stack_shingles(texts)
    by_shingle = KeyGroups(hashes)
    is_shared = by_shingle.reduce(np.minimum, group_ids[rows]) != by_shingle.reduce(
        np.maximum, group_ids[rows]
    )
    columns = by_shingle.spread(np.where(is_shared, np.cumsum(is_shared) - 1, -1))
    n_columns = int(is_shared.sum())
    shared_weight = np.zeros((len(texts), len(texts)), np.float32)
    for start in range(0, n_columns, _SHINGLES_PER_MATMUL):
        width = min(_SHINGLES_PER_MATMUL, n_columns - start)
        in_batch = (columns >= start) & (columns < start + width)
        matrix = np.zeros((len(texts), width), np.float32)
        matrix[rows[in_batch], columns[in_batch] - start] = weights[in_batch]
        shared_weight += matrix @ np.sign(matrix).T
    product = shared_weight * shared_weight.T
    return np.divide(
        product,
        shared_weight + shared_weight.T - product,
        out=product,
        where=product > 0,
    )
