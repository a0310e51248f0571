"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import lookup_join
from marketlens.runtime import new_scratch_path
from marketlens.sources.parquet_files import store_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its connected component.

    Root nodes are omitted from the output. Adjacency lists are never collected, so a high-degree node only causes a
    skewed join. The number of iterations is logarithmic in the length of the longest path.
    """
    scratch_dir = new_scratch_path(edge_list.sparkSession, "components")
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("other"),
    )
    edges = edges.where(F.col("node") != F.col("other"))
    for iteration in count():
        edges = store_table(edges.distinct(), f"{scratch_dir}/edges-{iteration}")
        if _is_star_forest(edges):
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.where(
        (F.col("degree") > 1) & (F.col("least") < F.col("node"))
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour. Edges always point to the smaller node."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "least")
    return lookup_join(edges, min_neighbours, "other").select(
        "node", F.coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return lookup_join(edges, min_neighbours, "node", "inner").select(
        source.alias("node"), F.col("least").alias("other")
    )
