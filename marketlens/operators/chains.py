"""Reachability in directed graphs where each node has at most one successor."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import lookup_join, union_all
from marketlens.runtime import new_scratch_path
from marketlens.sources.parquet_files import store_table

JUMP_GROWTH_FACTOR = 4


def find_reachable_nodes(
    start_nodes: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return every `node` reachable from each key's start nodes, with the minimum number of `steps` to reach it.

    `start_nodes` has the key columns and `node`; `edges` has `node` and `next_node`. Chains may merge or contain cycles,
    and there is no depth limit. Uses pointer jumping: the jump length quadruples in each iteration, so a chain of a
    million nodes takes ten iterations.
    """
    scratch_dir = new_scratch_path(start_nodes.sparkSession, "chains")
    reached = (
        start_nodes.select(*keys, "node")
        .distinct()
        .withColumn("steps", F.lit(0).cast("bigint"))
    )
    jumps = edges.select("node", "next_node")
    jump_length = 1
    while True:
        # Write tables instead of checkpointing: a checkpoint keeps the plan's size estimate, which self-joins multiply.
        reached = store_table(reached, f"{scratch_dir}/reached-{jump_length}")
        # Invariant: `reached` holds all nodes fewer than `jump_length` steps away, and `jumps` spans exactly that many.
        if reached.where(F.col("steps") == jump_length - 1).isEmpty():
            return reached

        jumps = store_table(jumps, f"{scratch_dir}/jumps-{jump_length}")
        layers = [reached]
        next_jumps = jumps.toDF("origin", "node")
        for _ in range(JUMP_GROWTH_FACTOR - 1):
            layers.append(
                _advance_nodes(layers[-1], jumps).withColumn(
                    "steps", F.col("steps") + jump_length
                )
            )
            next_jumps = _advance_nodes(next_jumps, jumps)
        reached = (
            union_all(layers).groupBy(*keys, "node").agg(F.min("steps").alias("steps"))
        )
        jumps = next_jumps.toDF("node", "next_node")
        jump_length = jump_length * JUMP_GROWTH_FACTOR


def _advance_nodes(df: DataFrame, jumps: DataFrame) -> DataFrame:
    """Advance each row's `node` by one jump, dropping rows whose chain ends before the jump completes."""
    return (
        lookup_join(df, jumps, "node", "inner")
        .drop("node")
        .withColumnRenamed("next_node", "node")
    )
