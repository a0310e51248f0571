"""Deterministic train/test splits and cross-validation folds. A row's `copies` can be divided across both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.hashing import DEFAULT_SEED, seeded_uniform
from marketlens.operators.ranking import with_shuffled_running_total

TRAIN, TEST = "train", "test"
N_FOLDS = 5


def with_split(
    examples: DataFrame, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `split`: each copy is 'test' with probability `test_fraction`, regardless of target, otherwise 'train'."""
    copies = F.col("copies")
    n_test = F.floor(
        copies * test_fraction
        + seeded_uniform(seed, F.lit("split"), "message", "target")
    )
    copies_by_split = F.create_map(F.lit(TRAIN), copies - n_test, F.lit(TEST), n_test)
    return examples.select(
        "message", "target", F.explode(copies_by_split).alias("split", "copies")
    ).where(copies > 0)


def with_folds(
    examples: DataFrame, n_folds: int = N_FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a stratified `fold` to split examples by shuffling each target's copies and assigning them round-robin.

    Training examples are assigned before test examples. Fold sizes within a target therefore differ by at most one,
    both among the training examples and among all examples.
    """
    stratum = 2 * F.col("target") + (F.col("split") == TEST).cast("int")
    shuffled = with_shuffled_running_total(
        examples, ["message"], F.col("copies"), "dealt", seed, stratum
    )

    copies, offset = F.col("copies"), F.col("turn")
    return shuffled.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.least(copies, F.lit(n_folds)) - 1))
    ).select(
        "message",
        "target",
        "split",
        ((F.col("dealt") - copies + offset) % n_folds).cast("int").alias("fold"),
        F.ceil((copies - offset) / n_folds).alias("copies"),
    )
