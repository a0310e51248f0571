"""Random samples that depend only on the rows and a seed, not on how the rows are ordered or partitioned."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.hashing import DEFAULT_SEED, seeded_hash, seeded_uniform
from marketlens.operators.joins import lookup_join
from marketlens.operators.ranking import with_running_totals, top_k, top_k_per_group

BUCKETS_PER_SAMPLE = 1024


def sample_rows(
    frame: DataFrame, n: int, keys: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Exactly `n` rows without replacement, or all if there are fewer; with `keys`, `n` from every group.

    Rows are hashed into buckets, and the first pass only counts these and settles how many draws fall into each. The
    second draws within the buckets that were hit, so about one row in `BUCKETS_PER_DRAW` is ever shuffled.
    """

    def hash_of(names: Sequence[str], *more: Column) -> Column:
        # Hashes skip nulls, so which columns are null is hashed as well.
        return seeded_hash(seed, *names, *[F.isnull(name) for name in names], *more)

    bucket = hash_of(keys, F.pmod("_hash", F.lit(BUCKETS_PER_SAMPLE * max(n, 1))))
    hashed = frame.withColumn("_hash", hash_of(frame.columns)).withColumn(
        "_bucket", bucket
    )
    hits = _sample_by_hash(
        hashed.select(*keys, F.col("_bucket").alias("_hash")), n, keys, seed
    )
    quotas = hits.groupBy(F.col("_hash").alias("_bucket")).agg(
        F.count("*").alias("_quota")
    )
    drawn = _sample_by_hash(
        lookup_join(hashed, quotas, "_bucket", "inner"), n, ["_bucket"], seed
    )
    return drawn.where(F.col("_rank") <= F.col("_quota")).select(*frame.columns)


def _sample_by_hash(
    rows: DataFrame, n: int, keys: Sequence[str], seed: int
) -> DataFrame:
    """`n` rows of every group in a random order, `_rank`, that is fixed by their `_hash`.

    Every row waits an exponentially distributed time, and the earliest are taken. Equal rows cannot be told apart by
    a hash, so they are counted: the first of c copies arrives c times as fast as a single row, the next c - 1 times
    as fast, and so on. That keeps each copy as likely as any other row without ever listing them all.
    """
    wait = -F.log(seeded_uniform(seed, "_hash", "_copy")) / (
        F.col("_copies") - F.col("_copy")
    )

    def earliest(timed: DataFrame, arrival: Column) -> DataFrame:
        timed = timed.withColumn("_arrival", arrival)
        order = ["_arrival", "_hash"]
        return (
            top_k_per_group(timed, keys, order, n, "_rank")
            if keys
            else top_k(timed, order, n, "_rank")
        )

    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    early = earliest(counted.withColumn("_copy", F.lit(0).cast("bigint")), wait)
    copies = early.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.least("_copies", F.lit(n)) - 1))
    )
    return earliest(
        copies, F.sum(wait).over(Window.partitionBy(*rows.columns).orderBy("_copy"))
    )


def sample_with_replacement(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """`n` independent, uniform draws from every group, with `draw_no` from 1 and the group's size `n_rows`.

    The `order` columns must tell a group's rows apart.
    """
    numbered = with_running_totals(
        frame.withColumn("_row", F.lit(1)), keys, order, ["_row"]
    )
    draws = (
        numbered.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("draw_no", F.explode(F.sequence(F.lit(1), F.lit(n))))
        .withColumn(
            "_row_running",
            F.pmod(seeded_hash(seed, *keys, "draw_no"), F.col("n_rows")) + 1,
        )
    )
    return draws.join(numbered, [*keys, "_row_running"]).drop(
        "_row", "_row_running", "_row_total"
    )
