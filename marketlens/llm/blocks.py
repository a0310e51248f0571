"""Join keys that occur about once per word, such as n-grams, to their corpus-wide aggregates.

Using one Spark row per key would shuffle many times the corpus size. Instead, documents are hash-partitioned into
blocks of bounded size, and the key space is range-partitioned into the same number of partitions. Each block
pre-aggregates its keys and sends each partition one row, which holds the keys in that range as compressed columns.
Each partition aggregates the rows from all blocks and returns one value per key. A key is therefore shuffled once
per block, however often it occurs, and a partition receives about as many keys as a block sends.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.arrays import sizes_to_offsets, find_run_starts
from marketlens.llm.columns import ROW_BYTES

# Every block sends a row to every partition. To keep each row at about 1 KB of source text, block size scales with the
# square root of the corpus size, within bounds: 4 MB up to 16 GB of text, 32 MB at 1 TB, and 128 MB from 16 TB up.
_TEXT_BYTES_PER_ROW = 1024
_LEAST_BLOCK_BYTES = 4 << 20
_MOST_BLOCK_BYTES = 128 << 20

# Cap on the task count, unless `spark.sql.shuffle.partitions` is higher. Above the cap, tasks process several blocks.
_MAX_TASKS = 20_000


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents partitioned into blocks, with the results of the latest lookup.

    Block assignment depends only on a document's values, so a retried task sees the same documents. Each task
    processes its blocks or key partitions one at a time.
    """

    documents: DataFrame
    count: int
    n_bytes: int
    n_tasks: int
    replies: DataFrame | None = None
    carried: Sequence[str] = ()

    @classmethod
    def deal(
        cls, documents: DataFrame, id_column: str, block_bytes: int | None = None
    ) -> Self:
        """Hash-partition rows into blocks of about `block_bytes` of `text`. A task needs about 50x that in memory."""
        n_bytes = (
            documents.agg(
                F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)
            ).first()[0]
            or 1
        )
        default_bytes = min(
            max(math.isqrt(n_bytes * _TEXT_BYTES_PER_ROW), _LEAST_BLOCK_BYTES),
            _MOST_BLOCK_BYTES,
        )
        spark = documents.sparkSession
        n_blocks = max(
            2,
            spark.sparkContext.defaultParallelism,
            math.ceil(n_bytes / (block_bytes or default_bytes)),
        )
        n_tasks = min(
            n_blocks,
            max(_MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        )
        bucketed = documents.withColumn(
            "block", F.pmod(F.xxhash64(id_column, "text"), F.lit(n_blocks)).cast("int")
        )
        return cls(
            bucketed.repartitionById(n_tasks, "block"), n_blocks, n_bytes, n_tasks
        )

    def look_up(
        self,
        map_func: Callable[..., Sequence[np.ndarray]],
        reduce_func: Callable[..., np.ndarray],
        key_space: int,
        carried: Sequence[str] = (),
    ) -> Self:
        """Run a distributed lookup that returns one value for each key of each block.

        `map_func` takes a block and the results of the previous lookup, and returns columns of 64-bit integers. The
        first column holds the keys, which must be sorted ascending and uniformly distributed below `key_space`. The
        columns must not depend on the block's row order. `reduce_func` takes these columns from all blocks for one
        key range, as unsigned integers, and returns one 64-bit integer per entry.

        `carried` names extra pass-through columns, of any length, that `map_func` returns last. The block gets them
        back unchanged after the lookup results, so its next pass does not have to recompute them.
        """
        partition_width = -(-key_space // self.count)

        def map_block(block: pa.Table, *previous_results: np.ndarray) -> pa.Table:
            keys, *values = map_func(block, *previous_results)
            n_value_columns = len(values) - len(carried)
            partitions = keys // partition_width
            starts = find_run_starts(partitions)
            deltas = np.diff(keys, prepend=np.uint64(0))
            deltas[starts] = keys[starts]
            target_partitions = partitions[starts].tolist()
            offsets = [*starts, len(keys)]
            if carried:
                # Send pass-through columns in a keyless row, using the block id as the partition id to avoid skew.
                target_partitions.append(block["block"][0].as_py())
                offsets.append(len(keys))
            runs = list(
                zip(
                    *(
                        _compress_runs(column, offsets)
                        for column in (deltas, *values[:n_value_columns])
                    )
                )
            )
            output = {
                "partition": pa.array(target_partitions, pa.int32()),
                "block": pa.repeat(block["block"][0], len(runs)),
                "columns": pa.array(runs, pa.list_(pa.binary())),
            }
            for name, column in zip(carried, values[n_value_columns:]):
                output[name] = pa.array(
                    [None] * len(starts) + _compress_runs(column, [0, len(column)]),
                    pa.binary(),
                )
            return pa.table(output)

        def reduce_partition(requests: pa.Table) -> pa.Table:
            deltas, *values = zip(*requests["columns"].to_pylist())
            keys = [np.cumsum(_decompress_run(run)) for run in deltas]
            offsets = sizes_to_offsets(np.array([len(run) for run in keys]))
            keys = np.concatenate(keys)
            packed = _compress_runs(
                reduce_func(keys, *map(_decompress_runs, values)), offsets
            )
            return requests.drop_columns("columns").append_column(
                "answers", pa.array(packed, pa.binary())
            )

        carried_ddl = "".join(f", {name} binary" for name in carried)
        replies = (
            self.apply(
                map_block,
                f"partition int, block int, columns array<binary>{carried_ddl}",
            )
            .repartitionById(self.n_tasks, "partition")
            .groupBy("partition")
            .applyInArrow(
                reduce_partition,
                f"partition int, block int{carried_ddl}, answers binary",
            )
            .repartitionById(self.n_tasks, "block")
        )
        return replace(self, replies=replies, carried=carried)

    def apply(
        self, func: Callable[..., pa.Table], schema: str | StructType
    ) -> DataFrame:
        """Apply `func` to each block. After a lookup, also pass it the block's results and `carried` columns."""
        blocks = self.documents.groupBy("block")
        result_columns = ["answers", *self.carried]

        def apply_to_block(block: pa.Table) -> pa.Table:
            return func(block)

        def apply_with_results(block: pa.Table, replies: pa.Table) -> pa.Table:
            ordered = replies.sort_by("partition")
            return func(
                block,
                *(
                    _decompress_runs(ordered[name].drop_null().to_pylist())
                    for name in result_columns
                ),
            )

        if self.replies is None:
            return blocks.applyInArrow(apply_to_block, schema)
        return blocks.cogroup(self.replies.groupBy("block")).applyInArrow(
            apply_with_results, schema
        )


def _compress_runs(values: np.ndarray, offsets: Sequence[int]) -> list[bytes]:
    """Compress each run of 64-bit integers one byte plane at a time, so unused high bits take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1)
    planes = values.view(np.uint8).reshape(-1, 8).T.copy()
    runs = []
    for start, stop in pairwise(map(int, offsets)):
        frame = compressor.compressobj(size=8 * (stop - start))
        parts = [
            frame.compress(plane[start:stop])
            + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        runs.append(b"".join(parts) + frame.flush())
    return runs


def _decompress_run(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.uint64)
        .ravel()
    )


def _decompress_runs(runs: Sequence[bytes]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *map(_decompress_run, runs)])
