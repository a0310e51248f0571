"""A large read-only string index, stored as sorted 64-bit digests in memory-mapped files that tasks probe directly."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import expand_runs
from marketlens.llm.task_files import to_absolute_location, to_local_path, new_file

ENTRIES_PER_FILE = 2_000_000

# Must match the seed of Spark's xxhash64, which computes the stored digests.
_SEED = 42


@dataclass(frozen=True)
class DigestIndex:
    """Maps strings to boolean flags. Entries are sharded by digest modulo the file count, and sorted by digest.

    Workers on the same host share the mapped pages, and pages are loaded only when a probe accesses them. Every digest
    match is verified against the stored string, so hash collisions never cause an incorrect result.
    """

    folder: str
    files: tuple[str | None, ...]
    digest_bits: int
    copied: bool

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        folder: str,
        entries_per_file: int = ENTRIES_PER_FILE,
        digest_bits: int = 64,
        copy_to_executors: bool = False,
    ) -> Self:
        """Build the index on the executors from `entry` and `flag` columns, combining duplicates' flags with OR.

        Remote files cannot be memory-mapped, so if `folder` is remote, Spark copies them to each executor once.
        """
        folder = to_absolute_location(folder)
        n_files = max(1, math.ceil(entries.count() / entries_per_file))

        def write_shard(shard: pa.Table) -> pa.Table:
            table = (
                shard.select(["digest", "entry", "flag"])
                .sort_by("digest")
                .combine_chunks()
            )
            with new_file(folder, ".arrow") as (name, stream), pa.ipc.new_file(
                stream, table.schema
            ) as writer:
                writer.write_table(table)
            return pa.table({"number": shard["number"][:1], "name": [name]})

        manifest_df = (
            entries.dropna()
            .groupBy("entry")
            .agg(F.max("flag").alias("flag"))
            .withColumn("digest", F.shiftright(F.xxhash64("entry"), 64 - digest_bits))
            .withColumn("number", F.pmod("digest", F.lit(n_files)))
            .groupBy("number")
            .applyInArrow(write_shard, "number long, name string")
        )
        file_names = dict(manifest_df.collect())
        should_copy = copy_to_executors or not to_local_path(folder)
        for name in file_names.values() if should_copy else ():
            entries.sparkSession.sparkContext.addFile(f"{folder}/{name}")
        return cls(
            folder, tuple(map(file_names.get, range(n_files))), digest_bits, should_copy
        )

    def probe(self, strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return two boolean arrays: whether each string is in the index, and whether its flag is set."""
        digests = np.fromiter(
            (xxhash.xxh64_intdigest(text.encode(), _SEED) for text in strings),
            np.uint64,
        )
        digests = digests.view(np.int64) >> (64 - self.digest_bits)
        shard_ids = digests % len(self.files)
        queries = pa.array(strings, pa.large_string())
        found = np.zeros(len(strings), bool)
        flags = np.zeros(len(strings), bool)
        for shard_id in np.unique(shard_ids):
            if not (name := self.files[shard_id]):
                continue
            with pa.memory_map(
                SparkFiles.get(name) if self.copied else f"{self.folder}/{name}"
            ) as mapped_file:
                shard = pa.ipc.open_file(mapped_file).get_batch(0)
                keys, query_rows = shard["digest"].to_numpy(), np.flatnonzero(
                    shard_ids == shard_id
                )
                starts = np.searchsorted(keys, digests[query_rows])
                run_ids, offsets = expand_runs(
                    np.searchsorted(keys, digests[query_rows], "right") - starts
                )
                query_rows, shard_rows = query_rows[run_ids], starts[run_ids] + offsets
                is_match = pc.equal(
                    shard["entry"].take(shard_rows), queries.take(query_rows)
                ).to_numpy(zero_copy_only=False)
                found[query_rows[is_match]] = True
                flags[query_rows[is_match]] = (
                    shard["flag"]
                    .take(shard_rows[is_match])
                    .to_numpy(zero_copy_only=False)
                )
        return found, flags
