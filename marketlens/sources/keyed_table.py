"""A Parquet table that supports upserts by primary key."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.runtime import create_local_df
from marketlens.sources.files import FileSystem, escape_glob
from marketlens.sources.parquet_files import store_table, write_table


class KeyedTable:
    """A merge-on-read table stored as a base plus versioned change sets. Reads return the latest version of each key.

    An upsert writes only its own rows, so its cost does not grow with the table. A version is committed once its
    directory is complete: an interrupted write leaves the table unchanged, and rewriting a version overwrites it.
    Concurrent writers are not supported.

    Every `compact_every` versions, if the change sets total at least a quarter of the base size, the table is
    compacted into a snapshot that becomes the new base. Older directories are never read again and can be left to
    the storage's lifecycle rules.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = 20,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every
        self._files = FileSystem(spark)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        active_dirs = self._layers()
        if len(active_dirs) <= 1:
            return self._scan(active_dirs).drop("version")
        base_df = self._scan(active_dirs[:1])
        delta_df = self._scan(active_dirs[1:])
        unchanged_df = base_df.join(delta_df, self.keys, "left_anti").select(
            *self.schema.names
        )
        if len(active_dirs) > 2:
            values = F.struct(
                *[name for name in self.schema.names if name not in self.keys]
            )
            delta_df = (
                delta_df.groupBy(*self.keys)
                .agg(F.max_by(values, "version").alias("row"))
                .select("*", "row.*")
            )
        return unchanged_df.union(delta_df.select(*self.schema.names))

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert `df`, which must have one row per key, and return the written rows.

        Streaming jobs pass their batch ID as `version`, which defaults to the next available version.
        """
        if version is None:
            version = max(map(_parse_version, self._layers()), default=-1) + 1
        written_df = store_table(
            df.select(*self.schema.names), f"{self.path}/changes/version={version}"
        )
        if (version + 1) % self.compact_every == 0:
            base_bytes, *delta_bytes = map(self._files.size, self._layers())
            if 4 * sum(delta_bytes) >= base_bytes:
                write_table(
                    self.read().sortWithinPartitions(*self.keys),
                    f"{self.path}/snapshots/version={version}",
                )
        return written_df

    def _layers(self) -> list[str]:
        """List the active directories, oldest first: the latest snapshot, if any, and all later change sets."""
        snapshot_dirs = filter(
            self._files.is_complete, reversed(self._versions("snapshots"))
        )
        base_dirs = list(islice(snapshot_dirs, 1))
        snapshot_version = _parse_version(base_dirs[0]) if base_dirs else -1
        delta_dirs = [
            folder
            for folder in self._versions("changes")
            if _parse_version(folder) > snapshot_version
        ]
        return [*base_dirs, *filter(self._files.is_complete, delta_dirs)]

    def _versions(self, subdir: str) -> list[str]:
        """List the version directories in order with a single listing, without descending into superseded ones."""
        return sorted(
            self._files.glob(f"{self.path}/{subdir}", "version=*"), key=_parse_version
        )

    def _scan(self, version_dirs: Sequence[str]) -> DataFrame:
        """Read version directories that share a parent, including the `version` partition column."""
        schema = StructType([*self.schema, StructField("version", LongType())])
        if not version_dirs:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", version_dirs[0].rpartition("/")[0]
        )
        return reader.parquet(*map(escape_glob, version_dirs))


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("=")[2])
