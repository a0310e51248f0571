"""File utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from marketlens.runtime import new_scratch_path

SUCCESS_MARKER = "_SUCCESS"

# Spark's readers skip files with these prefixes, even when given their exact path.
_HIDDEN_PREFIXES = ("_", ".")

# Entries that a Spark write creates: part files, checksums, staging directories and partition directories.
_OUTPUT_ENTRY_PATTERN = re.compile(
    r"\.?part-|\._SUCCESS|_temporary|\.spark-staging|\w+="
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def decode_uri_part(uri_part: Column) -> Column:
    """Percent-decode part of a file URI, preserving plus signs instead of converting them to spaces."""
    return F.url_decode(F.replace(uri_part, F.lit("+"), F.lit("%2B")))


class FileSystem:
    """Wrapper around the Hadoop FileSystem operations used by readers and resumable writers."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_complete(self, folder: str) -> bool:
        """Return whether `folder` has a success marker, meaning that a Spark job finished writing it."""
        return self.exists(f"{folder}/{SUCCESS_MARKER}")

    def complete_folders(self, parent_dir: str, pattern: str) -> list[str]:
        """List the directories in `parent_dir` that match `pattern` and have a success marker."""
        return [
            marker.rpartition("/")[0]
            for marker in self.glob(parent_dir, f"{pattern}/{SUCCESS_MARKER}")
        ]

    def require_replaceable(self, path: str) -> None:
        """Raise unless `path` is unused or holds complete or partial Spark output, so a typo cannot delete data."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path) or self.is_complete(path):
            return
        for status in fs.listStatus(hadoop_path):
            if not _OUTPUT_ENTRY_PATTERN.match(name := status.getPath().getName()):
                raise FileExistsError(
                    f"{path} is not an earlier output: replacing it would delete {name!r}"
                )

    @contextmanager
    def work_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a temporary directory in `parent_dir`, hidden from Spark's readers, and delete it on exit."""
        temp_dir = f"{parent_dir}/_temporary-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_dir)
        fs.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            fs.delete(hadoop_path, True)

    def move_output(self, source: str, target: str) -> bool:
        """Move the directory `source` to `target` and mark it complete.

        Return False if `source` is missing, `target` already exists or the rename fails.
        """
        fs, target_path = self._locate(target)
        if fs.exists(target_path) or not self.exists(source):
            return False
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            return False
        # Write the success marker last, because directory renames are not atomic on object stores.
        fs.create(self._path(target_path, SUCCESS_MARKER)).close()
        return True

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute form of `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).depth()

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under `folder` that match `pattern`."""
        fs, glob_path = self._locate(f"{escape_glob(folder)}/{pattern}")
        return sorted(
            status.getPath().toString() for status in fs.globStatus(glob_path) or ()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, as Spark reports it in `_metadata.file_path`."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toString()

    def readable(self, path: str) -> str:
        """Return `path`, or the path of a renamed copy in scratch space if Spark would skip the file as hidden."""
        fs, hadoop_path = self._locate(path)
        if not (
            hadoop_path.getName().startswith(_HIDDEN_PREFIXES)
            and fs.getFileStatus(hadoop_path).isFile()
        ):
            return path
        copy_path = new_scratch_path(self._spark, "copy") + hadoop_path.getName()
        self._hadoop.fs.FileUtil.copy(
            fs, hadoop_path, *self._locate(copy_path), False, self._settings
        )
        return copy_path

    def head(self, path: str, n_bytes: int) -> bytes:
        """Read up to `n_bytes` decompressed bytes from the start of a file, or of a data file in a directory.

        Return empty bytes if there is no data.
        """
        fs, hadoop_path = self._locate(path)
        is_dir = fs.getFileStatus(hadoop_path).isDirectory()
        for status in fs.listStatus(hadoop_path):
            file = status.getPath()
            if (
                status.isFile()
                and status.getLen()
                and not (is_dir and file.getName().startswith(_HIDDEN_PREFIXES))
            ):
                codec = self._hadoop.io.compress.CompressionCodecFactory(
                    self._settings
                ).getCodec(file)
                stream = (
                    codec.createInputStream(fs.open(file)) if codec else fs.open(file)
                )
                try:
                    return bytes(stream.readNBytes(n_bytes))
                finally:
                    stream.close()
        return b""


def create_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Create a writer that overwrites all existing output at `path`, regardless of the session configuration.

    The success marker is written last and tells resumed jobs that the output is complete.
    """
    FileSystem(df.sparkSession).require_replaceable(path)
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        "partitionOverwriteMode": "STATIC",
    }
    return df.write.mode("overwrite").options(**options).partitionBy(*partition_by)
