"""Helpers for writing Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketlens.sources.files import escape_glob, create_overwrite_writer


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Overwrite the Parquet table at `path`. `compression` defaults to the session's codec."""
    create_overwrite_writer(frame, path, partition_by).parquet(
        path, compression=compression
    )


def store_table(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    write_table(frame, path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))
