"""Streaming sources and sinks that can restart from a checkpoint without losing or duplicating rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketlens.sources.tables import Tables


def read_table_streams(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> Tables:
    """Read each table, with its declared schema, as a stream of the files arriving in `<folder>/<name>.parquet/`."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return Tables(
        spark,
        lambda spec: spark.readStream.schema(spec.schema)
        .options(**options)
        .parquet(f"{folder}/{spec.name}.parquet"),
    )


def _create_stream_writer(
    df: DataFrame, output: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", f"{output}/checkpoint").trigger(
        **trigger
    )


def start_append_stream(
    df: DataFrame, output: str, interval: str | None, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append to the Parquet table `<output>/rows`. The sink's metadata log hides files from uncommitted batches."""
    return (
        _create_stream_writer(df, output, interval)
        .partitionBy(*partition_by)
        .format("parquet")
        .start(f"{output}/rows")
    )


def start_update_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's updated rows and batch ID to `process_batch`, which must be idempotent."""
    return (
        _create_stream_writer(df, output, interval)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )
