"""Read and convert files saved by earlier harvests. Each contains one category's review payloads as a JSON array."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.harvest.payloads import parse_review_array
from marketlens.runtime import materialize, create_local_df
from marketlens.sources.csv_files import materialize_csv_per_category
from marketlens.sources.files import FileSystem, decode_uri_part, escape_glob
from marketlens.sources.parquet_files import store_table

log = logging.getLogger(__name__)


def read_payload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `<category>.json` files as the `payload_files` table, with a 0-based `file_id` in name order."""
    fs = FileSystem(spark)
    paths_by_name = {
        path.rpartition("/")[2]: fs.readable(path) for path in fs.glob(folder, "*.json")
    }
    rows = [
        (file_id, name.removesuffix(".json"), path.rpartition("/")[2])
        for file_id, (name, path) in enumerate(paths_by_name.items())
    ]
    files_df = create_local_df(
        spark, rows, "file_id bigint, category string, file string"
    )
    if not paths_by_name:
        return files_df.withColumnRenamed("file", "body")
    raw_df = spark.read.text(
        [escape_glob(path) for path in paths_by_name.values()], wholetext=True
    )
    bodies_df = raw_df.select(
        decode_uri_part(F.col("_metadata.file_name")).alias("file"),
        F.col("value").alias("body"),
    )
    return files_df.join(bodies_df, "file", "left").drop("file")


def convert_payload_files(files_df: DataFrame, output: str) -> DataFrame:
    """Convert each array element to a review row, write the rows as CSV and return them as read back.

    Overwrites `<output>/reviews`, which has one `name=<category>` subfolder per category, and
    `<output>/unreadable.parquet`, which lists the files that are not exactly one JSON array. Those files produce no
    reviews and do not fail the job. Each array must be parsed by a single task, but the reviews of a large file or
    category are written in parallel.
    """
    parsed_df = materialize(
        files_df.select(
            "file_id", "category", parse_review_array(F.col("body")).alias("reviews")
        )
    )
    unreadable_df = store_table(
        parsed_df.where(F.isnull("reviews")).drop("reviews"),
        f"{output}/unreadable.parquet",
    )
    if n_unreadable := unreadable_df.count():
        log.warning(
            "%d files are not one JSON array; they are listed in %s/unreadable.parquet",
            n_unreadable,
            output,
        )
    exploded_df = parsed_df.select(
        "file_id", "category", F.posexplode("reviews").alias("row_index", "review")
    )
    reviews_df = exploded_df.select(
        "file_id", "category", F.col("row_index").cast("bigint"), "review.*"
    )
    return materialize_csv_per_category(
        reviews_df.hint("rebalance", "category"), f"{output}/reviews"
    )
