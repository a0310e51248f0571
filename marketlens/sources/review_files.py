"""Readers for competitor reviews: one `<category>.csv` per category, with an unnamed index, score and comment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.runtime import create_local_df
from marketlens.sources.csv_files import read_csv, materialize_csv
from marketlens.sources.files import FileSystem, decode_uri_part
from marketlens.sources.json_files import read_manifest
from marketlens.sources.schemas import EXTERNAL_REVIEWS

FILE_SCHEMA = StructType(
    [field for field in EXTERNAL_REVIEWS.schema if field.name != "category"]
)


def read_review_files(
    spark: SparkSession, folder: str, categories: list[str] | None = None
) -> DataFrame:
    """Read the files for `categories`, or all CSV files in `folder` by default, as the `external_reviews` table."""
    fs = FileSystem(spark)
    if categories is None:
        paths = fs.glob(folder, "*.csv")
    else:
        paths = [f"{folder}/{category}.csv" for category in categories]
        if missing_paths := [path for path in paths if not fs.exists(path)]:
            raise FileNotFoundError(f"listed review files are missing: {missing_paths}")

    reviews_df = read_csv(
        spark, paths, FILE_SCHEMA, renames={"": "row_index"}, path_column="uri"
    )
    category_pattern = (
        rf"^[^:]+:(?://[^/]*)?+(?:/[^/]+){{{fs.depth(folder)}}}/([^/]+)\.csv"
    )
    category = decode_uri_part(F.regexp_extract("uri", category_pattern, 1))
    return reviews_df.select(category.alias("category"), *FILE_SCHEMA.names)


def combine_review_files(
    spark: SparkSession, folder: str, output_path: str
) -> DataFrame:
    """Combine all review CSV files in `folder` into one CSV output and return a DataFrame that reads it back."""
    return materialize_csv(
        read_review_files(spark, folder).drop("category"), output_path
    )


def read_manifest_reviews(
    spark: SparkSession, folder: str, manifest_path: str
) -> DataFrame:
    """Read the reviews for the manifest's categories, renaming columns to match the marketplace's own reviews."""
    manifest_df = read_manifest(spark, manifest_path)
    url_by_category = dict(manifest_df.collect())
    return (
        read_review_files(spark, folder, list(url_by_category))
        .join(
            create_local_df(spark, url_by_category.items(), manifest_df.schema),
            "category",
            "left",
        )
        .select(
            "category",
            "category_url",
            F.col("score").alias("review_score"),
            F.col("comment").alias("review_comment_message"),
        )
    )
