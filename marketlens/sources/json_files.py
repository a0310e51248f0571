"""Readers for small JSON configuration files: the category manifest and the GeoJSON map of states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object that maps categories to their start URLs as (`category`, `category_url`) rows."""
    entries = F.from_json("value", "map<string, string>", {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(
        F.explode(entries).alias("category", "category_url")
    )


def read_state_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the `state` code and `map_id` of each feature in a GeoJSON FeatureCollection, skipping geometries."""
    schema = "features array<struct<properties: struct<sigla: string, id: bigint>>>"
    collection_df = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    return collection_df.select(
        F.inline("features.properties").alias("state", "map_id")
    )
