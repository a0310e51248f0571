"""Uniform access to the marketplace input tables in Parquet, CSV or a relational database."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.csv_files import CsvFormat, read_csv
from marketlens.sources.database import Database
from marketlens.sources.schemas import TABLE_SPECS, TableSpec


class Tables:
    """Exposes each table in `TABLE_SPECS` by name, as an attribute or item. Tables are loaded lazily on access."""

    def __init__(
        self, spark: SparkSession, load_table: Callable[[TableSpec], DataFrame]
    ):
        self.spark = spark
        self._open_table = load_table

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Self:
        """Read tables from `<name>.parquet` files or directories. This is also the warehouse layout."""
        return cls(
            spark,
            lambda spec: spark.read.schema(spec.schema)
            .parquet(f"{folder}/{spec.name}.parquet")
            .to(spec.schema),
        )

    @classmethod
    def from_csv(
        cls, spark: SparkSession, folder: str, csv_format: CsvFormat = CsvFormat()
    ) -> Self:
        """Read tables from `<name>.csv` files or directories."""
        return cls(
            spark,
            lambda spec: read_csv(
                spark, f"{folder}/{spec.name}.csv", spec.schema, csv_format
            ),
        )

    @classmethod
    def from_database(cls, spark: SparkSession, database: Database) -> Self:
        """Read tables by name from a relational database."""
        return cls(spark, lambda spec: database.read(spark, spec.name, spec.schema))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(TABLE_SPECS[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SPECS:
            raise AttributeError(f"there is no table {name!r}")
        return self[name]
