"""Validated, incremental loads into the warehouse's typed Parquet tables."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from marketlens.runtime import parallel_map, create_local_df
from marketlens.sources.files import FileSystem, escape_glob
from marketlens.sources.parquet_files import store_table, write_table
from marketlens.sources.schemas import (
    COMMERCE_TABLES,
    ENRICHED_ORDERS,
    MARKET_ORDERS,
    TABLE_SPECS,
    TableSpec,
)
from marketlens.sources.tables import Tables
from marketlens.warehouse.constraints import (
    REJECTION_REASONS_COLUMN,
    require_unique,
    with_rejection_reasons,
)
from marketlens.warehouse.orders import with_calendar_columns

log = logging.getLogger(__name__)

LOAD_SUMMARY = (
    "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint"
)

_REJECTED = "is_rejected"


class Warehouse:
    """A directory with `<table>.parquet` for accepted rows and `rejected/<table>.parquet` for rejected rows.

    Each load adds one `load_id` partition to both. This makes loads idempotent: a table whose partition is complete is
    skipped, and an incomplete partition is rewritten. Within a load, accepted orders are also partitioned by
    `purchase_year`, so that queries filtering on the year benefit from partition pruning.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = FileSystem(spark)

    def create_tables(self) -> None:
        """Drop the eight commerce tables and their rejected rows, and recreate them empty."""
        empty_tables = [
            (self._accepted_path(spec), _get_output_spec(spec).schema)
            for spec in COMMERCE_TABLES
        ]
        empty_tables += [
            (self._rejected_path(spec), _rejected_schema(spec))
            for spec in COMMERCE_TABLES
        ]
        parallel_map(
            self.spark,
            lambda table: write_table(
                create_local_df(self.spark, [], table[1]), table[0]
            ),
            empty_tables,
        )

    def load(self, raw_tables: Tables, load_id: str) -> DataFrame:
        """Append the eight raw tables and return the number of rows read, loaded and rejected for each.

        A row is rejected if a required value is null or a string exceeds its maximum length. A duplicate primary key,
        within the load or against previous loads, fails that table before anything is written to it.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", load_id):
            raise ValueError(f"load id {load_id!r} is not usable as a folder name")
        with _concurrent_partition_writers(self.spark):
            counts = parallel_map(
                self.spark,
                lambda spec: self._load_table(spec, raw_tables, load_id),
                COMMERCE_TABLES,
            )
        return create_local_df(self.spark, counts, LOAD_SUMMARY)

    def table(self, name: str) -> DataFrame:
        """Read the table's accepted rows from all loads."""
        spec = TABLE_SPECS[name]
        schema = _get_output_spec(spec).schema
        return (
            self.spark.read.schema(schema)
            .parquet(escape_glob(self._accepted_path(spec)))
            .to(schema)
        )

    def rejected(self, name: str) -> DataFrame:
        """Read the table's rejected rows from all loads, with their rejection reasons."""
        spec = TABLE_SPECS[name]
        schema = _rejected_schema(spec)
        return (
            self.spark.read.schema(schema)
            .parquet(escape_glob(self._rejected_path(spec)))
            .to(schema)
        )

    def _load_table(
        self, spec: TableSpec, raw_tables: Tables, load_id: str
    ) -> tuple[str, int, int, int]:
        accepted_path = f"{self._accepted_path(spec)}/load_id={load_id}"
        rejected_path = f"{self._rejected_path(spec)}/load_id={load_id}"
        if self._files.is_complete(accepted_path):
            log.info("%s already holds load %s", spec.name, load_id)
            n_rejected = self._count(rejected_path)
        else:
            with self._files.work_folder(self.folder) as work_dir:
                n_rejected = self._add_rows(
                    spec,
                    raw_tables[spec.name],
                    f"{work_dir}/{spec.name}",
                    accepted_path,
                    rejected_path,
                )
            log.info("loaded %s", spec.name)
        n_loaded = self._count(accepted_path)
        return spec.name, n_loaded + n_rejected, n_loaded, n_rejected

    def _add_rows(
        self,
        spec: TableSpec,
        rows: DataFrame,
        staging_path: str,
        accepted_path: str,
        rejected_path: str,
    ) -> int:
        """Write valid rows to `accepted_path` and invalid rows to `rejected_path`, and return the rejected count."""
        # Read the raw rows once and check keys on the staged copy, so that a failed load is never visible in the table.
        flagged_df = (
            with_rejection_reasons(rows, spec)
            .withColumn(_REJECTED, F.isnotnull(REJECTION_REASONS_COLUMN))
            .drop(REJECTION_REASONS_COLUMN)
        )
        write_table(flagged_df, staging_path, [_REJECTED])
        staged_df = self.spark.read.schema(flagged_df.schema).parquet(
            escape_glob(staging_path)
        )
        accepted_df = staged_df.where(~F.col(_REJECTED)).drop(_REJECTED)
        if spec.primary_key:
            self._check_primary_key(spec, accepted_df)
        # Reasons are recomputed, not staged, so the accepted files match the table schema and can be moved into place.
        rejected_df = store_table(
            with_rejection_reasons(staged_df.where(_REJECTED).drop(_REJECTED), spec),
            rejected_path,
        )
        if spec is MARKET_ORDERS:
            write_table(
                with_calendar_columns(accepted_df), accepted_path, ["purchase_year"]
            )
        elif not self._files.move_output(
            f"{staging_path}/{_REJECTED}=false", accepted_path
        ):
            # Either no rows were accepted, or the partition from an interrupted load must be overwritten.
            write_table(accepted_df, accepted_path)
        return rejected_df.count()

    def _check_primary_key(self, spec: TableSpec, accepted_df: DataFrame) -> None:
        keys = accepted_df.select(spec.primary_key)
        if previous_load_paths := self._files.complete_folders(
            self._accepted_path(spec), "load_id=*"
        ):
            reader = self.spark.read.schema(keys.schema).option(
                "recursiveFileLookup", True
            )
            existing_keys = reader.parquet(*map(escape_glob, previous_load_paths))
            keys = keys.union(existing_keys.join(keys, spec.primary_key, "left_semi"))
        require_unique(keys, spec.primary_key, f"loading {spec.name}")

    def _count(self, path: str) -> int:
        return self.spark.read.schema(StructType()).parquet(escape_glob(path)).count()

    def _accepted_path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def _rejected_path(self, spec: TableSpec) -> str:
        return f"{self.folder}/rejected/{spec.name}.parquet"


@contextmanager
def _concurrent_partition_writers(
    spark: SparkSession, open_files: int = 8
) -> Iterator[None]:
    """Temporarily enable concurrent output writers, so tasks can skip sorting rows by partition before writing."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, max(int(original_value), open_files))
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def _get_output_spec(spec: TableSpec) -> TableSpec:
    return ENRICHED_ORDERS if spec is MARKET_ORDERS else spec


def _rejected_schema(spec: TableSpec) -> StructType:
    return spec.schema.add(REJECTION_REASONS_COLUMN, StringType())
