"""Shared test helpers."""

import contextlib
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.sources.schemas import TABLE_SPECS

# Synthetic strings that tend to break readers, writers and tokenisers.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "  padded  ",
    "null",
    "NA",
    '"',
    '""',
    'said "no", twice',
    "back\\slash\\",
    '\\"',
    "line\nfeed",
    "carriage\rreturn",
    "both\r\nends\r\n",
    "\ttab",
    "#hash",
    "na\N{COMBINING TILDE}o decomposto",
    "não\N{NO-BREAK SPACE}quebra \U0001f621 fim",
    "R$ ٣,٥ em 01/02/٢٠١٧",
    "ÓTIMAS CAIXINHAS " * 1200,
]

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write rows to a single Parquet file with the schema of `table`. Missing columns are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SPECS[table].schema)),
        path,
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name in TABLE_SPECS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_duckdb_query(
    folder: str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in `folder` and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SPECS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(sql)
        spark_types = [
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def query_rows(folder: str, sql: str) -> list[tuple]:
    return run_duckdb_query(folder, sql)[1]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same multiset of rows, within floating-point tolerance."""
    left, right = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(left, right)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert (
        len(left) == len(right) and not mismatches
    ), f"{len(left)} rows against {len(right)}: {mismatches[:3]}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that `df` has the same column names, column types and rows as a DuckDB query result."""
    expected_dtypes, expected_rows = run_duckdb_query(folder, sql)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} against {expected_dtypes}"
    assert_same_rows(df, expected_rows)


@contextlib.contextmanager
def settings(spark: SparkSession, changes: dict) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
