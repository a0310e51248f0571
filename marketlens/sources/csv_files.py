"""Lossless CSV I/O that preserves line breaks, quotes, surrounding whitespace, and empty strings as distinct from null.

Fields are quoted with double quotes and embedded quotes are doubled. Null is an empty field; an empty string is `""`.
A path refers to a single file or to a directory of part files that share a header.
"""

import csv
import io
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.operators.columns import quoted_col
from marketlens.operators.joins import union_all
from marketlens.runtime import parallel_map, create_local_df
from marketlens.sources.files import FileSystem, escape_glob, create_overwrite_writer
from marketlens.sources.parquet_files import store_table

_INITIAL_READ_BYTES = 1 << 12
_ASCII_COMPATIBLE_ENCODINGS = ("UTF-8", "US-ASCII", "ISO-8859-1")
_COMMON_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options.

    A file with multiline records is not splittable, so a single task reads all of it. If `multi_line` is None, a quick
    scan of each table's files detects whether they contain such records.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    multi_line: bool | None = None


# Each part file from `write_csv` was written by a single task, so a single task can read it.
_OUTPUT_CSV_FORMAT = CsvFormat(multi_line=True)


class CsvHeader(NamedTuple):
    """The column names and line terminator of a CSV file."""

    names: tuple[str, ...]
    line_end: str


def read_header(fs: FileSystem, path: str, csv_format: CsvFormat) -> CsvHeader | None:
    """Read the full header record of `path`, stripping any byte-order mark. Return None if there is no data."""
    n_bytes = _INITIAL_READ_BYTES
    while True:
        head = fs.head(path, n_bytes)
        text = head.decode(csv_format.encoding, "replace").removeprefix(
            "\N{BYTE ORDER MARK}"
        )
        if not text:
            return None
        buffer = io.StringIO(text, newline="")
        names = next(csv.reader(buffer, delimiter=csv_format.separator))
        if len(head) < n_bytes or buffer.tell() < len(text):
            return CsvHeader(
                tuple(names),
                "\r\n" if text.endswith("\r\n", 0, buffer.tell()) else "\n",
            )
        n_bytes *= 4


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    csv_format: CsvFormat = CsvFormat(),
    renames: Mapping[str, str] | None = None,
    path_column: str | None = None,
) -> DataFrame:
    """Read CSV files into one DataFrame with `schema`, matching columns by header name after applying `renames`.

    Columns missing from a file are filled with null, and a value that cannot be parsed as its type fails the job.
    If set, `path_column` names an extra column holding the URI of each row's source file.
    """
    fs = FileSystem(spark)
    paths = [paths] if isinstance(paths, str) else paths
    scan = partial(
        _scan,
        spark,
        schema=schema,
        csv_format=csv_format,
        renames=renames or {},
        path_column=path_column,
    )
    dfs, paths_by_header = [], defaultdict(list)
    for path, header in zip(
        paths,
        parallel_map(spark, lambda path: read_header(fs, path, csv_format), paths),
    ):
        if header is None:
            continue
        if (readable_path := fs.readable(path)) == path:
            paths_by_header[header].append(escape_glob(path))
        else:
            copy_df = scan([escape_glob(readable_path)], header)
            dfs.append(
                copy_df.withColumn(path_column, F.lit(fs.uri(path)))
                if path_column
                else copy_df
            )
    dfs += [
        scan(group_paths, header) for header, group_paths in paths_by_header.items()
    ]

    extra_fields = [StructField(path_column, StringType())] if path_column else []
    return union_all(
        dfs or [create_local_df(spark, [], StructType([*schema, *extra_fields]))]
    )


def _may_have_multiline_records(
    spark: SparkSession, paths: list[str], header: CsvHeader, csv_format: CsvFormat
) -> bool:
    """Return whether any line may be an incomplete record. Unlike multiline parsing, this scan is splittable."""
    if csv_format.multi_line is not None:
        return csv_format.multi_line
    # Other encodings cannot be split into lines at the byte level, and Spark drops whitespace-only lines.
    is_ascii_compatible = (
        csv_format.encoding.upper() in _ASCII_COMPATIBLE_ENCODINGS
        and csv_format.separator.isascii()
    )
    if not is_ascii_compatible or len(header.names) < 2:
        return True
    sep_pattern = rf"\x{ord(csv_format.separator):02x}"
    field_pattern = rf'(?:"(?:[^"]++|"")*+"|[^"{sep_pattern}]*+)'
    line = F.col("value")
    is_partial_record = line.contains('"') & ~line.rlike(
        rf"\A{field_pattern}(?:{sep_pattern}{field_pattern})*+\z"
    )
    lines_df = spark.read.text(paths, lineSep=header.line_end)
    return not lines_df.where(
        is_partial_record | line.rlike(r"\A[\x00-\x20]++\z")
    ).isEmpty()


def _scan(
    spark: SparkSession,
    paths: list[str],
    header: CsvHeader,
    schema: StructType,
    csv_format: CsvFormat,
    renames: Mapping[str, str],
    path_column: str | None,
) -> DataFrame:
    column_types = {field.name: field.dataType for field in schema}
    # Spark reads `""` as null unless `nullValue` is set to something else. An empty field is still read as null.
    null_sentinel = uuid.uuid4().hex
    source_names = {
        renames.get(name, name): name or null_sentinel for name in header.names
    }
    if len(source_names) < len(header.names):
        raise ValueError(f"{paths[0]} repeats a column name")
    df = spark.read.options(**_COMMON_CSV_OPTIONS).csv(
        paths,
        StructType(
            [
                StructField(source, column_types.get(name, StringType()))
                for name, source in source_names.items()
            ]
        ),
        # Have Spark validate the header of every part file, which is only possible if all columns are named.
        enforceSchema=not all(header.names),
        sep=csv_format.separator,
        encoding=csv_format.encoding,
        multiLine=_may_have_multiline_records(spark, paths, header, csv_format),
        maxColumns=max(20_480, len(header.names)),
        # With line separator auto-detection, the parser would normalize line breaks inside quoted values.
        lineSep=header.line_end,
        charToEscapeQuoteEscaping='"',
        nullValue=null_sentinel,
        mode="FAILFAST",
    )
    columns = [
        (
            quoted_col(source_names[name])
            if name in source_names
            else F.lit(None).cast(data_type)
        ).alias(name)
        for name, data_type in column_types.items()
    ]
    if path_column:
        columns.append(F.col("_metadata.file_path").alias(path_column))
    return df.select(*columns)


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), append: bool = False
) -> None:
    """Write a directory of UTF-8 part files, each with a header. Overwrite existing output unless `append` is set."""
    writer = create_overwrite_writer(df, path, partition_by).mode(
        "append" if append else "overwrite"
    )
    writer.options(
        **_COMMON_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path, lineSep="\n")


def materialize_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV output at `path` and return a DataFrame that reads it back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema, _OUTPUT_CSV_FORMAT)


def materialize_csv_per_category(df: DataFrame, path: str) -> DataFrame:
    """Like `materialize_csv`, but partitioned as `name=<category>`. The files retain the `category` column."""
    write_csv(df.withColumn("name", F.col("category")), path, partition_by=["name"])
    return read_csv_per_category(df.sparkSession, path, df.schema)


def read_csv_per_category(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the output of `materialize_csv_per_category`."""
    return read_csv(
        spark, FileSystem(spark).glob(path, "name=*"), schema, _OUTPUT_CSV_FORMAT
    )


def ingest_csv(
    spark: SparkSession, path: str, schema: StructType, output_path: str
) -> DataFrame:
    """Convert a CSV to a typed Parquet table, which downstream jobs can split and prune, and return that table."""
    return store_table(read_csv(spark, path, schema), output_path)
