"""CSV reader that infers the schema, normalizes column names and downcasts numeric columns where values allow."""

from collections.abc import Mapping, Sequence
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.functions.numbers import is_finite
from marketlens.operators.columns import quoted_col, normalize_column_names
from marketlens.sources.csv_files import CsvFormat, read_csv, read_header
from marketlens.sources.files import FileSystem

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
NUMERIC_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


class InferredType(IntEnum):
    """Column types that can be inferred, ordered from narrowest to widest."""

    INT = 1
    BIGINT = 2
    FLOAT = 3
    DOUBLE = 4
    STRING = 5


def read_compact_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    sample_rows: int = 50,
    csv_format: CsvFormat = CsvFormat(),
    default_types: Mapping[str, InferredType] | None = None,
) -> DataFrame:
    """Read a CSV with inferred types, selecting `columns` by normalized name (all columns by default).

    Initial types (32-bit integer, 32-bit float or string) are inferred from the first `sample_rows` rows. One full
    scan then widens any column whose values do not fit to a 64-bit type or string, so no value becomes null or
    overflows. Columns that are empty in the sample are inferred from the full scan. Columns that are entirely
    empty use their entry in `default_types`, falling back to string.
    """
    header = read_header(FileSystem(spark), path, csv_format)
    if header is None:
        raise ValueError(f"{path} has no header")
    column_names = normalize_column_names(header.names)
    if missing_columns := [name for name in columns or () if name not in column_names]:
        raise ValueError(f"{path} has no columns {missing_columns}")

    string_schema = StructType(
        [StructField(name, StringType()) for name in columns or column_names]
    )
    raw_df = read_csv(
        spark,
        path,
        string_schema,
        csv_format,
        renames=dict(zip(header.names, column_names)),
    )
    sample_types = _infer_column_types(raw_df.limit(sample_rows))
    required_types = _infer_column_types(raw_df)
    defaults = dict.fromkeys(raw_df.columns, InferredType.STRING) | dict(
        default_types or {}
    )
    dtypes = {
        name: _resolve_type(sample_types[name], required_types[name] or defaults[name])
        for name in raw_df.columns
    }
    return raw_df.select(
        *[
            quoted_col(name).try_cast(dtype.name).alias(name)
            for name, dtype in dtypes.items()
        ]
    )


def _infer_value_type(value: Column) -> Column:
    integer_type = (
        F.when(value.try_cast("int").isNotNull(), InferredType.INT.value)
        .when(value.try_cast("bigint").isNotNull(), InferredType.BIGINT.value)
        .otherwise(InferredType.STRING.value)
    )
    float_type = (
        F.when(is_finite(value.try_cast("float")), InferredType.FLOAT.value)
        .when(is_finite(value.try_cast("double")), InferredType.DOUBLE.value)
        .otherwise(InferredType.STRING.value)
    )
    numeric_type = F.when(value.rlike(INTEGER_PATTERN), integer_type).when(
        value.rlike(NUMERIC_PATTERN), float_type
    )
    return numeric_type.when(value != "", InferredType.STRING.value)


def _infer_column_types(raw_df: DataFrame) -> dict[str, InferredType | None]:
    """Return the narrowest type that fits all values of each column, or None for an empty column."""
    max_type_codes = raw_df.agg(
        *[F.max(_infer_value_type(quoted_col(name))) for name in raw_df.columns]
    ).first()
    return {
        name: type_code and InferredType(type_code)
        for name, type_code in zip(raw_df.columns, max_type_codes)
    }


def _resolve_type(
    sample_type: InferredType | None, required_type: InferredType
) -> InferredType:
    """Return `required_type`, promoting FLOAT to DOUBLE for columns sampled as integers to avoid precision loss."""
    return (
        InferredType.DOUBLE
        if required_type is InferredType.FLOAT
        and sample_type in (InferredType.INT, InferredType.BIGINT)
        else required_type
    )
