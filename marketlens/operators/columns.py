"""Helpers for cleaning column names, types and missing values."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from marketlens.functions.numbers import nan_to_null


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, treating special characters literally."""
    return F.col(quote_identifier(name))


def without_nan(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null in `columns` (default: all), so that missing values are always null."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {
            name: nan_to_null(quoted_col(name))
            for name in float_columns
            if columns is None or name in columns
        }
    )


def normalize_column_names(names: Sequence[str]) -> list[str]:
    """Trim and lowercase names and replace spaces with underscores. Raise `ValueError` if the results collide."""
    normalized = [name.strip().lower().replace(" ", "_") for name in names]
    collisions = sorted(
        name for name, count in Counter(normalized).items() if count > 1
    )
    if collisions:
        raise ValueError(f"column names collide after tidying: {collisions}")
    return normalized


def get_categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def fill_missing(
    df: DataFrame, value: object = 0, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace null and NaN in `columns` (default: all) with `value` cast to each column's type.

    Unlike `fillna`, this does not silently skip a column whose type differs from that of `value`.
    """
    fields = [df.schema[name] for name in (df.columns if columns is None else columns)]
    fill_exprs = {
        field.name: F.coalesce(
            quoted_col(field.name), F.lit(value).cast(field.dataType)
        )
        for field in fields
    }
    return without_nan(df, columns).withColumns(fill_exprs)


def melt(
    df: DataFrame, features: Sequence[str], as_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into (`feature`, `value`) rows, so that a single aggregation covers them all."""
    value_columns = [quoted_col(name).cast(as_type).alias(name) for name in features]
    return df.unpivot(list(keep), value_columns, "feature", "value")
