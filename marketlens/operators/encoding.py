"""One-hot encoding. Fitted levels are a DataFrame, so they can be persisted and applied to new data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.columns import melt, quoted_col
from marketlens.operators.joins import lookup_join
from marketlens.operators.ranking import with_row_number
from marketlens.runtime import create_local_df

NULL_LEVEL = "nan"


def fit_category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per indicator with its source `column`, `level`, `feature` name and zero-based `level_no`.

    Each column's levels are sorted in code point order, followed by an indicator for null.
    """
    observed_levels = melt(df, columns, "string").toDF("column", "level")
    null_levels = create_local_df(
        df.sparkSession,
        [(name, None) for name in columns],
        "column string, level string",
    )
    order = [
        F.array_position(F.lit(list(columns)), F.col("column")),
        F.asc_nulls_last("level"),
    ]
    return with_row_number(
        observed_levels.union(null_levels).distinct(), [], order, "level_no"
    ).select(
        "column",
        "level",
        F.concat_ws("_", "column", F.coalesce("level", F.lit(NULL_LEVEL))).alias(
            "feature"
        ),
        (F.col("level_no") - 1).cast("int").alias("level_no"),
    )


def build_sparse_features(
    df: DataFrame,
    keep: Sequence[str],
    numeric: Sequence[str],
    categorical: Sequence[str],
    levels: DataFrame,
) -> DataFrame:
    """Build a sparse feature matrix as (`feature_index`, `feature`, `value`) rows, retaining the `keep` columns.

    Numeric features are indexed first, followed by the indicators in `levels`. Zero-valued indicators and values
    missing from `levels` produce no row. This long format scales to any number of levels.
    """
    index = F.array_position(F.lit(list(numeric)), F.col("feature")).cast("int") - 1
    numeric_df = melt(df, numeric, "double", keep).select(
        *keep, index.alias("feature_index"), "feature", "value"
    )

    # A struct join key makes the join null-safe, so null levels match their indicator.
    categorical_df = melt(df, categorical, "string", keep).toDF(
        *keep, "column", "level"
    )
    join_key = F.struct("column", "level").alias("_level")
    matched_df = lookup_join(
        categorical_df.select(*keep, join_key),
        levels.select(join_key, "feature", "level_no"),
        "_level",
        "inner",
    )
    return numeric_df.union(
        matched_df.select(
            *keep, F.col("level_no") + len(numeric), "feature", F.lit(1.0)
        )
    )


def one_hot_encode(
    df: DataFrame, levels: DataFrame, max_columns: int = 1000
) -> DataFrame:
    """Replace the encoded columns with one 0/1 column per level. Raise `ValueError` above `max_columns` levels."""
    rows = levels.orderBy("level_no").limit(max_columns + 1).collect()
    if len(rows) > max_columns:
        raise ValueError(
            f"more than {max_columns} levels; raise max_columns or use sparse_features"
        )
    indicators = [
        quoted_col(row.column)
        .cast("string")
        .eqNullSafe(row.level)
        .cast("int")
        .alias(row.feature)
        for row in rows
    ]
    return df.select("*", *indicators).drop(*{row.column for row in rows})
