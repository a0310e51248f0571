"""Validate rows against the constraints declared in the table schemas."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import union_all
from marketlens.sources.schemas import COMMERCE_TABLES, TableSpec
from marketlens.sources.tables import Tables

REJECTION_REASONS_COLUMN = "rejection_reasons"


class PrimaryKeyError(ValueError):
    """Raised when a primary key has duplicate values."""


class RowConstraint(NamedTuple):
    """A row-level constraint. `broken` is the SQL predicate that is true when a row violates it."""

    column: str
    name: str
    broken: str


def get_row_constraints(spec: TableSpec) -> list[RowConstraint]:
    """Return the table's 'required' and 'length' constraints. Length is measured in code points."""
    constraints = []
    for field in spec.fields:
        if field.required:
            constraints.append(
                RowConstraint(field.name, "required", f"{field.name} IS NULL")
            )
        if field.max_length is not None:
            constraints.append(
                RowConstraint(
                    field.name, "length", f"length({field.name}) > {field.max_length}"
                )
            )
    return constraints


def with_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill nulls with the default values declared in `spec`."""
    defaults = {
        field.name: field.default for field in spec.fields if field.default is not None
    }
    return df.fillna(defaults) if defaults else df


def with_rejection_reasons(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply defaults and add `rejection_reasons`, which lists the violated row constraints or is null if valid."""
    reasons = [
        F.when(F.expr(rule.broken), f"{rule.column}: {rule.name}")
        for rule in get_row_constraints(spec)
    ]
    return with_defaults(df, spec).withColumn(
        REJECTION_REASONS_COLUMN, F.nullif(F.concat_ws("; ", *reasons), F.lit(""))
    )


def _count_rows_by_key(df: DataFrame, column: str) -> DataFrame:
    return (
        df.where(F.isnotnull(column)).groupBy(column).agg(F.count("*").alias("n_rows"))
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated values of `key` with their row count `n_rows`."""
    return _count_rows_by_key(df, key).where(F.col("n_rows") > 1)


def require_unique(df: DataFrame, key: str, context: str) -> None:
    """Raise `PrimaryKeyError` with a few example values if `key` has duplicates."""
    if examples := find_duplicate_keys(df, key).orderBy(key).take(3):
        raise PrimaryKeyError(
            f"{context} repeats values of {key}, such as {[row[key] for row in examples]}"
        )


def find_orphan_keys(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the `key` values missing from `parent_df`, with `n_rows`. Aggregates first to avoid a skewed join."""
    return _count_rows_by_key(df, key).join(
        parent_df.select(key).distinct(), key, "left_anti"
    )


def count_violations(tables: Tables) -> DataFrame:
    """Count the raw rows that violate each declared constraint, with one row per table, column and rule."""
    return union_all(_count_table_violations(tables, spec) for spec in COMMERCE_TABLES)


def _count_table_violations(tables: Tables, spec: TableSpec) -> DataFrame:
    df = with_defaults(tables[spec.name], spec)
    counts_sql = ", ".join(
        f"('{rule.column}', '{rule.name}', count_if({rule.broken}))"
        for rule in get_row_constraints(spec)
    )
    violations = df.selectExpr(f"array({counts_sql}) AS counts").selectExpr(
        "inline(counts)"
    )

    def sum_key_violations(key_counts: DataFrame, column: str, rule: str) -> DataFrame:
        return key_counts.agg(F.lit(column), F.lit(rule), F.zeroifnull(F.sum("n_rows")))

    if key := spec.primary_key:
        violations = violations.union(
            sum_key_violations(find_duplicate_keys(df, key), key, "primary_key")
        )
    for field in spec.fields:
        if field.parent:
            orphan_keys = find_orphan_keys(df, tables[field.parent], field.name)
            violations = violations.union(
                sum_key_violations(orphan_keys, field.name, "foreign_key")
            )
    return violations.select(F.lit(spec.name), "*").toDF(
        "table_name", "column_name", "rule", "violations"
    )
