"""Value mapping with small lookup dictionaries."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_values(value: Column, mapping: Mapping, strict: bool = False) -> Column:
    """Look up `value` in `mapping`. Unmapped values become null, or fail the job if `strict`. Nulls stay null."""
    mapped = F.when(value.isNull(), None)
    for old_value, new_value in mapping.items():
        mapped = mapped.when(value == old_value, new_value)
    if strict:
        return mapped.otherwise(
            F.raise_error(F.concat(F.lit("no label for value "), value.cast("string")))
        )
    return mapped


def binary_target(value: Column, positive_class: object) -> Column:
    """Return 1 where `value` equals the positive class and 0 otherwise, including for nulls."""
    return value.eqNullSafe(positive_class).cast("int")
