"""Money, percentage and number formatting expressions. Division by zero returns null, and rounding is half-even."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(22,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, casting to a fixed decimal type so that re-aggregation does not widen it."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, since decimal division would limit the result to a few digits."""
    return F.try_divide(numerator.cast("double"), denominator)


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as an unrounded percentage of `whole`."""
    return ratio(100 * part, whole)


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return `part` as a percentage of `whole`, rounded to two places. Decimal arithmetic keeps rounding ties exact."""
    return F.bround(
        F.try_divide((100 * part).cast("decimal(21,2)"), whole.cast("decimal(19,2)")), 2
    )


def round_float_noise(value: Column) -> Column:
    """Round off floating-point error, so that a value just below an integer is not truncated to the previous one."""
    return F.bround(value, 9)


def is_finite(value: Column) -> Column:
    """Return true for values that are neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), value)


def count_text(count: Column) -> Column:
    """Format an integer with comma thousands separators."""
    return F.format_number(count, 0)


def currency_text(amount: Column) -> Column:
    """Format an amount as currency, e.g. '$1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def percent_text(part: Column, whole: Column) -> Column:
    """Format `part` as a percentage of `whole`, e.g. '1234.50%'."""
    return F.concat(rounded_percent(part, whole).cast("string"), F.lit("%"))
