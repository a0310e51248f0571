"""Calendar labels and date arithmetic, independent of the session time zone and system locale."""

from collections.abc import Iterable
from datetime import date, datetime
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
DAY_PERIODS = ("Morning", "Afternoon", "Evening", "Night")


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def is_in_days(date_col: Column, dates: Iterable[date]) -> Column:
    """Build an `isin` equivalent from contiguous date ranges, so Parquet predicate pushdown can skip the gaps."""

    def build_range_predicate(ranges: list[list[date]]) -> Column:
        if len(ranges) > 1:
            return build_range_predicate(
                ranges[: len(ranges) // 2]
            ) | build_range_predicate(ranges[len(ranges) // 2 :])
        return date_col.between(ranges[0][0], ranges[0][-1]) if ranges else F.lit(False)

    consecutive_groups = groupby(
        enumerate(sorted(set(dates))), lambda entry: entry[1].toordinal() - entry[0]
    )
    return build_range_predicate(
        [[day for _, day in group] for _, group in consecutive_groups]
    )


def compact_day(moment: Column | str) -> Column:
    """Format the date as a sortable string, e.g. '20171124'."""
    return F.date_format(F.to_date(moment), "yyyyMMdd")


def compact_month(moment: Column | str) -> Column:
    """Format the month as a sortable string, e.g. '201711'."""
    return F.date_format(F.to_date(moment), "yyyyMM")


def month_label(moment: Column | str) -> Column:
    """Return the English month abbreviation and two-digit year, e.g. 'Nov-17'."""
    return F.date_format(F.to_date(moment), "MMM-yy")


def day_name(moment: Column | str) -> Column:
    """Return the English weekday name, e.g. 'Friday'."""
    return F.lit(list(DAY_NAMES))[F.weekday(moment)]


def day_period(hour: Column) -> Column:
    """Bucket an hour into Morning (5-11), Afternoon (12-16), Evening (17-20) or Night (any other hour, or null)."""
    morning, afternoon, evening, night = DAY_PERIODS
    return (
        F.when(hour.between(5, 11), morning)
        .when(hour.between(12, 16), afternoon)
        .when(hour.between(17, 20), evening)
        .otherwise(night)
    )


def weekend_label(moment: Column | str) -> Column:
    """Return 'weekends' for Saturday and Sunday, otherwise 'workdays'."""
    return F.when(F.weekday(moment) >= 5, "weekends").otherwise("workdays")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed number of calendar days from `start` to `end`, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def working_days(start: Column | str, end: Column | str) -> Column:
    """Count weekdays (Mon-Fri) from `start` (inclusive) to `end` (exclusive); negative if `end` precedes `start`."""
    reverse_offset = (F.to_date(end) < F.to_date(start)).cast("int")

    def working_days_before(moment: Column | str) -> Column:
        # Day 0 of the Unix epoch is a Thursday, so adding 3 aligns the index to a Monday.
        day_index = F.unix_date(F.to_date(moment)) + 3 + reverse_offset
        return 5 * F.floor(day_index / 7) + F.least(F.pmod(day_index, 7), F.lit(5))

    return (working_days_before(end) - working_days_before(start)).cast("int")


def purchase_calendar_columns(
    moment: Column | str = "order_purchase_timestamp",
) -> dict[str, Column]:
    """Return the calendar dimensions that reports group purchases by, as a mapping for `withColumns`."""
    return {
        "purchase_date": F.to_date(moment),
        "purchase_year": F.year(moment),
        "purchase_month": F.month(moment),
        "purchase_mmyyyy": month_label(moment),
        "purchase_day": day_name(moment),
        "purchase_hour": F.hour(moment),
        "purchase_time": day_period(F.hour(moment)),
    }
