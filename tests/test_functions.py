import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from marketlens.functions import calendar, delivery, numbers
from marketlens.functions.hashing import seeded_uniform
from marketlens.functions.lookup import binary_target, map_values
from marketlens.functions.text import clean, lowercase, ngrams
from marketlens.runtime import create_local_df


@pytest.fixture
def apply(spark):
    """Evaluate a column function for each input, which is a value or a tuple of values."""

    def evaluate(column_fn, schema: str, inputs: list) -> list:
        df = create_local_df(
            spark, [row if isinstance(row, tuple) else (row,) for row in inputs], schema
        )
        return [
            row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()
        ]

    return evaluate


def test_day_periods_change_at_5_12_17_and_21(apply):
    periods = apply(
        calendar.day_period, "hour int", [4, 5, 11, 12, 16, 17, 20, 21, None]
    )
    assert (
        periods
        == "Night Morning Morning Afternoon Afternoon Evening Evening Night Night".split()
    )


def test_calendar_labels_ignore_time_zone(apply):
    dst_gap_timestamp = datetime.datetime(2017, 10, 15, 0, 30)

    def build_labels(timestamp):
        return F.struct(
            *calendar.purchase_calendar_columns(timestamp).values(),
            calendar.weekend_label(timestamp),
        )

    [row] = apply(build_labels, "at timestamp_ntz", [dst_gap_timestamp])
    assert tuple(row) == (
        datetime.date(2017, 10, 15),
        2017,
        10,
        "Oct-17",
        "Sunday",
        0,
        "Night",
        "weekends",
    )


def test_compact_labels_are_zero_padded(apply):
    timestamps = [datetime.datetime(2017, 3, 4, 23, 59), None]
    assert apply(calendar.compact_day, "at timestamp_ntz", timestamps) == [
        "20170304",
        None,
    ]
    assert apply(calendar.compact_month, "at timestamp_ntz", timestamps) == [
        "201703",
        None,
    ]


def test_days_between_counts_calendar_days(apply):
    interval = (
        datetime.datetime(2018, 1, 1, 23, 59),
        datetime.datetime(2018, 1, 2, 0, 1),
    )
    assert apply(
        calendar.days_between,
        "a timestamp_ntz, b timestamp_ntz",
        [interval, interval[::-1]],
    ) == [1, -1]


def test_working_days_match_numpy_in_both_directions(apply):
    days = [
        datetime.date(1969, 12, 20) + datetime.timedelta(offset) for offset in range(24)
    ]
    pairs = [(start, end) for start in days for end in days]
    expected = [np.busday_count(start, end) for start, end in pairs]
    assert apply(
        calendar.working_days, "a date, b date", [*pairs, (days[0], None)]
    ) == [*expected, None]


def test_lateness_band_boundaries(apply):
    assert apply(
        delivery.lateness_band, "slack int", [-11, -10, -5, -4, -1, 0, None]
    ) == [
        "late over 10 days",
        *["late from 5 days to 10 days"] * 2,
        *["late under 5 days"] * 2,
        *["on time deliver"] * 2,
    ]


def test_percent_text_rounds_half_to_even(apply):
    fractions = [(1, 800), (3, 800), (1, 3), (2469, 200), (1, 0)]
    assert apply(numbers.percent_text, "a bigint, b bigint", fractions) == [
        "0.12%",
        "0.38%",
        "33.33%",
        "1234.50%",
        None,
    ]


def test_currency_and_count_formatting(apply):
    assert apply(
        numbers.currency_text, "a decimal(22,2)", [Decimal("1234.5"), None]
    ) == ["$1,234.50", None]
    assert apply(numbers.count_text, "a bigint", [999, 1234567]) == ["999", "1,234,567"]


def test_is_finite(apply):
    assert apply(
        numbers.is_finite, "a double", [1.0, float("nan"), float("-inf"), None]
    ) == [True, False, False, None]


def test_unmapped_values_become_null_or_raise_in_strict_mode(apply):
    assert apply(
        lambda value: map_values(value, {"a": 1}), "v string", ["a", "b", None]
    ) == [1, None, None]
    with pytest.raises(SparkRuntimeException, match="no label for value b"):
        apply(
            lambda value: map_values(value, {"a": 1}, strict=True),
            "v string",
            ["a", "b"],
        )


def test_binary_target_is_never_null(apply):
    assert apply(
        lambda value: binary_target(value, "yes"), "v string", ["yes", "Yes", None]
    ) == [1, 0, 0]


def test_seeded_uniform_is_uniform_and_uncorrelated_across_seeds(apply):
    sample_a, sample_b = (
        apply(lambda key: seeded_uniform(seed, key), "key int", list(range(4000)))
        for seed in (1, 2)
    )
    assert np.abs(np.sort(sample_a) - np.linspace(0, 1, 4000)).max() < 0.03
    assert abs(np.corrcoef(sample_a, sample_b)[0, 1]) < 0.06


# Synthetic reviews.
@pytest.mark.parametrize(
    ("text", "cleaned"),
    [
        (
            "Não chegou em 24/11/2017!\nPaguei R$ 59,90",
            " negação chegou em data Paguei dinheiro",
        ),
        ("veja https://a.example/c?x=1#top", "veja link top"),
        ("R$ 1.299,90", " dinheiro numero"),
        ("1/2/2017 R$ 50", " numero numero numero R numero"),
        ("canao mañana", "ca negação ma negação ana"),
        ("  ótimo \U0001f621 n\rgostei ", " ótimo negação gostei"),
        pytest.param("https://a.example/" + "x" * 40_000, " link", id="very long link"),
        ("   ", ""),
        (None, None),
    ],
)
def test_clean_normalizes_text(apply, text, cleaned):
    assert apply(clean, "text string", [text]) == [cleaned]


def test_lowercase_follows_unicode_case_mapping(apply):
    words = ["INCRÍVEL", "İÇ", "ΟΔΟΣ ΟΔΟΣ"]
    assert apply(lowercase, "text string", words) == [word.lower() for word in words]


def test_ngrams_overlap_and_require_at_least_n_terms(apply):
    term_lists = [["a", "b", "a", "b"], ["a", "b"], [], None]
    assert apply(lambda terms: ngrams(terms, 3), "terms array<string>", term_lists) == [
        ["a b a", "b a b"],
        [],
        [],
        None,
    ]
