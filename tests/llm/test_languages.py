import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex

from marketlens.llm import queries
from marketlens.llm.languages import identify_languages, learn_profiles
from marketlens.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows

LABELLED_TEXTS = [
    ("en", "The cat sat on the mat, and the dog was in the house."),
    ("en", "It's 5 o'clock!"),
    ("de", "Die Katze saß auf der Matte und der Hund war im Haus."),
    ("ru", "Кошка сидела на ковре, а собака была в доме."),
    ("twin", "same"),
    ("other twin", "same"),
    ("digits", "123 456"),
    ("en", None),
    (None, "unlabelled"),
]


def reference_profile(texts, profile_size):
    words = [
        f" {word} "
        for text in texts
        for word in regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
    ]
    counts = Counter(
        word[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    ranked = sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:profile_size])}


def reference_detect_language(text, profiles, profile_size):
    if not (doc_profile := reference_profile([text], profile_size)):
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else profile_size
                for ngram, rank in doc_profile.items()
            ),
            lang,
        )
        for lang, ranks in profiles.items()
        if ranks
    )
    return lang, 1 - distance / (profile_size * len(doc_profile))


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "lang string, text string")


@pytest.mark.parametrize("size", [20, 400])
def test_profiles_and_predictions_match_reference(spark, size):
    languages = {lang for lang, _ in LABELLED_TEXTS if lang}
    expected_profiles = {
        lang: reference_profile(
            [text for label, text in LABELLED_TEXTS if label == lang], size
        )
        for lang in languages
    }
    profiles_df = learn_profiles(
        with_conflicting_columns(
            make_labelled_df(spark, LABELLED_TEXTS), "ngram", "rank"
        ),
        size,
    )
    assert_same_rows(
        profiles_df,
        [
            (lang, rank, ngram)
            for lang, ranks in expected_profiles.items()
            for ngram, rank in ranks.items()
        ],
    )

    rows = (
        list(
            enumerate(
                [
                    *EDGE_CASE_TEXTS,
                    "the house",
                    "DER HUND",
                    "собака",
                    "same",
                    "12 + 3 \U0001f642",
                    "漢",
                ]
            )
        )
        * 2
    )
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score", "lang"),
        profiles_df,
        size,
    )
    expected_predictions = [
        (doc_id, *reference_detect_language(text, expected_profiles, size))
        for doc_id, text in rows
    ]
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred", "score"), expected_predictions
    )


def test_long_text_is_not_truncated(spark):
    rows = [(1, "the cat was in the house " * 2000 + "собака была в доме " * 20_000)]
    predictions_df = identify_languages(
        documents(spark, rows),
        learn_profiles(make_labelled_df(spark, LABELLED_TEXTS), 40),
        40,
    )
    assert predictions_df.first().lang_pred == "ru"


def test_language_is_undetermined_without_profiles(spark):
    profiles_df = learn_profiles(make_labelled_df(spark, []))
    assert identify_languages(documents(spark, [(1, "words")]), profiles_df).first()[
        2:
    ] == ("und", 0.0)
    assert identify_languages(documents(spark, []), profiles_df).collect() == []


def test_raises_when_profiles_exceed_broadcast_limit(spark):
    with pytest.raises(ValueError, match="more than 10 rows"):
        identify_languages(
            documents(spark, []),
            learn_profiles(make_labelled_df(spark, LABELLED_TEXTS)),
            max_profile_rows=10,
        )


def test_held_out_accuracy_on_sample_data(spark, sample):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
    rows = queries.document_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.95 and all(
        0 <= row.score <= 1 for row in rows
    )
