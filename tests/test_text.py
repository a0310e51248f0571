import json
import math
import unicodedata

from pyspark.sql import functions as F

from marketlens.functions.text import CleaningRule
from marketlens.runtime import create_local_df
from marketlens.text import queries, sql
from marketlens.text.corpus import build_labelled_examples
from marketlens.text.custom_steps import prepare_text
from marketlens.text.rules import SuffixRule, TextRules
from marketlens.text.vocabulary import (
    Vocabulary,
    VocabularyLimits,
    build_vocabulary_table,
)
from tests.support import assert_matches_sql, assert_same_rows, query_rows, write_tables

RULES = TextRules(
    stop_words=("de", "cas", "it's ${odd}\\"),
    suffix_rules=(
        SuffixRule("plural", "ões", 2, "ão"),
        SuffixRule("plural", "s", 2, "", ("lápis",)),
        SuffixRule("plural", "z", 0, "never"),
        SuffixRule("feminine", "inha", 3, "inho"),
        SuffixRule("augmentative", "inho", 3, ""),
        SuffixRule("adverb", "mente", 0, ""),
        SuffixRule("noun", "ador", 3, "ador"),
        SuffixRule("noun", "or", 3, "ar"),
        SuffixRule("verb", "ar", 3, "a"),
        SuffixRule("verb", "dor", 3, "do"),
        SuffixRule("vowel", "o", 3, ""),
        SuffixRule("vowel", "a", 1, ""),
    ),
)


def apply_to_texts(spark, column_fn, texts: list) -> list:
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def test_stemming_respects_step_order_and_rule_conditions(spark):
    expected_stems = {
        "Casinhas": [
            "cas"
        ],  # Plural, feminine and augmentative rules apply in sequence.
        "leões": ["leã"],  # The first of two matching rules takes precedence.
        "lápis": ["lápis"],  # Listed as an exception to the plural rule.
        "as": ["as"],  # The stem would be below the minimum length.
        "luz": ["luz"],  # Plural rules only apply to words ending in "s".
        "pintor": ["pintar"],  # After a noun rule, neither verb nor vowel rules apply.
        "pintar": ["pinta"],  # After a verb rule, no vowel rule applies.
        "jogador": [
            "jogado"
        ],  # A no-op noun rule blocks later noun rules, but not verb rules.
        "mente de": [],
        None: None,
    }
    assert apply_to_texts(spark, RULES.stems, list(expected_stems)) == list(
        expected_stems.values()
    )


def test_empty_suffix_matches_any_word_and_respects_rule_order(spark):
    rules = [
        SuffixRule("noun", "a", 4, "1"),
        SuffixRule("noun", "", 3, "2"),
        SuffixRule("noun", "o", 0, "3"),
    ]
    stems = apply_to_texts(
        spark, TextRules(suffix_rules=tuple(rules)).stems, ["caixa asa aro xo luz xi"]
    )
    assert stems == [["caix1", "asa2", "aro2", "x3", "luz2", "xi"]]


def test_terms_exclude_short_stems_and_stop_word_stems(spark):
    assert apply_to_texts(spark, RULES.words, ["DE casinha, la LA livro"]) == [
        ["casinha", "la", "la", "livro"]
    ]
    assert apply_to_texts(spark, RULES.terms, ["DE casinha, la LA livro"]) == [["livr"]]


def test_rules_round_trip_through_json():
    assert TextRules.from_lists(**json.loads(json.dumps(vars(RULES)))) == RULES


def test_labelled_examples_deduplicate_or_count_duplicates(spark):
    rows = [
        ("ok", 4),
        ("ok", 5),
        ("ok", 3),
        ("", 1),
        (None, 5),
        ("bad stars", 6),
        ("no stars", None),
    ]
    reviews_df = create_local_df(
        spark, rows, "review_comment_message string, review_score smallint"
    )
    assert_same_rows(
        build_labelled_examples(reviews_df), [("ok", 1, 1), ("ok", 0, 1), ("", 0, 1)]
    )
    assert_same_rows(
        build_labelled_examples(reviews_df, positive_from=3, keep_repeats=True),
        [("ok", 1, 3), ("", 0, 1)],
    )


def test_vocabulary_applies_limits_tie_breaking_and_tfidf_weights(spark):
    rows = [
        (1, ["common", "z", "z", "z", "b"], 2),
        (2, ["common", "a", "rare"], 1),
        (3, ["common", "a"], 1),
        (4, [], 1),
    ]
    documents_df = create_local_df(
        spark, rows, "id int, terms array<string>, copies bigint"
    )
    limits = VocabularyLimits(max_terms=2, min_documents=2, max_document_pct=79)
    idf = math.log(6 / 3) + 1
    assert_same_rows(
        build_vocabulary_table(documents_df, limits),
        [("a", 0, 2, 2, idf), ("z", 1, 2, 6, idf)],
    )
    assert (
        "common"
        in Vocabulary.fit(documents_df, limits._replace(max_document_pct=80)).terms
    )

    term_matrix_df = Vocabulary(("b", "z"), (4.0, 1.0)).term_matrix(
        documents_df, ["id"]
    )
    assert_same_rows(term_matrix_df, [(1, "b", 0, 1, 0.8), (1, "z", 1, 3, 0.6)])


def test_approx_frequent_trigrams_match_exact_counts_within_error_bound(
    spark, sample, odd, empty
):
    for folder in (sample, odd, empty):
        exact_counts = {
            ngram: count
            for ngram, n, count in query_rows(folder, sql.NGRAM_COUNTS)
            if n == 3
        }
        total = sum(exact_counts.values())
        approx_rows = queries.approx_frequent_trigrams(spark, folder).collect()
        assert {
            ngram for ngram, count in exact_counts.items() if count >= 0.001 * total
        } <= {row.ngram for row in approx_rows}
        for row in approx_rows:
            assert row.n_total == total
            assert (
                exact_counts[row.ngram]
                >= 0.0005 * total
                >= abs(row.approx_count - exact_counts[row.ngram])
            )


def test_corpus_report_writes_preprocessing_stages_and_top_ngrams(spark, odd, tmp_path):
    queries.review_corpus_report(spark, odd, str(tmp_path))
    corpus_df = (
        spark.read.parquet(f"{tmp_path}/corpus.parquet")
        .select("message", "words", "stems")
        .distinct()
    )
    assert_same_rows(
        corpus_df,
        query_rows(
            odd, f"WITH {sql.TEXT_CTES} SELECT message, words, stems FROM texts"
        ),
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/top_ngrams_by_label.parquet"),
        odd,
        sql.TOP_NGRAMS_BY_LABEL,
    )


def test_prepare_text_applies_custom_steps_in_order(spark):
    df = create_local_df(spark, [("ab cd EF g",), ("",), (None,)], "text string")
    steps = [lambda text: text[::-1], CleaningRule("mark", "ba", "xyz"), str.swapcase]
    prepared_df = prepare_text(df, "text", steps, ["dc"], lambda word: word[1:])
    assert prepared_df.select("cleaned", "stems").collect() == [
        ("G fe DC XYZ", ["e", "yz"]),
        ("", []),
        (None, None),
    ]


def test_light_stemming_is_identical_for_nfc_and_nfd_input(spark, tmp_path):
    text = "Ótimos botões, não é boa"
    comments = [text, unicodedata.normalize("NFD", text), "!", None]
    reviews = [
        {"category": "c", "row_index": index, "comment": comment}
        for index, comment in enumerate(comments)
    ]
    folder = write_tables(
        tmp_path,
        external_reviews=reviews,
        word_rules=[{"rule_no": 1, "kind": "stop", "entry": "é"}],
    )
    expected = [("Ótimos botões negação é boa", "otim bot negac boa")] * 2 + [
        ("", ""),
        (None, None),
    ]
    assert_same_rows(
        queries.custom_text_steps(spark, folder),
        [("c", index, *row) for index, row in enumerate(expected)],
    )
