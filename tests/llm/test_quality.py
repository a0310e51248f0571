import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.quality import (
    QualityRules,
    Threshold,
    drop_low_quality,
    judge_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngram_counts = Counter(word_ngrams(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(word_ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = random.Random(11)
    texts = [
        "".join(rng.choices(["a ", "b\n", "<é> ", "\r\n", "a\t"], k=rng.randrange(40)))
        for _ in range(300)
    ]
    long_text = generate_text(rng, 60_000)
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, f"{long_text} {long_text[:500]}"]),
        (0, texts[0]),
        (None, "a a a a a a"),
    ]
    quality_df = judge_quality(
        with_conflicting_columns(documents(spark, rows), "n_words", "kept", "words")
    )
    assert_same_rows(
        quality_df.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    ngrams = ["word27d14732 a b c d", "word538f792a a b c d"]
    quality_df = judge_quality(documents(spark, [(1, " ".join(ngrams))]))
    hashes = [F.hash(*map(F.lit, ngram.split())) for ngram in ngrams]
    assert quality_df.select(hashes[0] == hashes[1], "n_repeat_words").first() == (
        True,
        0,
    )


def test_each_rule_flags_only_its_own_violation(spark):
    rng = random.Random(12)
    words = generate_text(rng, 100).split(" ")
    # Synthetic texts that each violate one rule; the None entry is the clean baseline.
    text_by_rule = {
        "n_words": "Too short to learn from.",
        "mean_word_length": " ".join(
            word * 6 if len(word) > 3 else word for word in words
        ),
        "symbol_ratio": " ".join(
            f"#{word}" if len(word) > 8 else word for word in words
        ),
        "capital_ratio": " ".join(words).upper(),
        "letter_ratio": " ".join(f"{word} {rng.getrandbits(40)}" for word in words),
        "stop_word_ratio": " ".join(f"{word}x" for word in words),
        "repeat_word_ratio": " ".join(words + words[:20]),
        "stutter_ratio": " ".join(f"{word} {word}" for word in dict.fromkeys(words)),
        "dup_line_ratio": "\nmenu\nhome\n".join(
            " ".join(words[start : start + 4]) for start in range(0, 100, 4)
        ),
        "bullet_line_ratio": "\n".join(
            " - " + " ".join(words[start : start + 10]) for start in range(0, 100, 10)
        ),
        "ellipsis_line_ratio": "\n".join(
            " ".join(words[start : start + 10]) + "... \r"
            for start in range(0, 100, 10)
        ),
        "insult_ratio": " ".join([*words, "Idiot", "moron"]),
        None: " ".join(words),
    }
    rows = (
        judge_quality(documents(spark, enumerate(text_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.broken_rules for row in rows] == [
        [name] if name else [] for name in text_by_rule
    ]
    assert [row.kept for row in rows] == [
        name in (None, "insult_ratio") for name in text_by_rule
    ]


def test_custom_rules_apply_with_inclusive_bounds(spark):
    df = with_conflicting_columns(
        documents(spark, enumerate([None, "a", "a b", "a b c", "a b c d"])), "kept"
    )
    rules = QualityRules(
        [Threshold("n_words", least=2, most=3)], stop_words=(), insults=()
    )
    assert_same_rows(drop_low_quality(df, rules), df.where("doc_id IN (2, 3)"))
    assert drop_low_quality(df, QualityRules([])).count() == 5
    assert drop_low_quality(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="no signals"):
        judge_quality(df, QualityRules([Threshold("beauty", least=1)]))


def test_document_quality_is_projection_only_and_matches_sample_labels(spark, sample):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
    }
    quality_df = queries.document_quality(spark, sample)
    assert not re.search(
        "Python|Arrow|Exchange|Generate", get_executed_plan(quality_df)
    )
    rows = quality_df.collect()
    for row in rows:
        assert row[1:6] == reference_counts(texts[row.doc_id])
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert len(rows) == len(texts) and sum(is_correct) / len(is_correct) > 0.99
