import hashlib
import math
import random
import re
import threading
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlens.llm import queries
from marketlens.llm.repeated_passages import _RepeatFinder, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def reference_remove_passages(rows, ngram_size):
    """Yield each document's ID, original word count and words remaining after removal."""
    min_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in word_ngrams(words_of(text), ngram_size):
            min_id_by_ngram[ngram] = min(
                min_id_by_ngram.get(ngram, math.inf),
                math.inf if doc_id is None else doc_id,
            )
    for doc_id, text in rows:
        words, sort_id = words_of(text), math.inf if doc_id is None else doc_id
        starts = [
            start
            for start, ngram in enumerate(word_ngrams(words, ngram_size))
            if min_id_by_ngram[ngram] < sort_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        yield doc_id, len(words), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def make_corpus():
    rng = random.Random(2)
    passages = [generate_text(rng, n) for n in (49, 50, 51, 120)]
    mixed_texts = [
        "\n".join(
            rng.choice([generate_text(rng, rng.randrange(30)), *passages])
            for _ in range(rng.randint(1, 4))
        )
        for _ in range(60)
    ]
    texts = mixed_texts + EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    return [*rows, rows[0], (None, passages[3]), (2**62, passages[1])]


@pytest.mark.parametrize(
    "size, options",
    [
        (50, {}),
        (50, {"block_bytes": 12_000}),
        (50, {"sketch_width": 3, "sketch_depth": 3}),
        (1, {"sketch_depth": 1}),
    ],
)
def test_removal_matches_reference_for_any_sketch_config(spark, size, options):
    result = remove_repeated_passages(
        documents(spark, make_corpus()), size, **options
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.n_words, words_of(row.text)) for row in result],
        reference_remove_passages(make_corpus(), size),
    )
    for row in result:
        assert (
            row.n_removed
            == row.n_words - len(words_of(row.text))
            == sum(n for _, n in row.removed_spans)
        )


def test_removes_spans_and_preserves_other_text_and_columns(spark):
    rows = [
        (1, "a b c\n\na b c"),
        (2, " x\ta  b\nc y\n\na b c\n"),
        (3, None),
        (4, "b c y"),
        (5, "x y a"),
    ]
    df = with_conflicting_columns(
        documents(spark, rows), "block", "others", "_0", "n_words"
    )
    result = remove_repeated_passages(df, 3).orderBy("doc_id")
    assert result.columns[:6] == ["doc_id", "text", "block", "others", "_0", "odd.name"]
    assert [(row.text, row.n_words, row.removed_spans) for row in result.collect()] == [
        ("a b c\n\na b c", 6, []),
        (" x\ty\n\n", 8, [(1, 3), (5, 3)]),
        (None, 0, []),
        ("", 3, [(0, 3)]),
        ("x y a", 3, []),
    ]
    assert set(result.first()[2:6]) == {"mine"}


def test_sketch_has_low_false_positive_rate():
    text = generate_text(random.Random(3), 20_000)
    block = pa.table({"doc_id": [1], "text": [text]})
    finder = _RepeatFinder(50, 2, len(text))
    candidates = finder.block_suspects(
        block, finder.block_sketch(block)[1].astype(np.uint64)
    )[0]
    assert 0 < len(candidates) < 0.03 * 20_000


def test_plan_runs_each_pass_and_merge_once(spark):
    result = remove_repeated_passages(documents(spark, make_corpus()))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"FlatMap\w+InArrow", plan)) == 5


def test_cut_block_does_not_rehash_or_depend_on_row_order(monkeypatch):
    ids = [2, None, 1, 2, 3, 1]
    texts = ["x a b", "a b z", "a b", "a b y", None, "a b"]
    block = pa.table({"doc_id": ids, "text": texts, "others": range(6)})
    finder = _RepeatFinder(2, 2, 1000)
    keys, _, _, *positions = finder.block_suspects(
        block, finder.block_sketch(block)[1].astype(np.uint64)
    )
    monkeypatch.delattr("marketlens.llm.words._hash_bytes")
    result = finder.cut_block(
        block.take([5, 4, 3, 2, 1, 0]), np.zeros_like(keys), *positions
    )
    assert result.sort_by("others")["text"].to_pylist() == [
        "x ",
        "z",
        "a b",
        "y",
        None,
        "a b",
    ]


def test_texts_shorter_than_ngram_size_are_unchanged(spark):
    rows = [(1, None), (1, None), (2, ""), (None, "too short"), (3, "too short")]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)).select("doc_id", "text"), rows
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_digests_match_reference_on_sample_data(spark, sample):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(remaining_words),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, n_words, remaining_words in reference_remove_passages(rows, 50)
    ]
    assert_same_rows(queries.repeated_passages(spark, sample), expected)


def test_result_is_correct_after_shuffle_output_loss(spark):
    """Simulate executor loss by unregistering its shuffle outputs, as Spark does when an executor fails."""
    result = remove_repeated_passages(
        documents(spark, make_corpus()), block_bytes=12_000
    )
    spark_env = spark.sparkContext._jsc.sc().env()
    remove_shuffle_outputs = partial(
        spark_env.mapOutputTracker().removeOutputsOnExecutor, spark_env.executorId()
    )
    timers = [
        threading.Timer(seconds, remove_shuffle_outputs) for seconds in (0.6, 1.4)
    ]
    for timer in timers:
        timer.start()
    rows = result.collect()
    for timer in timers:
        timer.join()
    assert_same_rows(
        [(row.doc_id, row.n_words, words_of(row.text)) for row in rows],
        reference_remove_passages(make_corpus(), 50),
    )
