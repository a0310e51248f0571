import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketlens.llm.backoff_scores import score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def reference_scores(rows, order=3, backoff=0.4, is_counted=lambda doc_id: True):
    tokenized_docs = [words_of((text or "").lower()) for _, text in rows]
    counts_per_doc = [
        (
            Counter(
                tuple(words[end - n : end])
                for end in range(1, len(words) + 1)
                for n in range(min(order, end) + 1)
            )
            if is_counted(doc_id)
            else Counter()
        )
        for (doc_id, _), words in zip(rows, tokenized_docs)
    ]
    corpus_counts = sum(counts_per_doc, Counter())
    for (doc_id, _), words, doc_counts in zip(rows, tokenized_docs, counts_per_doc):
        counts, log10_score, n_backed_off = corpus_counts - doc_counts, 0.0, 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(0, end - order) : end])
            factor = 1.0
            while len(ngram) > 1 and not counts[ngram]:
                ngram, factor = ngram[1:], factor * backoff
            log10_score += math.log10(
                factor * max(counts[ngram], 1) / max(counts[ngram[:-1]], 1)
            )
            n_backed_off += factor < 1
        n_unknown = sum(not counts[(word,)] for word in words)
        yield doc_id, len(words), n_backed_off, n_unknown, log10_score, (
            10 ** (-log10_score / len(words)) if words else None
        )


def make_corpus():
    rng = random.Random(1)
    vocabulary = [f"{letter}{n}" for letter in "wW" for n in range(12)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(50)]
    return [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (3, texts[3]),
        (None, texts[4]),
        (-5, "w1 unheard w2"),
    ]


def test_score_matches_hand_computed_value(spark):
    rows = [(1, "a b c d"), (2, "A b c"), (3, "a b x c d")]
    scored_row = score_documents(documents(spark, rows)).where("doc_id = 1").first()
    assert 10**scored_row.log10_score == pytest.approx(
        2 / 8 * 2 / 2 * 1 / 2 * (0.4 * 1 / 2)
    )
    assert (scored_row.n_words, scored_row.n_backed_off, scored_row.n_unknown) == (
        4,
        1,
        0,
    )


@pytest.mark.parametrize("order, block_bytes", [(1, 1 << 20), (3, 4000), (5, 1 << 20)])
def test_scores_match_reference_for_any_block_size(spark, order, block_bytes):
    df = with_conflicting_columns(
        documents(spark, make_corpus()), "block", "weight", "n_words"
    )
    assert_same_rows(
        score_documents(df, order, block_bytes=block_bytes),
        reference_scores(make_corpus(), order),
    )


def test_counts_ngrams_from_selected_documents_only(spark):
    scored_df = score_documents(
        documents(spark, make_corpus()), backoff=0.25, counted=F.col("doc_id") % 2 == 0
    )
    assert_same_rows(
        scored_df,
        reference_scores(
            make_corpus(),
            3,
            0.25,
            lambda doc_id: doc_id is not None and doc_id % 2 == 0,
        ),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "all alone")]])
def test_handles_empty_and_single_document_corpora(spark, rows):
    assert_same_rows(score_documents(documents(spark, rows)), reference_scores(rows))


def test_plan_reuses_exchange_and_has_no_broadcast(spark):
    scored_df = score_documents(documents(spark, make_corpus()))
    scored_df.collect()
    assert "ReusedExchange" in get_executed_plan(
        scored_df
    ) and "Broadcast" not in get_executed_plan(scored_df)
