import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex

from marketlens.llm import queries
from marketlens.llm.contamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_items,
)
from marketlens.llm.simhash import HammingIndex, SlidingSimHash
from marketlens.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    get_executed_plan,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def items(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def bare_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def reference_similarity(words, item_words):
    doc_shingles = Counter(word_ngrams(words, 5))
    item_shingles = Counter(word_ngrams(item_words, 5))
    return (doc_shingles & item_shingles).total() / (
        doc_shingles | item_shingles
    ).total()


@pytest.mark.parametrize("size", [1, 14, 255, 300])
def test_sliding_simhash_matches_per_window_majority_vote(size):
    hashes = np.random.default_rng(1).integers(0, 2**64, 1200, np.uint64)
    hashes[600:] = 2**64 - 1
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    majorities = [
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(len(hashes) - size + 1)
    ]
    expected = [
        sum(1 << bit for bit in range(64) if majority[bit]) for majority in majorities
    ]
    assert SlidingSimHash(hashes, size).windows(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_search_matches_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(50)] * 2
    probes = [
        rng.choice(fingerprints)
        ^ sum(1 << bit for bit in rng.sample(range(64), n % 14))
        for n in range(2000)
    ]
    results = HammingIndex(np.array(fingerprints, np.uint64), radius).search(
        np.array(probes, np.uint64)
    )
    distances = (
        (i, j, (probe ^ fingerprint).bit_count())
        for i, probe in enumerate(probes)
        for j, fingerprint in enumerate(fingerprints)
    )
    assert set(zip(*(column.tolist() for column in results))) == {
        match for match in distances if match[2] <= radius
    }


@pytest.mark.parametrize(
    "matching, index_bytes",
    [(MatchConfig(), 1 << 20), (MatchConfig(size_bits=16), 2000)],
)
def test_detects_copies_regardless_of_position_case_and_punctuation(
    spark, matching, index_bytes
):
    rng = random.Random(9)
    texts = [generate_text(rng, n) for n in (5, 14, 31, 59, 300)]
    benchmark = [
        *enumerate(texts),
        (7, texts[1]),
        (8, None),
        (9, "the"),
        (None, "again " * 9),
    ]
    item_words = texts[2].split(" ")
    rows = [
        (0, texts[0]),
        (
            1,
            f"{generate_text(rng, 32_761)} {texts[1]} {generate_text(rng, 20_000)} {texts[4]}",
        ),
        (2, f"{generate_text(rng, 3)} “{texts[3].upper().replace(' ', ' — ')}”!!"),
        (3, " ".join(item_words[:15])),
        (4, " ".join(item_words[15:])),
        (5, " ".join(reversed(item_words))),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, texts[0]),
    ]
    df = with_conflicting_columns(
        documents(spark, rows).coalesce(1), "matches", "contaminated"
    )
    flagged_df = find_benchmark_items(
        df, items(spark, benchmark), matching, index_bytes
    )
    assert {
        row.doc_id: [match[:3] for match in row.matches]
        for row in flagged_df.where("contaminated").collect()
    } == {
        0: [(0, 0, 5)],
        1: [(1, 32_761, 14), (4, 52_775, 300)],
        2: [(3, 3, 59)],
        18: [(None, 0, 9)],
        None: [(0, 0, 5)],
    }
    clean_df = drop_contaminated(df, items(spark, benchmark), matching, index_bytes)
    assert_same_rows(clean_df, df.where("doc_id NOT IN (0, 1, 2, 18)"))
    assert "Exchange" not in get_executed_plan(flagged_df)


def test_detects_near_duplicates_with_exact_similarity(spark):
    rng = random.Random(10)
    texts = [generate_text(rng, rng.randint(20, 130)) for _ in range(300)]
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 9)} {replace_random_words(rng, text, 1 + doc_id % 2)} {generate_text(rng, 9)}",
        )
        for doc_id, text in enumerate(texts)
    ]
    similar_ids = set()
    for (doc_id, text), item_words in zip(rows, map(bare_words, texts)):
        if (
            max(
                reference_similarity(window, item_words)
                for window in word_ngrams(bare_words(text), len(item_words))
            )
            >= 0.8
        ):
            similar_ids.add(doc_id)
    contaminated_rows = (
        find_benchmark_items(documents(spark, rows), items(spark, enumerate(texts)))
        .where("contaminated")
        .collect()
    )
    assert {row.doc_id for row in contaminated_rows} <= similar_ids and len(
        contaminated_rows
    ) >= 0.95 * len(similar_ids) > 100
    for row in contaminated_rows:
        item_id, start, n_words, _, similarity = row.matches[0]
        assert similarity == reference_similarity(
            bare_words(row.text)[start : start + n_words], bare_words(texts[item_id])
        )


def test_flags_only_sample_documents_containing_benchmark_items(spark, sample):
    def read_normalized_texts(table_name):
        table = pq.read_table(f"{sample}/{table_name}.parquet")
        return zip(
            table[0].to_pylist(),
            (f" {' '.join(bare_words(text))} " for text in table["text"].to_pylist()),
        )

    item_texts = {text for _, text in read_normalized_texts("benchmark")}
    match_counts = {
        doc_id: sum(item_text in text for item_text in item_texts)
        for doc_id, text in read_normalized_texts("documents")
    }
    expected = [(doc_id, n > 0, n, float(n > 0)) for doc_id, n in match_counts.items()]
    assert any(match_counts.values())
    assert_same_rows(queries.benchmark_contamination(spark, sample), expected)


def test_empty_inputs_return_no_matches(spark):
    assert find_benchmark_items(
        documents(spark, [(1, "a b c d e")]), items(spark, [])
    ).first()[2:] == ([], False)
    assert (
        find_benchmark_items(
            documents(spark, []), items(spark, [(1, "a b c d e")])
        ).collect()
        == []
    )
