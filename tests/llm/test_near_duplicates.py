import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlens.llm import queries
from marketlens.llm.mixed_buckets import (
    _filter_by_shared_weight,
    _assign_tile_pairs,
    _similarity_upper_bounds,
)
from marketlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from marketlens.llm.probminhash import (
    probability_jaccard,
    shingle_texts,
    compute_signatures,
)
from marketlens.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    count_shingles,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_similarity(x: Counter, y: Counter) -> Fraction:
    weight_pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        n
        / sum(
            m * max(Fraction(c, a), Fraction(d, b))
            for (c, d), m in weight_pair_counts.items()
        )
        for (a, b), n in weight_pair_counts.items()
        if a and b
    )


def reference_clusters(rows):
    counts, cluster_ids = {doc_id: count_shingles(text) for doc_id, text in rows}, {
        doc_id: doc_id for doc_id, _ in rows
    }
    for left, right in combinations(counts, 2):
        if cluster_ids[left] != cluster_ids[right] and not counts[
            left
        ].keys().isdisjoint(counts[right]):
            if reference_similarity(counts[left], counts[right]) >= Fraction(4, 5):
                min_label, max_label = sorted((cluster_ids[left], cluster_ids[right]))
                cluster_ids = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in cluster_ids.items()
                }
    return [
        (doc_id, cluster_ids[doc_id], cluster_ids[doc_id] != doc_id)
        for doc_id, _ in rows
    ]


def make_repetitive_texts():
    rng = random.Random(4)
    return [
        " ".join(rng.choices("ab", [rng.randint(1, 5), 2], k=rng.randint(5, 200)))
        for _ in range(12)
    ]


def test_similarity_estimate_and_upper_bound_agree_with_reference():
    texts = make_repetitive_texts()
    shingled = shingle_texts(pa.array(texts), 5)
    signatures = compute_signatures(shingled, 4096)
    upper_bounds = _similarity_upper_bounds(shingled, np.arange(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        expected = float(
            reference_similarity(count_shingles(texts[i]), count_shingles(texts[j]))
        )
        assert probability_jaccard(shingled[i], shingled[j]) == pytest.approx(expected)
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.03
        )
        assert upper_bounds[i, j] >= expected - 1e-5


def test_signatures_are_independent_of_batching():
    texts = shingle_texts(
        pa.array([generate_text(random.Random(n), n) for n in (1, 7, 300, 50_000)]), 5
    )
    assert np.array_equal(
        compute_signatures(texts, 125),
        [compute_signatures([text], 125)[0] for text in texts],
    )


@pytest.mark.parametrize("tile_bytes", [1 << 20, 20_000])
def test_clusters_match_brute_force(spark, tile_bytes):
    rng = random.Random(5)
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 100)
    base_text = generate_text(rng, 44)
    variants = [
        replace_random_words(rng, original, rng.randint(1, 6)) for _ in range(120)
    ]
    templated = [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 60))}" for _ in range(80)
    ]
    edit_chain = [generate_text(rng, 200)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    at_threshold = [
        base_text,
        f"{base_text} {generate_text(rng, 10)}",
        f"{generate_text(rng, 11)} {base_text}",
    ]
    texts = (
        variants
        + templated
        + edit_chain
        + at_threshold
        + make_repetitive_texts()
        + EDGE_CASE_TEXTS * 2
        + [variants[0].upper()] * 30
    )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += rows[:5]
    df = with_conflicting_columns(
        documents(spark, rows), "class_id", "digest", "identity"
    )
    assert_same_rows(
        near_duplicate_classes(df, tile_bytes=tile_bytes), reference_clusters(rows)
    )


def test_clusters_match_brute_force_on_sample_data(spark, sample):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    expected = reference_clusters(rows)
    assert any(is_duplicate for *_, is_duplicate in expected)
    assert_same_rows(queries.near_duplicates(spark, sample), expected)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = generate_text(random.Random(6), 100)
    rows = [
        (None, text),
        (5, f"{text} more"),
        (5, f"{text} more"),
        (9, text),
        (None, "alone"),
        (1, None),
        (2, None),
    ]
    df = with_conflicting_columns(documents(spark, rows), "row", "identity", "leads")
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[4:]])


def test_texts_sharing_only_boilerplate_are_pruned_before_comparison(spark):
    rng = random.Random(7)
    boilerplate = generate_text(rng, 100)
    body = generate_text(rng, 50)
    rows = [(n, f"{boilerplate} {generate_text(rng, 50)}", n) for n in range(50)]
    rows += [
        (50, f"{boilerplate} {body}", 50),
        (51, f"{boilerplate} {body} too", 50),
        (52, boilerplate, 52),
    ]
    texts_df = create_local_df(spark, rows, "text_id long, text string, group_id long")
    assert [
        row.text_id for row in _filter_by_shared_weight(texts_df, 5, 0.8).collect()
    ] == [52]


def test_tile_pairs_cover_all_cross_group_pairs_without_task_skew(spark):
    rows = [(0, n, 0 if n < 600 else n, str(n)) for n in range(1000)]
    tiled_df = _assign_tile_pairs(
        create_local_df(
            spark, rows, "anchor long, text_id long, group_id long, text string"
        ),
        1 << 20,
        64,
    )
    pairs_by_text = defaultdict(set)
    rows_per_task = Counter()
    for row in tiled_df.collect():
        pairs_by_text[int(row.text)].add((row.task, row.pair))
        rows_per_task[row.task] += 1
    assert all(
        pairs_by_text[text_id] & pairs_by_text[singleton_id]
        for text_id in range(1000)
        for singleton_id in range(600, 1000)
    )
    assert max(rows_per_task.values()) < 0.05 * rows_per_task.total()


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
