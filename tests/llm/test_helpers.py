import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm.arrays import KeyGroups, stable_argsort
from marketlens.llm.blocks import DocumentBlocks
from marketlens.llm.columns import ROW_BYTES, slice_by_bytes
from marketlens.llm.components import connected_components
from marketlens.llm.words import Words
from marketlens.runtime import create_local_df
from tests.llm.support import documents, word_ngrams, words_of

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text("ab é\n\t\x00\xa0", max_size=40), max_size=6
)
KEY_STRATEGY = st.sampled_from([0, 1, 2, 2**63, 2**63 + 1, 2**64 - 1])


@settings(deadline=None, database=None)
@given(TEXT_LIST_STRATEGY, st.integers(1, 3))
def test_ngram_hashes_match_only_for_equal_ngrams(texts, ngram_size):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    ngrams = [
        ngram for text in texts for ngram in word_ngrams(words_of(text), ngram_size)
    ]
    hashes = words.hash_runs(words.windows(ngram_size)[1], ngram_size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(KEY_STRATEGY, KEY_STRATEGY)))
def test_key_groups_distinguish_keys_differing_in_any_bit(pairs):
    first_keys, second_keys = np.array(pairs, np.uint64).reshape(-1, 2).T.copy()
    assert (
        stable_argsort(first_keys).tolist()
        == np.argsort(first_keys, kind="stable").tolist()
    )
    groups = KeyGroups(first_keys, second_keys)
    assert list(zip(*(key.tolist() for key in groups.keys))) == sorted(set(pairs))
    assert groups.spread(groups.sizes).tolist() == [pairs.count(pair) for pair in pairs]


def test_slice_by_bytes_covers_batch_and_isolates_oversized_text():
    texts = pa.array(["a", None, "b" * 1000, "c", "d", "e"])
    assert [
        (chunk.start, chunk.stop) for chunk in slice_by_bytes(texts, 2 * ROW_BYTES + 2)
    ] == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_duplicate_texts_are_distributed_evenly_across_blocks(spark):
    blocks = DocumentBlocks.deal(
        documents(spark, [(n, "same text " * 10) for n in range(4000)]),
        "doc_id",
        16_000,
    )
    block_sizes = [
        row["count"] for row in blocks.documents.groupBy("block").count().collect()
    ]
    assert (
        len(block_sizes) == blocks.count >= 40
        and max(block_sizes) < 2 * 4000 / blocks.count
    )


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 600)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    roots = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    assert roots == {2: 1, 3: 1, 999: 500} | dict.fromkeys(
        range(101, 400), 100
    ) | dict.fromkeys(range(501, 600), 500)
