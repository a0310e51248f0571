import hashlib
import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm import queries
from marketlens.llm.bpe import (
    BpeTokenizer,
    decode_documents,
    encode_documents,
    merge_symbols,
)
from marketlens.runtime import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows

WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "ΟΔΟΣ",
    "İ",
    "'S",
    "'ll",
    " ",
    "\n",
    "\x1f\x85",
    "12",
]


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=[WORD_FILE, BYTE_FILE])
def both(request):
    return BpeTokenizer.from_file(
        get_tokenizer_path(request.param)
    ), Tokenizer.from_file(get_tokenizer_path(request.param))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1), max_size=30))
def test_priority_queue_merge_matches_brute_force(symbols):
    pairs = [(0, 0), (0, 1), (2, 2), (1, 2), (3, 0), (2, 3), (1, 1)]
    expected = list(symbols)
    while candidates := [
        (pairs.index(pair), pos)
        for pos, pair in enumerate(zip(expected, expected[1:]))
        if pair in pairs
    ]:
        rank, pos = min(candidates)
        expected[pos : pos + 2] = [rank + 2]
    ranks = [
        {right: rank for rank, (left, right) in enumerate(pairs) if left == symbol}
        for symbol in range(10)
    ]
    assert merge_symbols(symbols, ranks, list(range(2, 9))) == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_encode_and_decode_match_tokenizers_library(both, texts):
    tokenizer, reference_tokenizer = both
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference_tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = BpeTokenizer.from_file(get_tokenizer_path(BYTE_FILE))
    rows = [*enumerate(EDGE_CASE_TEXTS + EDGE_CASE_FRAGMENTS), (None, "a")] * 2
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows), "token_ids", "decoded"),
        tokenizer,
    )
    decoded_df = decode_documents(encoded_df.drop("text"), tokenizer).select(
        "doc_id", "decoded"
    )
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in rows])
    assert encode_documents(documents(spark, []), tokenizer).collect() == []


def test_decode_handles_null_unknown_and_partial_tokens(spark):
    token_ids_df = create_local_df(
        spark, [(None,), ([64, None, 10**6, -1, 65],), ([127],)], "token_ids array<int>"
    )
    decoded_df = decode_documents(
        token_ids_df, BpeTokenizer.from_file(get_tokenizer_path(BYTE_FILE))
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "ab",
        "\N{REPLACEMENT CHARACTER}",
    ]


@pytest.mark.parametrize("part", ["normalizer", "pre_tokenizer", "decoder"])
def test_rejects_unsupported_tokenizer_component(part):
    config = json.loads(Path(get_tokenizer_path(WORD_FILE)).read_text())
    with pytest.raises(ValueError, match="not supported"):
        BpeTokenizer(config | {part: {"type": "Metaspace"}})


def test_sample_digests_match_tokenizers_library(spark, sample):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_FILE))
    expected = []
    for row in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        ids = reference_tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert_same_rows(queries.document_tokens(spark, sample), expected)
