import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm.queries import load_tokenizer
from marketlens.runtime import parallel_map, create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_text(random.Random(14), 30)


@pytest.fixture
def folder(spark, tmp_path):
    create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    rng = random.Random(15)
    (
        clean_text,
        shared_passage,
        first_text,
        second_text,
        third_text,
        text_to_uppercase,
    ) = (generate_text(rng, n) for n in (200, 60, 80, 80, 80, 80))
    texts = {
        1: f"{shared_passage} {text_to_uppercase.upper()} {third_text.upper()}",
        2: clean_text,
        3: clean_text,
        4: replace_random_words(rng, clean_text, 1),
        5: f"{first_text}\n{shared_passage}",
        6: f"{shared_passage}\n{second_text}",
        7: f"{third_text} {BENCHMARK_ITEM}",
        8: None,
    }
    input_df = documents(spark, texts.items()).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    input_df.write.parquet(f"{folder}/documents.parquet")
    tokens_df = corpus_pipeline.run(spark, folder, f"{folder}/out")

    stage_outputs = [
        spark.read.parquet(f"{folder}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == input_df.dtypes for stage_df in stage_outputs)
    doc_ids_per_stage = [
        sorted(row.doc_id for row in stage_df.collect()) for stage_df in stage_outputs
    ]
    assert doc_ids_per_stage == [
        [2, 3, 4, 5, 6, 7],
        [2, 5, 6, 7],
        [2, 5, 6, 7],
        [2, 5, 6],
    ]
    expected_texts = {2: clean_text, 5: texts[5], 6: second_text}
    assert_same_rows(
        stage_outputs[-1],
        [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()],
    )
    token_ids = load_tokenizer().encode(pa.array(expected_texts.values())).to_pylist()
    assert_same_rows(
        tokens_df.select("doc_id", "n_tokens", "token_ids"),
        zip(expected_texts, map(len, token_ids), token_ids),
    )


@pytest.mark.parametrize("n_copies, n_rows", [(0, [0] * 5), (2, [2, 10, 20, 20, 20])])
def test_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, folder, n_copies, n_rows
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(random.Random(16), 40)),
    ] * n_copies
    input_df = with_conflicting_columns(
        documents(spark, rows),
        "kept",
        "n_words",
        "class_id",
        "matches",
        "token_ids",
        "block",
    )
    input_df = input_df.withColumn("lang", F.lit(None))

    def run_stage(stage):
        result_df = stage(spark, input_df, folder)
        assert (
            stage is corpus_pipeline.encode_tokens
            or result_df.dtypes == input_df.dtypes
        )
        return len(result_df.collect())

    assert (
        parallel_map(spark, run_stage, [stage for _, stage in corpus_pipeline.STAGES])
        == n_rows
    )


def test_stages_handle_invalid_utf8(spark, folder):
    # Deliberately corrupt the text by appending invalid UTF-8 bytes.
    input_df = documents(spark, [(1, generate_text(random.Random(17), 60))])
    input_df = input_df.withColumn(
        "text", F.concat("text", F.lit(b" \xff\xc3").cast("string"))
    )
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    assert (
        parallel_map(
            spark, lambda stage: len(stage(spark, input_df, folder).collect()), stages
        )
        == [1] * 5
    )
