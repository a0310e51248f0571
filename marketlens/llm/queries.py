"""Queries that run the operators on the tables in a data directory and return one summary row per document or page."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.backoff_scores import score_documents
from marketlens.llm.bpe import BpeTokenizer, encode_documents
from marketlens.llm.chat_format import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    parse_turns,
    extract_loss_text,
)
from marketlens.llm.contamination import find_benchmark_items
from marketlens.llm.languages import identify_languages, learn_profiles
from marketlens.llm.near_duplicates import near_duplicate_classes
from marketlens.llm.quality import judge_quality
from marketlens.llm.repeated_passages import remove_repeated_passages
from marketlens.llm.warc import WebArchive
from marketlens.llm.words import SPACE_PATTERN
from marketlens.runtime import new_scratch_path

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tokenizer(path: str | None = None) -> BpeTokenizer:
    """Load a tokenizer from `path`, defaulting to `DEFAULT_TOKENIZER` in the $TOKENIZER_DIR directory."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return BpeTokenizer.from_file(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model trained on all other documents."""
    return score_documents(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicate passages, and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), SPACE_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its class of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and compute digests of their turns and of the text included in the loss."""

    def compute_digest(column: str) -> Column:
        # Hash single-part conversations before the shuffle, so that only multi-part ones shuffle their text.
        single_part_digest = F.max(F.when(F.col("n_parts") == 1, F.sha2(column, 256)))
        sorted_parts = F.sort_array(
            F.collect_list(F.when(F.col("n_parts") > 1, F.struct("part", column)))
        )
        return F.coalesce(
            single_part_digest, F.sha2(F.array_join(sorted_parts[column], ""), 256)
        )

    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return (
        formatted.withColumn("turns", parse_turns(F.col("formatted"), template))
        .withColumns(
            {
                "transcript": F.array_join(lines, ""),
                "learned": extract_loss_text(F.col("segments")),
            }
        )
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            compute_digest("transcript").alias("turns_sha256"),
            F.sum(F.length("learned")).alias("loss_chars"),
            compute_digest("learned").alias("loss_sha256"),
            F.sum(F.length("formatted")).alias("formatted_chars"),
            F.every("valid_order").alias("valid_order"),
            F.every("complete").alias("complete"),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles trained on a 75% split. The rest are flagged `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    predictions = identify_languages(
        documents, learn_profiles(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching `benchmark` items and maximum similarity."""
    matched = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    max_similarity = F.coalesce(F.array_max("matches.similarity"), F.lit(0.0))
    return matched.select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        max_similarity.alias("similarity"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and filter result. `base_failed` flags overly short or repetitive texts."""
    report = judge_quality(read_table(spark, data_dir, "documents"))
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit(["n_words", "repeat_word_ratio"])
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return report.select(
        "doc_id",
        *count_cols,
        base_failed.alias("base_failed"),
        "kept",
        "broken_rules",
        "insult_ratio",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive: str | None = None
) -> DataFrame:
    """Write all pages to a new web archive (by default in the scratch directory), read it back and hash the payloads."""
    web_archive = WebArchive.write(
        read_table(spark, data_dir, "pages"),
        archive or new_scratch_path(spark, "archive"),
    )
    payload_cols = [
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    ]
    return web_archive.read().select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def document_tokens(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), load_tokenizer(tokenizer), decode=True
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
