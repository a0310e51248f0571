"""Training corpus pipeline: quality filtering, near and substring deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the input columns, whatever their names. Texts are never truncated, and empty input produces empty output. Duplicate
rows are processed identically, except in near deduplication, which keeps only one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.bpe import encode_documents
from marketlens.llm.contamination import drop_contaminated
from marketlens.llm.near_duplicates import drop_near_duplicates
from marketlens.llm.quality import drop_low_quality
from marketlens.llm.queries import load_tokenizer, read_table
from marketlens.llm.repeated_passages import strip_repeated_passages
from marketlens.runtime import new_scratch_path
from marketlens.sources.files import escape_glob


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and blank texts."""
    return drop_low_quality(docs)


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including duplicate rows, keeping the lowest document id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a lower id, and update `n_chars`.

    Documents whose text is null or becomes empty are kept.
    """
    deduped_df = strip_repeated_passages(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by an item in the `benchmark` table. Null and blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and SHA-256 of the decoded text. A null text has no tokens."""
    return encode_documents(docs, load_tokenizer(), decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_copy),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final result.

    Each stage is written to a new subdirectory of `output`, which defaults to a shared scratch location.
    """
    output_dir = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{output_dir}/{name}"))
    return docs
