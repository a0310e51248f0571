"""Text preprocessing and feature extraction queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import CLEANING_RULES, clean
from marketlens.runtime import materialize, new_scratch_path
from marketlens.sources.tables import Tables
from marketlens.text import corpus, corpus_report, custom_steps, phrases
from marketlens.text.corpus import MESSAGE_COLUMN
from marketlens.text.rules import TextRules
from marketlens.text.vocabulary import Vocabulary, build_vocabulary_table

ANGRY_FACE = " \N{POUTING FACE} "


def _select_review_messages(tables: Tables) -> DataFrame:
    return tables.order_reviews.select("review_id", "order_id", MESSAGE_COLUMN)


def _review_terms(tables: Tables) -> DataFrame:
    terms = TextRules.from_table(tables.word_rules).terms(F.col(MESSAGE_COLUMN))
    return (
        _select_review_messages(tables)
        .where(F.isnotnull(MESSAGE_COLUMN))
        .select(terms.alias("terms"))
    )


def _training_documents(tables: Tables, rules: TextRules) -> DataFrame:
    return corpus.build_labelled_examples(tables.order_reviews).withColumn(
        "terms", rules.terms(F.col("message"))
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each review message: mask links, dates, prices and numbers, mark negation, and remove punctuation."""
    messages = _select_review_messages(Tables.from_parquet(spark, data_dir))
    return messages.select(
        "review_id", "order_id", clean(F.col(MESSAGE_COLUMN)).alias("cleaned")
    )


def cleaning_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review message with the intermediate result of every cleaning rule."""
    return corpus.with_cleaning_stages(
        _select_review_messages(Tables.from_parquet(spark, data_dir)), MESSAGE_COLUMN
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's cleaned, lowercase words with stop words removed."""
    tables = Tables.from_parquet(spark, data_dir)
    words = TextRules.from_table(tables.word_rules).words(F.col(MESSAGE_COLUMN))
    joined_words = F.array_join("kept", " ").alias("words")
    n_words = F.array_size("kept").alias("n_words")
    return (
        _select_review_messages(tables)
        .withColumn("kept", words)
        .select("review_id", "order_id", joined_words, n_words)
    )


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stemmed words of each review."""
    tables = Tables.from_parquet(spark, data_dir)
    stems = TextRules.from_table(tables.word_rules).stems(F.col(MESSAGE_COLUMN))
    return _select_review_messages(tables).select(
        "review_id", "order_id", F.array_join(stems, " ").alias("stems")
    )


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (message, target) pairs used to train the sentiment model."""
    return corpus.build_labelled_examples(
        Tables.from_parquet(spark, data_dir).order_reviews
    ).drop("copies")


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 300 terms of the training set with their frequencies and IDF weights."""
    tables = Tables.from_parquet(spark, data_dir)
    return build_vocabulary_table(
        _training_documents(tables, TextRules.from_table(tables.word_rules))
    )


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of each vocabulary term in each training example that contains it."""
    tables = Tables.from_parquet(spark, data_dir)
    documents = materialize(
        _training_documents(tables, TextRules.from_table(tables.word_rules))
    )
    return (
        Vocabulary.fit(documents)
        .term_matrix(documents, ["message", "target"])
        .drop("term_index")
    )


def external_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the document-term matrix of competitor reviews, using the vocabulary fitted on own reviews."""
    tables = Tables.from_parquet(spark, data_dir)
    rules = TextRules.from_table(tables.word_rules)
    commented_reviews = tables.external_reviews.where(F.isnotnull("comment"))
    documents = commented_reviews.withColumn("terms", rules.terms(F.col("comment")))
    return Vocabulary.fit(_training_documents(tables, rules)).term_matrix(
        documents, ["category", "row_index"]
    )


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams, bigrams and trigrams in the reviews."""
    return phrases.count_ngrams(_review_terms(Tables.from_parquet(spark, data_dir)))


def approx_frequent_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trigrams that make up at least 0.1% of all occurrences, with estimated counts."""
    return phrases.approx_frequent_ngrams(
        _review_terms(Tables.from_parquet(spark, data_dir))
    )


def top_ngrams_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent unigrams, bigrams and trigrams per review source and sentiment label."""
    tables = Tables.from_parquet(spark, data_dir)
    reviews = corpus.build_labelled_reviews(
        tables.order_reviews, tables.external_reviews
    ).dropna(subset="sentiment_label")
    documents = reviews.withColumn(
        "terms", TextRules.from_table(tables.word_rules).terms(F.col("message"))
    )
    return phrases.top_ngrams(documents, keys=["source", "sentiment_label"])


def review_corpus_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the preprocessed review corpus and its top n-grams, and return the score and label distribution."""
    tables = Tables.from_parquet(spark, data_dir)
    return corpus_report.write_corpus_report(
        tables, output or new_scratch_path(spark, "review-corpus")
    )


def custom_text_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess competitor reviews with Unicode normalisation, then the default cleaning rules and a light stemmer."""
    tables = Tables.from_parquet(spark, data_dir)
    steps = [custom_steps.normalize_compatibility, *CLEANING_RULES]
    stop_words = TextRules.from_table(tables.word_rules).stop_words
    prepared = custom_steps.prepare_text(
        tables.external_reviews, "comment", steps, stop_words, custom_steps.light_stem
    )
    return prepared.select(
        "category", "row_index", "cleaned", F.array_join("stems", " ").alias("stems")
    )


def review_search(
    spark: SparkSession, data_dir: str, text: str = ANGRY_FACE
) -> DataFrame:
    """Return own and competitor reviews that contain `text`."""
    tables = Tables.from_parquet(spark, data_dir)
    return corpus.search(
        corpus.union_reviews(tables.order_reviews, tables.external_reviews), text
    )
