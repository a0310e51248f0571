"""Vocabulary selection and smoothed, L2-normalised TF-IDF weighting.

Input documents have an array column `terms` and a weight `copies`, the number of identical documents a row represents.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    VectorSlicer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from marketlens.operators.joins import join_group_summary
from marketlens.operators.ranking import top_k_per_group

# MLlib requires at least one feature, so an empty vocabulary falls back to this term, which never matches a token.
PLACEHOLDER_TERM = " "

STORED_COUNTS = "stored_counts"


class VocabularyLimits(NamedTuple):
    """Limits on vocabulary size and document frequency. The `max_terms` most frequent eligible terms are kept."""

    max_terms: int = 300
    min_documents: int = 7
    max_document_pct: int = 80


def count_terms(documents: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the document frequency (`n_documents`) and total count (`n_occurrences`) per group and `term`."""
    # Explode each document's terms followed by its distinct terms to get both counts without a shuffle by document.
    exploded = documents.select(
        *keys,
        "copies",
        F.size("terms").alias("n_terms"),
        F.posexplode(F.concat("terms", F.array_distinct("terms"))).alias(
            "position", "term"
        ),
    )
    is_occurrence = F.col("position") < F.col("n_terms")
    return exploded.groupBy(*keys, "term").agg(
        F.sum(F.when(~is_occurrence, F.col("copies"))).alias("n_documents"),
        F.sum(F.when(is_occurrence, F.col("copies"))).alias("n_occurrences"),
    )


def select_top_terms(
    counts: DataFrame, grid: Sequence[VocabularyLimits], keys: Sequence[str] = ()
) -> DataFrame:
    """Select a vocabulary per group and grid entry (`limits_no`) from term counts with a `corpus_size` column.

    Ties are broken lexicographically. `term_index` is the zero-based index of each selected term in code point order.
    """
    limits = F.array(
        *[
            F.struct(
                *[F.lit(value).alias(name) for name, value in entry._asdict().items()]
            )
            for entry in grid
        ]
    )
    n_documents = F.col("n_documents")
    corpus_size = F.col("corpus_size")
    eligible_terms = counts.select(
        "*", F.posexplode(limits).alias("limits_no", "limits")
    ).where(
        (n_documents >= F.col("limits.min_documents"))
        & (100 * n_documents <= F.col("limits.max_document_pct") * corpus_size)
    )
    group_keys = [*keys, "limits_no"]
    return (
        top_k_per_group(
            eligible_terms,
            group_keys,
            [F.desc("n_occurrences"), "term"],
            max(entry.max_terms for entry in grid),
        )
        .where(F.col("rank_no") <= F.col("limits.max_terms"))
        .select(
            *group_keys,
            "term",
            (
                F.row_number().over(Window.partitionBy(*group_keys).orderBy("term")) - 1
            ).alias("term_index"),
            n_documents,
            "n_occurrences",
            (F.log((1 + corpus_size) / (1 + n_documents)) + 1).alias("idf"),
        )
    )


def build_vocabulary_table(
    documents: DataFrame, limits: VocabularyLimits = VocabularyLimits()
) -> DataFrame:
    """Build the corpus vocabulary with columns `term`, `term_index`, `n_documents`, `n_occurrences` and `idf`."""
    counts = join_group_summary(
        count_terms(documents), documents.agg(F.sum("copies").alias("corpus_size"))
    )
    return select_top_terms(counts, [limits]).drop("limits_no")


def build_count_vectorizer(terms: Sequence[str], output_col: str) -> Transformer:
    """Create an MLlib stage that adds a sparse vector with the count of each of `terms` in a document."""
    return CountVectorizerModel.from_vocabulary(list(terms), "terms", output_col)


@dataclass(frozen=True)
class Vocabulary:
    """An immutable list of terms and their inverse document frequencies, bounded in size by `max_terms`."""

    terms: tuple[str, ...]
    idf: tuple[float, ...]

    @classmethod
    def from_rows(cls, rows: Sequence[Row]) -> Self:
        """Create an instance from the collected rows of a single vocabulary, in any order."""
        sorted_rows = sorted(rows, key=lambda row: row.term_index)
        return cls(
            tuple(row.term for row in sorted_rows),
            tuple(row.idf for row in sorted_rows),
        )

    @classmethod
    def fit(
        cls, documents: DataFrame, limits: VocabularyLimits = VocabularyLimits()
    ) -> Self:
        """Fit a vocabulary on the whole corpus."""
        return cls.from_rows(build_vocabulary_table(documents, limits).collect())

    @property
    def feature_terms(self) -> tuple[str, ...]:
        """The term for each index of the feature vector."""
        return self.terms or (PLACEHOLDER_TERM,)

    @cached_property
    def vectorizer(self) -> PipelineModel:
        """An MLlib pipeline that adds the sparse vectors `term_counts` and `features` (TF-IDF) to documents."""
        return self._weighing(build_count_vectorizer(self.feature_terms, "term_counts"))

    def reweigher(self, counted_terms: Sequence[str]) -> PipelineModel:
        """Build a pipeline like `vectorizer` for precomputed `STORED_COUNTS` vectors over a superset of the terms."""
        index_by_term = {term: index for index, term in enumerate(counted_terms)}
        indices = [index_by_term[term] for term in self.feature_terms]
        return self._weighing(
            VectorSlicer(
                inputCol=STORED_COUNTS, outputCol="term_counts", indices=indices
            )
        )

    def _weighing(self, count_stage: Transformer) -> PipelineModel:
        idf = Vectors.dense(self.idf or [1.0])
        idf_stage = ElementwiseProduct(
            scalingVec=idf, inputCol="term_counts", outputCol="term_weights"
        )
        return PipelineModel(
            [
                count_stage,
                idf_stage,
                Normalizer(inputCol="term_weights", outputCol="features"),
            ]
        )

    def term_matrix(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the non-zero document-term matrix entries: `term`, `term_index`, `n_occurrences` and `weight`."""
        vectors = self.vectorizer.transform(documents).select(
            *keys,
            F.unwrap_udt("term_counts").alias("counts"),
            F.unwrap_udt("features").alias("weights"),
        )
        entries = F.arrays_zip(
            F.col("counts.indices").alias("term_index"),
            F.col("counts.values").alias("count"),
            F.col("weights.values").alias("weight"),
        )
        term = F.split(F.lit(" ".join(self.terms)), " ")[F.col("term_index")]
        return vectors.select(*keys, F.inline(entries)).select(
            *keys,
            term.alias("term"),
            "term_index",
            F.col("count").cast("int").alias("n_occurrences"),
            "weight",
        )
