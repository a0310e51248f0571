"""An immutable, fitted sentiment model that bundles text rules, a vocabulary and a classifier."""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.ml import classification
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.models.learners import Classifier, predicted_class
from marketlens.runtime import create_local_df
from marketlens.sources.files import escape_glob
from marketlens.text.corpus import sentiment_label
from marketlens.text.rules import TextRules
from marketlens.text.vocabulary import Vocabulary


@dataclass(frozen=True)
class SentimentModel:
    """Scores text row by row in the JVM, without a shuffle. Supports batch and streaming DataFrames."""

    rules: TextRules
    vocabulary: Vocabulary
    classifier: Classifier

    def score_terms(self, documents: DataFrame) -> DataFrame:
        """Score tokenised documents, replacing the `terms` column with the positive class `probability`."""
        scored = self.classifier.with_probability(
            self.vocabulary.vectorizer.transform(documents)
        )
        return scored.select(*documents.drop("terms").columns, "probability")

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add `probability`, `sentiment`, `sentiment_label` and `confidence_pct`; all are null for null text."""
        scored = self.score_terms(
            df.withColumn("terms", self.rules.terms(F.coalesce(text_col, F.lit(""))))
        )
        probability = F.col("probability")
        return scored.withColumn(
            "probability", F.when(F.isnotnull(text_col), probability)
        ).withColumns(
            {
                "sentiment": predicted_class(),
                "sentiment_label": sentiment_label(predicted_class()),
                "confidence_pct": F.bround(
                    100 * F.greatest(probability, 1 - probability)
                ).cast("int"),
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite `<path>/classifier` with the MLlib model and `<path>/preparation` with all other state as JSON."""
        mllib_model = self.classifier.model
        if mllib_model is not None:
            mllib_model.write().overwrite().save(f"{path}/classifier")
        metadata = {
            "rules": vars(self.rules),
            "terms": self.vocabulary.terms,
            "idf": self.vocabulary.idf,
            "classifier": mllib_model and type(mllib_model).__name__,
            "positive_share": self.classifier.positive_share,
        }
        metadata_df = create_local_df(spark, [(json.dumps(metadata),)], "value string")
        metadata_df.write.mode("overwrite").text(f"{path}/preparation")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by `save`, including everything needed for scoring."""
        metadata = json.loads(
            spark.read.text(escape_glob(f"{path}/preparation")).first().value
        )
        mllib_model = metadata["classifier"] and getattr(
            classification, metadata["classifier"]
        ).load(f"{path}/classifier")
        vocabulary = Vocabulary(tuple(metadata["terms"]), tuple(metadata["idf"]))
        return cls(
            TextRules.from_lists(**metadata["rules"]),
            vocabulary,
            Classifier(mllib_model, metadata["positive_share"]),
        )
