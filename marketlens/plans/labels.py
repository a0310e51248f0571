"""Display labels for product categories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import uppercase
from marketlens.operators.joins import lookup_join
from marketlens.plans.facts import Facts

LABEL_SCHEMA = "category string, label string"


def derive_label(category: Column) -> Column:
    """Derive a display label from a category name, e.g. 'kites_and_tops' becomes 'Kites & Tops'."""

    def format_word(word: Column) -> Column:
        capitalised = F.concat(
            uppercase(F.left(word, F.lit(1))), F.substr(word, F.lit(2))
        )
        return F.when(word == "and", "&").otherwise(capitalised)

    return F.array_join(
        F.transform(F.array_remove(F.split(category, "_"), ""), format_word), " "
    )


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a `label` for each row's `category`, and a `derived` flag that is true if `labels` has none for it.

    The join never drops or duplicates rows: if a category has several labels, the minimum is used.
    """
    label_lookup = labels.groupBy("category").agg(F.min("label").alias("given"))
    label = F.coalesce("given", derive_label(F.col("category")))
    labelled = lookup_join(df, label_lookup, "category")
    return labelled.select(
        *df.columns, label.alias("label"), F.isnull("given").alias("derived")
    )


def label_categories(facts: Facts, labels: DataFrame) -> DataFrame:
    """Return each distinct English category with its display label."""
    categories = facts.tables.category_translation.select(
        F.col("product_category_name_english").alias("category")
    )
    return with_labels(categories.distinct(), labels)
