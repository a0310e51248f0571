"""Cleaning and tokenization of Portuguese review text."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class CleaningRule(NamedTuple):
    """A named rule that replaces every match of a Java regular expression."""

    name: str
    pattern: str
    replacement: str

    def apply(self, text: Column | str) -> Column:
        return F.regexp_replace(text, self.pattern, self.replacement)


# Collapses repeated spaces and strips trailing spaces.
COLLAPSE_SPACES_RULE = CleaningRule("spaces", r" (?![^ ])", "")

# Patterns and their Portuguese placeholder tokens. Order matters: links, dates and prices are replaced before
# bare numbers. Negation is marked here because "não" is a stop word that would otherwise be dropped.
CLEANING_RULES = (
    CleaningRule("line_breaks", r"[\n\r]", " "),
    CleaningRule("links", r"https?://[!$-_a-z]+", " link "),
    CleaningRule(
        "dates", r"([0-2][0-9]|3[01])[/.](0[0-9]|1[0-2])[/.]\p{Nd}{2,4}", " data "
    ),
    CleaningRule("money", r"R?\$ *\p{Nd}+[,.]\p{Nd}+", " dinheiro "),
    CleaningRule("numbers", r"[0-9]+", " numero "),
    CleaningRule("negation", r"[nN][ãÃaA][oO]|[ñÑ]| [nN] ", " negação "),
    CleaningRule("symbols", r"[^\p{L}\p{N}_ ]", " "),
    COLLAPSE_SPACES_RULE,
)


def clean(text: Column, rules: Sequence[CleaningRule] = CLEANING_RULES) -> Column:
    """Apply `rules` in order. The default rules leave only words separated by single spaces, with no trailing space."""
    for rule in rules:
        text = rule.apply(text)
    return text


def lowercase(text: Column) -> Column:
    """Convert to lowercase using Unicode rules, since plain `lower` depends on the system locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def uppercase(text: Column) -> Column:
    """Convert to uppercase using Unicode rules."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def ngrams(terms: Column, n: int) -> Column:
    """Return the space-joined n-grams of `terms`. `terms` is evaluated repeatedly, so pass a plain column reference."""
    if n == 1:
        return terms

    def build_ngram(first_term: Column, index: Column) -> Column:
        return F.concat_ws(
            " ", first_term, *[terms[index + offset] for offset in range(1, n)]
        )

    return F.transform(
        F.slice(terms, 1, F.greatest(F.size(terms) - (n - 1), F.lit(0))), build_ngram
    )
