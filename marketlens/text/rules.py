"""Stop words and suffix rules, compiled to Spark expressions.

Stemming follows the steps of Orengo and Huyck, "A Stemming Algorithm for the Portuguese Language" (SPIRE 2001),
with the rules loaded from a table. Tokenisation, filtering and stemming are row-level operations, so they need no
shuffle, are unaffected by skew from very common words, and also work on streaming DataFrames.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import (
    CLEANING_RULES,
    COLLAPSE_SPACES_RULE,
    CleaningRule,
    clean,
    lowercase,
)

MIN_TERM_LENGTH = 2

# Stages run in sequence. Within a stage, only the first step that changes the word is applied.
STEMMING_STAGES = (
    ("plural",),
    ("feminine",),
    ("augmentative",),
    ("adverb",),
    ("noun", "verb", "vowel"),
)
# Steps that apply only to words ending in the given letter.
REQUIRED_ENDING = {"plural": "s", "feminine": "a"}


class SuffixRule(NamedTuple):
    """Replace `suffix` where at least `min_stem` characters precede it, unless the word is an exception."""

    step: str
    suffix: str
    min_stem: int
    replacement: str
    exceptions: tuple[str, ...] = ()


@dataclass(frozen=True)
class TextRules:
    """Rules for converting raw text to terms. Within a stemming step, the first matching suffix rule is applied."""

    stop_words: tuple[str, ...] = ()
    suffix_rules: tuple[SuffixRule, ...] = ()
    cleaning: tuple[CleaningRule, ...] = CLEANING_RULES

    @classmethod
    def from_table(cls, word_rules: DataFrame) -> Self:
        """Load rules from `word_rules`. It is safe to collect: its size depends on the language, not the data."""
        rows = sorted(word_rules.collect(), key=lambda row: row.rule_no)
        return cls(
            tuple(row.entry for row in rows if row.kind == "stop"),
            tuple(
                SuffixRule(
                    row.kind,
                    row.entry,
                    row.min_stem,
                    row.replacement,
                    tuple(row.exceptions),
                )
                for row in rows
                if row.kind != "stop"
            ),
        )

    @classmethod
    def from_lists(cls, stop_words: list, suffix_rules: list, cleaning: list) -> Self:
        """Rebuild rules from the nested lists produced by JSON serialisation."""
        return cls(
            tuple(stop_words),
            tuple(
                SuffixRule(*rule, tuple(exceptions))
                for *rule, exceptions in suffix_rules
            ),
            tuple(CleaningRule(*rule) for rule in cleaning),
        )

    def words(self, text: Column) -> Column:
        """Clean, lowercase and tokenise `text`, then remove stop words. Null input returns null."""
        # Skip a final space-collapsing rule, since empty tokens are filtered out anyway.
        cleaning = (
            self.cleaning[:-1]
            if self.cleaning[-1:] == (COLLAPSE_SPACES_RULE,)
            else self.cleaning
        )
        return self.words_of(clean(text, cleaning))

    def stems(self, text: Column) -> Column:
        """Return the non-empty stems of the words in `text`."""
        return self.stems_of(self.words(text))

    def terms(self, text: Column) -> Column:
        """Return the stems of `text` that have at least `MIN_TERM_LENGTH` characters and are not stop words."""
        return self.terms_of(self._stem(self.words(text)))

    def words_of(self, cleaned: Column) -> Column:
        """Lowercase and tokenise already cleaned text, then remove stop words."""
        return _call_with_word_lambda(
            "filter",
            F.split(lowercase(cleaned), " "),
            _not_in_sql(["", *self.stop_words]),
        )

    def stems_of(self, words: Column) -> Column:
        """Stem an array of words and drop empty stems."""
        return _call_with_word_lambda("filter", self._stem(words), "word != ''")

    def terms_of(self, stems: Column) -> Column:
        """Remove stop words and stems shorter than `MIN_TERM_LENGTH` from an array of stems."""
        return _call_with_word_lambda(
            "filter",
            stems,
            f"length(word) >= {MIN_TERM_LENGTH} AND {_not_in_sql(self.stop_words)}",
        )

    def _stem(self, words: Column) -> Column:
        for steps in STEMMING_STAGES:
            words = _call_with_word_lambda(
                "transform",
                words,
                f"coalesce({', '.join(map(self._changed_by, steps))}, word)",
            )
        return words

    def _changed_by(self, step: str) -> str:
        """Build a SQL expression that applies `step` to `word`, evaluating to null if the word is unchanged."""
        rules = [rule for rule in self.suffix_rules if rule.step == step]
        # Branch on the last letter to skip rules that cannot match. An empty suffix matches any word, so it goes last.
        last_letters = REQUIRED_ENDING.get(step) or sorted(
            {rule.suffix[-1:] for rule in rules}, reverse=True
        )
        return _case_sql(
            (
                _ends_with_sql(letter),
                _case_sql(
                    _suffix_rule_branch(rule)
                    for rule in rules
                    if rule.suffix[-1:] in (letter, "")
                ),
            )
            for letter in last_letters
        )


# Rules are compiled to SQL strings because building hundreds of Column objects would take longer than most jobs run.
def _suffix_rule_branch(rule: SuffixRule) -> tuple[str, str]:
    """Return the SQL condition and result of the CASE branch that applies `rule` to `word`."""
    length_check = f"length(word) >= {rule.min_stem + len(rule.suffix)}"
    condition = f"{_ends_with_sql(rule.suffix)} AND {length_check} AND {_not_in_sql(rule.exceptions)}"
    if rule.replacement == rule.suffix:
        return condition, "NULL"
    stem = f"left(word, length(word) - {len(rule.suffix)})"
    return condition, (
        f"concat({stem}, {_sql_literal(rule.replacement)})"
        if rule.replacement
        else stem
    )


def _case_sql(branches: Iterable[tuple[str, str]]) -> str:
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} END" if when_clauses else "NULL"


def _ends_with_sql(suffix: str) -> str:
    return f"endswith(word, {_sql_literal(suffix)})"


def _not_in_sql(words: Iterable[str | None]) -> str:
    literals = ", ".join(_sql_literal(word) for word in words if word is not None)
    return f"word NOT IN ({literals})" if literals else "true"


def _sql_literal(text: str) -> str:
    return (
        "'"
        + "".join(char if char.isalnum() else f"\\U{ord(char):08X}" for char in text)
        + "'"
    )


def _call_with_word_lambda(
    function_name: str, words: Column, lambda_body: str
) -> Column:
    return F.call_function(function_name, words, F.expr(f"word -> {lambda_body}"))
