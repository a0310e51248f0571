"""Evaluates document quality against configurable thresholds, compiled into a single row-level Spark expression."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columns import let, text_column, with_struct_fields
from marketlens.llm.words import WORD_PATTERN

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have not
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par pas au sur avec
    de la que el en y los del se las por un para con no una su al es lo
    """.split())

# Common English insults.
INSULTS = frozenset(
    "clown creep dumb fool idiot imbecile jerk loser moron scum stupid trash worthless".split()
)


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on a quality signal, applied to texts with at least `from_words` words.

    A text outside the bounds is rejected, or only flagged if `rejects` is false.
    """

    signal: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0
    rejects: bool = True


THRESHOLDS = (
    Threshold("n_words", least=10),
    Threshold("mean_word_length", least=2, most=15),
    Threshold("symbol_ratio", most=0.1),
    Threshold("capital_ratio", most=0.5),
    Threshold("letter_ratio", least=0.5, from_words=50),
    Threshold("stop_word_ratio", least=0.02, from_words=50),
    Threshold("repeat_word_ratio", most=0.2),
    Threshold("stutter_ratio", most=0.3),
    Threshold("dup_line_ratio", most=0.5),
    Threshold("bullet_line_ratio", most=0.9, from_words=50),
    Threshold("ellipsis_line_ratio", most=0.3, from_words=50),
    Threshold("insult_ratio", most=0.01, rejects=False),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and the lowercase word lists used to compute their signals."""

    thresholds: Sequence[Threshold] = THRESHOLDS
    stop_words: Collection[str] = STOP_WORDS
    insults: Collection[str] = INSULTS


def judge_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add or replace the quality signal columns, `broken_rules` (the out-of-range signals) and the `kept` flag.

    Signals are computed over the full `text`. Words are split on ASCII whitespace and lines on line feeds; blank lines
    are ignored. The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that duplicate an earlier
    one) and `n_repeat_words` (words in a five-word window that occurs more than once). Capital and letter ratios are
    relative to word characters, line ratios to lines, and the rest to words. A stutter is a word identical to the
    previous word.

    A null or blank text has zero counts and null ratios, and a null ratio never violates a rule. Rows are evaluated
    independently in a single projection with no shuffle or Python UDF, so duplicate rows get identical results and
    empty input returns no rows. The cost for a long text is bounded by sorting its windows.
    """
    return with_struct_fields(documents, _build_quality_report(rules))


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter to the rows that `judge_quality` marks as `kept`, leaving their columns unchanged."""
    return documents.where(_build_quality_report(rules)["kept"])


def _build_quality_report(rules: QualityRules) -> Column:
    text = F.coalesce(text_column(), F.lit(""))
    parsed_text = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Text is mostly lowercase letters and whitespace, so strip those before counting capitals and symbols.
        F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", "").alias("marks"),
    )
    counts = let(
        parsed_text,
        lambda parts: _counts(parts["words"], parts["lines"], parts["marks"], rules),
    )
    return let(
        counts,
        lambda bound_counts: _apply_thresholds(
            _compute_signals(bound_counts), rules.thresholds
        ),
    )


def _counts(
    words: Column, lines: Column, non_lowercase_chars: Column, rules: QualityRules
) -> Column:
    def filter_by_vocabulary(candidates: Column, vocabulary: Collection[str]) -> Column:
        return F.filter(candidates, lambda word: F.lower(word).isin(sorted(vocabulary)))

    def build_counts(matched_words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_non_letters": F.length(
                F.regexp_replace(non_lowercase_chars, r"\p{L}+", "")
            ),
            "n_capitals": F.length(
                F.regexp_replace(non_lowercase_chars, r"\P{Lu}+", "")
            ),
            "n_symbols": F.regexp_count(non_lowercase_chars, F.lit(SYMBOL_PATTERN)),
            "n_stop_words": F.size(
                filter_by_vocabulary(matched_words, rules.stop_words)
            ),
            "n_insults": F.size(filter_by_vocabulary(matched_words, rules.insults)),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"-*•")
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    return let(
        filter_by_vocabulary(words, {*rules.stop_words, *rules.insults}), build_counts
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Only windows with a duplicate hash are compared as strings."""

    def hash_window(start: Column) -> Column:
        return F.hash(
            *[F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]
        )

    def build_window(start: Column) -> Column:
        window = F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return F.struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        # Longs sort much faster than structs, so pack the hash into the high bits and the start into the low bits.
        packed_keys = F.transform(
            hashes, lambda value, start: F.shiftleft(value.cast("long"), 32) + start
        )
        candidates = _filter_duplicate_entries(
            packed_keys, lambda key: F.shiftright(key, 32)
        )
        windows = F.transform(
            candidates, lambda key: build_window(key.bitwiseAND(2**32 - 1).cast("int"))
        )
        starts = F.sort_array(
            _filter_duplicate_entries(windows, lambda entry: entry["window"])["start"]
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            let(starts, count_covered_words),
        ).otherwise(0)

    all_starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    return F.when(
        F.size(words) > REPEAT_WINDOW,
        let(F.transform(all_starts, hash_window), count_from_hashes),
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose `key` occurs more than once. Sorting the entries must make equal keys adjacent."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate_key(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, has_duplicate_key)

    return let(F.sort_array(entries), filter_adjacent_duplicates)


def _compute_signals(counts: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(counts[numerator], counts[denominator])

    return {
        **{
            name: counts[name]
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        },
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "capital_ratio": ratio("n_capitals", "word_chars"),
        "letter_ratio": F.try_divide(
            counts["word_chars"] - counts["n_non_letters"], counts["word_chars"]
        ),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
        "stutter_ratio": ratio("n_stutters", "n_words"),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
        "bullet_line_ratio": ratio("n_bullet_lines", "n_lines"),
        "ellipsis_line_ratio": ratio("n_ellipsis_lines", "n_lines"),
        "insult_ratio": ratio("n_insults", "n_words"),
    }


def _apply_thresholds(
    signals: dict[str, Column], thresholds: Sequence[Threshold]
) -> Column:
    if unknown := {threshold.signal for threshold in thresholds} - signals.keys():
        raise ValueError(
            f"there are no signals {sorted(unknown)}; choose among {list(signals)}"
        )

    def check_rule(rule: Threshold) -> Column:
        out_of_range = (signals[rule.signal] < F.lit(rule.least)) | (
            signals[rule.signal] > F.lit(rule.most)
        )
        return F.when(
            out_of_range & (signals["n_words"] >= rule.from_words), rule.signal
        )

    def find_violations(rules: Sequence[Threshold]) -> Column:
        return F.array_compact(F.array(*map(check_rule, rules)).cast("array<string>"))

    return F.struct(
        *[signal.alias(name) for name, signal in signals.items()],
        find_violations(thresholds).alias("broken_rules"),
        (
            F.size(find_violations([rule for rule in thresholds if rule.rejects])) == 0
        ).alias("kept"),
    )
