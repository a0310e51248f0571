"""Identifies languages by the rank order of character n-grams (Cavnar and Trenkle, 1994)."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.arrays import KeyGroups, sizes_to_offsets, expand_runs
from marketlens.llm.columns import (
    broadcast_model,
    map_texts,
    slice_by_bytes,
    text_column,
    with_struct_fields,
)
from marketlens.operators.ranking import top_k_per_group

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_PROFILE_ROWS = 1_000_000

# An n-gram of up to three code points is bit-packed into one integer, preserving lexicographic order.
_CODE_POINT_BITS = 21
_SHIFTS = (2 * _CODE_POINT_BITS, _CODE_POINT_BITS, 0)
_SPACE_CODE_POINT = ord(" ")


def learn_profiles(documents: DataFrame, profile_size: int = PROFILE_SIZE) -> DataFrame:
    """Return the `profile_size` most frequent n-grams per language, as `lang`, `rank` and `ngram` columns.

    N-grams are one to three characters of a lowercased word padded with a space on each side. Ranks are zero-based,
    and ties are broken by code point. Rows with a null language or no letters are ignored; duplicate rows are all
    counted. Counts are pre-aggregated within each task, so a dominant language does not create a hot key.
    """
    labelled_df = (
        documents.select(text_column("lang"), text_column())
        .toDF("lang", "text")
        .dropna()
    )
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, ngram string, n long"
    )
    totals_df = partial_counts_df.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    ranked_df = top_k_per_group(
        totals_df, ["lang"], [F.desc("n"), "ngram"], profile_size, "rank"
    )
    return ranked_df.select("lang", (F.col("rank") - 1).alias("rank"), "ngram")


def identify_languages(
    documents: DataFrame,
    profiles: DataFrame,
    profile_size: int = PROFILE_SIZE,
    max_profile_rows: int = MAX_PROFILE_ROWS,
) -> DataFrame:
    """Add or replace `lang_pred`, the language whose profile is nearest to that of the full `text`, and its `score`.

    Uses the out-of-place distance: the sum of rank differences over the text's most frequent n-grams, with a penalty
    of `profile_size` for each n-gram missing from the language profile. The score is 1 - distance / maximum distance.
    Ties are broken by language name. The result is `und` with score 0 if the text is null or has no letters, or if
    there are no profiles. Each prediction depends only on the row's text, so duplicate rows get identical results and
    empty input returns no rows. The profiles are broadcast; exceeding `max_profile_rows` raises a ValueError.
    """
    profile_table = (
        profiles.where(F.col("rank") < profile_size)
        .limit(max_profile_rows + 1)
        .toArrow()
    )
    if len(profile_table) > max_profile_rows:
        raise ValueError(
            f"the profiles have more than {max_profile_rows} rows; is lang really a language?"
        )
    model = broadcast_model(
        documents.sparkSession, _LanguageProfiles(profile_table, profile_size)
    )
    prediction = map_texts(
        text_column(),
        lambda texts: model.value.identify(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(documents, prediction)


class _LanguageProfiles:
    """The n-gram ranks of all languages, sorted by n-gram for binary search."""

    def __init__(self, profiles: pa.Table, size: int):
        self._size = size
        self._languages = sorted(set(profiles["lang"].to_pylist()))
        codes = np.array(
            [_encode_ngram(ngram) for ngram in profiles["ngram"].to_pylist()], np.int64
        )
        order = np.argsort(codes)
        self._codes = codes[order]
        self._owners = pc.index_in(
            profiles["lang"], pa.array(self._languages, pa.string())
        ).to_numpy()[order]
        self._ranks = profiles["rank"].to_numpy()[order]

    def identify(self, texts: pa.Array) -> pa.Array:
        predictions = [self._nearest(ngrams) for ngrams in _extract_ngrams(texts)]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    def _nearest(self, ngrams: np.ndarray) -> tuple[str, float]:
        if not len(ngrams) or not self._languages:
            return UNDETERMINED, 0.0
        codes, counts = np.unique(ngrams, return_counts=True)
        text_profile = codes[np.argsort(-counts, kind="stable")[: self._size]]
        starts = np.searchsorted(self._codes, text_profile)
        text_ranks, offsets = expand_runs(
            np.searchsorted(self._codes, text_profile, "right") - starts
        )
        match_indices = starts[text_ranks] + offsets
        ngram_scores = self._size - np.abs(self._ranks[match_indices] - text_ranks)
        lang_scores = np.bincount(
            self._owners[match_indices], ngram_scores, len(self._languages)
        )
        return self._languages[lang_scores.argmax()], lang_scores.max() / (
            self._size * len(text_profile)
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            chunks = (
                np.concatenate(_extract_ngrams(texts[row_slice]))
                for row_slice in slice_by_bytes(texts)
            )
            codes, counts = map(
                np.concatenate,
                zip(*(np.unique(chunk, return_counts=True) for chunk in chunks)),
            )
            by_code = KeyGroups(codes.view(np.uint64))
            ngrams = pa.array(map(_decode_ngram, by_code.keys[0].tolist()), lang.type)
            totals = by_code.reduce(np.add, counts)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "ngram": ngrams, "n": totals}
            )


def _extract_ngrams(texts: pa.Array) -> list[np.ndarray]:
    """Return the encoded n-grams of each text, including repeats. A text with no letters gives an empty array."""
    padded = [f" {text or ''}  " for text in texts.to_pylist()]
    offsets = sizes_to_offsets(np.array([len(text) for text in padded]))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    normalized = np.zeros(code_points.max() + 1, np.int64)
    is_letter = np.zeros(code_points.max() + 1, bool)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        category = unicodedata.category(chr(code_point))[0]
        normalized[code_point], is_letter[code_point] = (
            ord(chr(code_point).lower()[0]) if category in "LM" else _SPACE_CODE_POINT
        ), category == "L"

    characters = normalized[code_points]
    in_word = characters != _SPACE_CODE_POINT
    unigrams = characters[:-2] << _SHIFTS[0]
    bigrams = unigrams | characters[1:-1] << _SHIFTS[1]
    codes = np.stack([unigrams, bigrams, bigrams | characters[2:]])
    is_valid = np.stack([in_word[:-2], in_word[:-2] | in_word[1:-1], in_word[1:-1]])
    stops = np.where(
        np.logical_or.reduceat(is_letter[code_points], offsets[:-1]),
        offsets[1:] - 2,
        offsets[:-1],
    )
    return [
        codes[:, start:stop][is_valid[:, start:stop]]
        for start, stop in zip(offsets, stops)
    ]


def _encode_ngram(ngram: str) -> int:
    return sum(ord(character) << shift for character, shift in zip(ngram, _SHIFTS))


def _decode_ngram(code: int) -> str:
    return "".join(
        chr(code >> shift & (1 << _CODE_POINT_BITS) - 1) for shift in _SHIFTS
    ).rstrip("\0")
