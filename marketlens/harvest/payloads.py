"""Parsers for the competitor's JSON review payloads.

Spark's JSON functions ignore trailing text after a value, do not distinguish 5 from "5", or reject duplicate keys
unless the session is configured otherwise. Payloads are therefore parsed with the standard library in Arrow UDFs.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.harvest.markup import extract_first_paragraph

# Response outcomes: a review, a hidden review to skip, the end of a product's reviews, or a malformed response.
REVIEW = "review"
SKIP = "skip"
END = "end"
BROKEN = "broken"

_REVIEW_FIELDS = {"score": pa.int32(), "comment": pa.string()}
_RATING_STRING_PATTERN = re.compile("0*([0-9]{1,10})")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def parse_response_column(body: Column) -> Column:
    """Parse a response body into its `outcome` and, for a review, its `score`, `comment` and raw JSON `payload`."""

    @F.arrow_udf("outcome string, score int, comment string, payload string")
    def parse_responses_udf(bodies: pa.Array) -> pa.Array:
        # Error pages and end markers repeat often, so dictionary-encode the batch to parse each distinct body once.
        encoded = bodies.fill_null("").dictionary_encode()
        struct_type = pa.struct(
            {"outcome": pa.string(), **_REVIEW_FIELDS, "payload": pa.string()}
        )
        return pa.array(
            [_parse_response(text) for text in encoded.dictionary.to_pylist()],
            struct_type,
        ).take(encoded.indices)

    return parse_responses_udf(body)


def parse_review_array(body: Column) -> Column:
    """Extract `score` and `comment` from each JSON array element; null unless the body is exactly one valid array."""

    def extract_reviews(payloads: object) -> list[tuple] | None:
        return (
            [
                _extract_score_and_comment(_get_first_review(payload))
                for payload in payloads
            ]
            if isinstance(payloads, list)
            else None
        )

    @F.arrow_udf("array<struct<score: int, comment: string>>")
    def parse_arrays_udf(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [extract_reviews(_try_parse_json(text.as_py())) for text in bodies],
            pa.list_(pa.struct(_REVIEW_FIELDS)),
        )

    return parse_arrays_udf(body)


def _parse_response(body: str) -> tuple:
    json_text = extract_first_paragraph(body) if body.startswith("<") else body
    payload = _try_parse_json(json_text)
    review = _get_first_review(payload)
    message = _get_nested(payload, "message")
    if not isinstance(review, dict):
        return BROKEN, None, None, None
    if len(review) == 1:
        return SKIP if message and isinstance(message, str) else END, None, None, None
    return REVIEW, *_extract_score_and_comment(review), json_text


def _try_parse_json(text: str | None) -> object:
    """Parse JSON, returning None if it is invalid. `parse_constant=int` rejects the non-standard NaN and Infinity."""
    try:
        return json.loads(text or "", parse_constant=int, parse_int=_parse_json_int)
    except (ValueError, RecursionError):
        return None


def _parse_json_int(digits: str) -> int | float:
    """Parse an integer, using float for long values so that Python's int digit limit cannot fail the whole payload."""
    return int(digits) if len(digits) < 20 else float(digits)


def _get_nested(value: object, *keys: str) -> object:
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _get_first_review(payload: object) -> object:
    reviews = _get_nested(payload, "reviews")
    return reviews[0] if reviews and isinstance(reviews, list) else None


def _extract_score_and_comment(review: object) -> tuple[int | None, str | None]:
    """Return a review's score and comment. Each is None if it is missing or invalid."""
    rating = _get_nested(review, "rating")
    text = _get_nested(review, "comment", "content", "text")
    if isinstance(rating, str) and (match := _RATING_STRING_PATTERN.fullmatch(rating)):
        rating = int(match[1])
    score = rating if type(rating) is int and -(2**31) <= rating < 2**31 else None
    return score, (
        _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", text)
        if isinstance(text, str)
        else None
    )
