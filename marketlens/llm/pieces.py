"""Normalises and pre-tokenizes text for byte-pair encoding, as configured in a tokenizer.json file."""

import functools
import json
import re
import unicodedata
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

# The byte-level pre-tokenizer's pattern preserves whitespace; the common word-level pattern drops it.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


class PreTokenizer:
    """Applies the normalizer and pre-tokenizer from a tokenizer.json file.

    Python and the tokenizers library use different Unicode versions, and disagree on the case and category of recently
    added characters. Text containing any falls back to the library's implementation, which is several times slower.
    """

    def __init__(self, normalizer: dict | None, pre_tokenizer: dict | None):
        self._pattern = regex.compile(
            _get_split_pattern(_get_steps(pre_tokenizer, "pretokenizers"))
        )
        self.drops_white_space = self._pattern.pattern == _WORD_SPLIT_PATTERN
        redundant_step = _COLLAPSE_SPACES if self.drops_white_space else None
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_steps(normalizer, "normalizers")
            if step != redundant_step
        ]

        legacy_chars = "".join(
            chr(codepoint)
            for codepoint in range(0x10000)
            if unicodedata.ucd_3_2_0.category(chr(codepoint)) != "Cn"
        )
        self._recent_character = re.compile(f"[^{re.escape(legacy_chars)}]")
        config = {"normalizer": normalizer, "pre_tokenizer": pre_tokenizer}
        self._library = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )

    def pieces(self, text: str) -> list[str]:
        if not text.isascii() and self._recent_character.search(text):
            text = (
                self._library.normalizer.normalize_str(text)
                if self._library.normalizer
                else text
            )
            return [
                text[start:stop]
                for _, (start, stop) in self._library.pre_tokenizer.pre_tokenize_str(
                    text
                )
            ]
        for normalize in self._normalizers:
            text = normalize(text)
        return (
            [text]
            if self.drops_white_space and text.isalpha()
            else self._pattern.findall(text)
        )


def _get_steps(config: dict | None, key: str) -> list[dict]:
    return [] if config is None else config.get(key, [config])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] in ("NFC", "NFD", "NFKC", "NFKD"):
        return functools.partial(unicodedata.normalize, step["type"])
    if step["type"] == "Lowercase":
        # The tokenizers library lowercases each character independently, so sigma never takes its word-final form.
        return lambda text: text.replace("Σ", "σ").lower()
    if step == _COLLAPSE_SPACES:
        return functools.partial(regex.compile(r"\s+").sub, " ")
    raise ValueError("this kind of normalizer is not supported")


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_SPLIT_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if not regex.compile(pattern).groups:
            return pattern
    raise ValueError("this kind of pre-tokenizer is not supported")
