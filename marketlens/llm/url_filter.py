"""URL filtering with allow/block rules and domain blocklists that are too large to broadcast."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columns import map_texts, text_column, with_struct_fields
from marketlens.llm.digest_index import DigestIndex
from marketlens.runtime import new_scratch_path

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PROBES_PER_SEARCH = 1 << 16


def judge_urls(
    pages: DataFrame, rules: DataFrame, blocked_domains: DataFrame | None = None
) -> DataFrame:
    """Classify each `url`, adding or replacing `host`, `path`, the matching `rule` and `blocked_domain`, and `verdict`.

    The host runs from the first :// to the next /, ? or # and is ASCII-lowercased. The path runs from there to ? or #.
    Both are empty if the URL is null or has no ://.

    Each row of `rules` has a `host`, a `path` that is empty or starts with a slash, and a `verdict`. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. The longest match wins; ties go to the
    longer host, then to the blocking rule. If no rule matches, a page is blocked when its host, without user info,
    port or trailing dot, equals or is a subdomain of a `domain` in `blocked_domains`. All other pages are allowed.
    Entries without a host are ignored, and a null path is treated as empty.

    Pages are not shuffled, so host skew adds no cost. Rows are evaluated independently with no limit on URL length,
    so duplicate rows get identical results and empty input gives empty output.
    """
    host = _lowercase_ascii(
        F.regexp_extract(
            F.coalesce(text_column("url"), F.lit("")), _HOST_AND_PATH_PATTERN, 1
        )
    )
    path = F.regexp_extract(
        F.coalesce(text_column("url"), F.lit("")), _HOST_AND_PATH_PATTERN, 2
    )
    folder = new_scratch_path(pages.sparkSession, "url-index")
    rule = _UrlRuleMatcher.build(rules, folder).longest_match(F.concat(host, path))
    domain = F.lit(None).cast("string")
    if blocked_domains is not None:
        domain_rules = blocked_domains.select("domain", F.lit(""), F.lit(BLOCK)).toDF(
            "host", "path", "verdict"
        )
        hostname = F.regexp_replace(
            F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
        )
        domain = _UrlRuleMatcher.build(domain_rules, folder).longest_match(hostname)[
            "entry"
        ]
    verdict = F.when(F.coalesce(rule["blocks"], domain.isNotNull()), BLOCK).otherwise(
        ALLOW
    )
    fields = {
        "host": host,
        "path": path,
        "rule": rule["entry"],
        "verdict": verdict,
        "blocked_domain": domain,
    }
    return with_struct_fields(
        pages, F.struct(*[value.alias(name) for name, value in fields.items()])
    )


def _lowercase_ascii(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


@dataclass(frozen=True)
class _UrlRuleMatcher:
    """An index of rules keyed by host and path. Their lengths are tracked to avoid probing keys that cannot match."""

    index: DigestIndex
    longest_host: int
    path_lengths: list[int]

    @classmethod
    def build(cls, rules: DataFrame, folder: str) -> Self:
        path = F.coalesce(text_column("path"), F.lit(""))
        normalized = rules.select(
            _lowercase_ascii(text_column("host")), path, text_column("verdict")
        ).toDF("host", "path", "verdict")
        normalized = normalized.where(F.col("host") != "")
        is_valid = (
            F.col("verdict").isin(ALLOW, BLOCK)
            & F.col("path").rlike(r"^(/|\z)")
            & ~F.col("host").contains("/")
        )
        longest_host, path_lengths, invalid_rule = normalized.agg(
            F.max(F.length("host")),
            F.sort_array(F.collect_set(F.length("path"))),
            F.min(F.when(is_valid, None).otherwise(F.struct("*"))),
        ).first()
        if invalid_rule:
            raise ValueError(
                f"a rule needs a plain host, a path from / and {ALLOW} or {BLOCK}: {tuple(invalid_rule)}"
            )
        entries = normalized.select(
            F.concat("host", "path").alias("entry"),
            (F.col("verdict") == BLOCK).alias("flag"),
        )
        return cls(DigestIndex.build(entries, folder), longest_host or 0, path_lengths)

    def longest_match(self, host_path: Column) -> Column:
        """Return the longest `entry` matching a host plus path, and its `blocks` flag. Both are null if none match."""
        return map_texts(host_path, self._match, "entry string, blocks boolean")

    def _match(self, host_paths: pa.Array) -> pa.Array:
        entries = [None] * len(host_paths)
        verdicts = [None] * len(host_paths)
        probes = (
            (row, key)
            for row, host_path in enumerate(host_paths.to_pylist())
            for key in self._keys(host_path)
        )
        while batch := list(islice(probes, _PROBES_PER_SEARCH)):
            found, block_flags = self.index.probe([key for _, key in batch])
            for hit in np.flatnonzero(found):
                row, key = batch[hit]
                if len(key) > len(entries[row] or ""):
                    entries[row], verdicts[row] = key, bool(block_flags[hit])
        return pa.array(
            zip(entries, verdicts),
            pa.struct({"entry": pa.string(), "blocks": pa.bool_()}),
        )

    def _keys(self, host_path: str) -> Iterator[str]:
        """Yield every candidate lookup key, longest host first."""
        host_end = len(host_path.partition("/")[0])
        ends = [
            host_end + length
            for length in self.path_lengths
            if host_end + length <= len(host_path)
        ]
        start = 0
        while start < host_end:
            if host_end - start <= self.longest_host:
                yield from (host_path[start:end] for end in ends)
            start = host_path.find(".", start, host_end) + 1 or host_end
