"""HTML parsers for listing links and first-paragraph text.

Spark's XPath functions require well-formed XML, which these pages are not.
"""

import re
from collections import defaultdict
from html.entities import html5 as named_entities
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Product links are located under the element with this id, at the first of these relative paths that matches any.
ROOT_ID = "root-app"
LINK_PATHS = (
    "/div/div/section/ol/li/div/div/a",
    "/div/div/section/ol/li/div/div/div/a",
)
NEXT_BUTTON_CLASS = "andes-pagination__button andes-pagination__button--next"

# From the HTML standard: void elements (no end tag), and elements that implicitly close an open paragraph.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p"
    " pre section table ul".split()
)

_MAX_PATH_LENGTH = max(map(len, LINK_PATHS))
_NAMED_ENTITY = re.compile(r"&([a-zA-Z][0-9a-zA-Z]*[;=]?)")
_OVERSIZED_ENTITY = re.compile(r"&(?=#[0-9]{21})")


class Listing(NamedTuple):
    """A listing page's product links in document order, and the URL of its 'next' button."""

    links: list[str]
    next_url: str | None


class _ListingParser(HTMLParser):
    """Collect product links and the next-page URL.

    Open elements are tracked on a stack of (tag, path, is_next_button). The path is None outside the root element
    or once it is too long to match a link path.
    """

    def __init__(self):
        super().__init__()
        self.links = {path: [] for path in LINK_PATHS}
        self.next_url = None
        self._open = [("", None, False)]
        self._depths = defaultdict(lambda: [0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            return
        innermost_tag = self._open[-1][0]
        if tag == "li" or tag == innermost_tag == "a":
            self.handle_endtag(tag)
        if self._open[-1][0] == "p" and tag in BLOCK_TAGS:
            self.handle_endtag("p")

        attributes = dict(reversed(attrs))
        _, parent_path, in_next_button = self._open[-1]
        path = (
            f"{parent_path}/{tag}"
            if parent_path is not None and len(parent_path) < _MAX_PATH_LENGTH
            else None
        )
        if tag == "a" and "href" in attributes:
            if path in self.links:
                self.links[path].append(attributes["href"] or "")
            if in_next_button and self.next_url is None:
                self.next_url = attributes["href"] or ""
        is_next_button = tag == "li" and attributes.get("class") == NEXT_BUTTON_CLASS
        self._depths[tag].append(len(self._open))
        self._open.append(
            (tag, "" if attributes.get("id") == ROOT_ID else path, is_next_button)
        )

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open `tag` and its descendants. An `li` is only matched within the innermost list."""
        depth = self._depths[tag][-1]
        if tag != "li" or depth > max(self._depths["ol"][-1], self._depths["ul"][-1]):
            while 0 < depth < len(self._open):
                self._depths[self._open.pop()[0]].pop()


class _ParagraphParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.pieces, self._inside = None, False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.handle_endtag(tag)
        if tag == "p" and self.pieces is None:
            self.pieces, self._inside = [], True

    def handle_endtag(self, tag: str) -> None:
        self._inside = self._inside and tag not in BLOCK_TAGS

    def handle_data(self, data: str) -> None:
        if self._inside:
            self.pieces.append(data)


def _feed_parser(parser: HTMLParser, html: str) -> None:
    # Python raises on int conversion of thousands of digits, so escape oversized numeric entities to keep them as text.
    parser.feed(_OVERSIZED_ENTITY.sub("&amp;", html))
    parser.close()


def parse_listing(html: str) -> Listing:
    """Parse a listing page. As in a browser, `&copy=1` in a link is treated as a query parameter, not an entity."""
    parser = _ListingParser()
    _feed_parser(
        parser,
        _NAMED_ENTITY.sub(
            lambda match: (
                match[0] if match[1] in named_entities else f"&amp;{match[1]}"
            ),
            html,
        ),
    )
    return Listing(next(filter(None, parser.links.values()), []), parser.next_url)


def extract_first_paragraph(html: str) -> str | None:
    """Return the text of the first paragraph with entities decoded, or None if there is no paragraph."""
    parser = _ParagraphParser()
    _feed_parser(parser, html)
    return None if parser.pieces is None else "".join(parser.pieces)


def parse_listing_column(body: Column) -> Column:
    """Apply `parse_listing` to a column and return a struct. A null body is treated as an empty page."""

    @F.arrow_udf("links array<string>, next_url string")
    def parse_listings_udf(bodies: pa.Array) -> pa.Array:
        struct_type = pa.struct(
            [("links", pa.list_(pa.string())), ("next_url", pa.string())]
        )
        return pa.array(
            [
                parse_listing(html) if html else ([], None)
                for html in bodies.to_pylist()
            ],
            struct_type,
        )

    return parse_listings_udf(body)
