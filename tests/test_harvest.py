"""Test the harvest pipeline against a sequential reference crawler. All test pages are synthetic."""

import datetime
import html
import json
import re
import time
from collections import defaultdict
from html.parser import HTMLParser
from itertools import count

import pytest

from marketlens.harvest import queries, sql
from marketlens.harvest.markup import (
    NEXT_BUTTON_CLASS,
    extract_first_paragraph,
    parse_listing,
)
from marketlens.harvest.payload_files import convert_payload_files, read_payload_folder
from marketlens.harvest.reviews import to_external_reviews, read_harvest
from marketlens.harvest.urls import REVIEW_URL_TEMPLATE
from marketlens.runtime import parallel_map
from tests.support import EDGE_CASE_STRINGS, assert_same_rows, query_rows, write_tables


def build_listing_html(items: str = "", next_url: str | None = None) -> str:
    button = (
        f'<li class="{NEXT_BUTTON_CLASS}"><a href="{html.escape(next_url)}">next</a></li>'
        if next_url
        else ""
    )
    return f'<main id="root-app"><div><div><section><ol>{items}</ol><ul>{button}</ul></section></div></div></main>'


def build_card_html(link: str) -> str:
    return f"<li><div><div>{link}</div></div></li>"


def build_product_cards_html(*product_ids: int) -> str:
    return "".join(
        build_card_html(f'<a href="/MLB-{product_id}-x">x</a>')
        for product_id in product_ids
    )


def payload(*reviews: object, message: object = None) -> str:
    return json.dumps({"message": message, "reviews": reviews})


def build_review_payload(rating: object = 5, text: object = "bom") -> str:
    return payload({"rating": rating, "comment": {"content": {"text": text}}})


def make_fetched_page(
    url: str,
    body: str | None,
    status: int | None = 200,
    hour: int = 0,
    category: str | None = None,
) -> dict:
    fetched_at = datetime.datetime(2022, 5, 1, hour)
    return {
        "url": url,
        "body": body,
        "status": status,
        "fetched_at": fetched_at,
        "start_category": category,
    }


def make_review_response(
    product_id: int, offset: int, body: str | None, primary: str = "true", **kwargs
) -> dict:
    return make_fetched_page(
        REVIEW_URL_TEMPLATE % (product_id, primary, offset), body, **kwargs
    )


def write_fetched_pages(folder, fetches: list[dict]) -> str:
    return write_tables(
        folder,
        fetched_pages=[
            {"fetch_id": fetch_id, **row} for fetch_id, row in enumerate(fetches)
        ],
    )


@pytest.mark.parametrize(
    ("items", "links"),
    [
        (build_card_html("<A\n HREF='/a'>x</A>") * 2, ["/a", "/a"]),
        (
            build_card_html(
                '<a title="1 > 0" data-href="/no" href=/a href="/second">x</a>'
            ),
            ["/a"],
        ),
        (build_card_html("<a title='href=\"/no\"' href = '/a'>x</a>"), ["/a"]),
        (
            build_card_html(
                '<a href="/a?x=1&amp;y=&#50;&copy=3&ordem=4&eacute;">x</a>'
            ),
            ["/a?x=1&y=2&copy=3&ordem=4é"],
        ),
        (build_card_html("<a name=top>x</a><a href>x</a>"), [""]),
        (
            build_card_html(
                '<img src=x><br><svg><path d="z"/></svg></span><a href="/a">x</a>'
            ),
            ["/a"],
        ),
        (
            '<li><div><div><a href="/a">x<li><div><p>text<div><a href="/b">',
            ["/a", "/b"],
        ),
        (
            build_card_html(
                '<!-- <a href="/no"> --><script>"<a href=/no>"</SCRIPT><![if x]><a href="/a">1 < 2</a>'
            ),
            ["/a"],
        ),
        (build_card_html('<div><a href="/deeper">x</a></div>'), ["/deeper"]),
        (
            build_card_html('<div><a href="/deeper">x</a></div><a href="/a">x</a>'),
            ["/a"],
        ),
        (build_card_html('<span><a href="/no">x</a></span>'), []),
        ("<li data-base=/c/><div><div><a href=/a/>x</a></div></div></li>", ["/a/"]),
        (
            build_card_html('<a href="/a">x</a><script>')
            + build_card_html('<a href="/no">x</a>'),
            ["/a"],
        ),
    ],
)
def test_extracts_links_from_malformed_html(items, links):
    assert parse_listing(build_listing_html(items)).links == links


def test_unmatched_end_tags_in_deeply_nested_page_do_not_stall_parser():
    start_time = time.perf_counter()
    assert parse_listing(
        "<div>" * 40_000
        + "</span>" * 40_000
        + build_listing_html(build_product_cards_html(1234))
    ).links == ["/MLB-1234-x"]
    assert time.perf_counter() - start_time < 10


def test_next_link_must_be_direct_child_of_exact_next_button():
    non_matching_html = f"""
        <li class="{NEXT_BUTTON_CLASS} off"><a href="/no">x</a></li>
        <div class="{NEXT_BUTTON_CLASS}"><a href="/no">x</a></div>
        <li class="{NEXT_BUTTON_CLASS}"><b><a href="/no">x</a></b><a>x</a></li>"""
    assert (
        parse_listing(
            non_matching_html
            + build_listing_html(next_url="/2?a&b")
            + build_listing_html(next_url="/3")
        ).next_url
        == "/2?a&b"
    )
    assert (
        parse_listing(
            build_listing_html(next_url="/cut").partition(">next")[0]
        ).next_url
        is None
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<html><!-- <p>no</p> --><pre>no</pre><P class=x>a &lt;b&gt; &amp;lt; <i>c</i></P><p>no</p>",
            "a <b> &lt; c",
        ),
        ("<p>first<p>second", "first"),
        ("<body><p>cut &quot;off", 'cut "off'),
        ("<p>&#" + "9" * 5000, "&#" + "9" * 5000),
        ("<html><body>no paragraph</body></html>", None),
    ],
    ids=range(5),
)
def test_extract_first_paragraph(markup, text):
    assert extract_first_paragraph(markup) == text


def test_response_bodies_are_decoded_by_json_type(spark, tmp_path):
    invalid_ratings = ["-2", " 4", "4\n", "٣", 4.0, True, [4], 2**31, "9" * 30]
    cases = [
        (build_review_payload(), "review", 5, "bom"),
        (
            f"<html><body><p>{html.escape(build_review_payload(text='a <b> & c'))}</p></body></html>",
            "review",
            5,
            "a <b> & c",
        ),
        (build_review_payload("007", ""), "review", 7, ""),
        (build_review_payload(-2, 12), "review", -2, None),
        *[
            (build_review_payload(rating), "review", None, "bom")
            for rating in invalid_ratings
        ],
        (payload({}, {"rating": 1, "comment": "x"}), "review", None, None),
        (payload({"rating": 1, "comment": "x"}), "review", 1, None),
        (payload({"rating": None, "comment": None}), "review", None, None),
        (payload({"rating": 3}, message="hidden"), "skip", None, None),
        *[
            (payload({"rating": 3}, message=message), "end", None, None)
            for message in (None, "", 7, ["x"])
        ],
        *[
            (body, "broken", None, None)
            for body in (
                None,
                "",
                "null",
                build_review_payload()[:-1],
                build_review_payload() + " x",
                f"[{build_review_payload()}]",
                payload(),
                payload("{}"),
            )
        ],
        (json.dumps({"reviews": {"rating": 1, "likes": 0}}), "broken", None, None),
        (payload(None), "broken", None, None),
        (
            '{"reviews": [{"rating": 1, "likes": 0, "likes": 1, "rating": 4}]}',
            "review",
            4,
            None,
        ),
        ('{"reviews": [{"rating": 2, "likes": %s}]}' % ("9" * 5000), "review", 2, None),
        (
            build_review_payload(3, "half a pair \ud83d"),
            "review",
            3,
            "half a pair \N{REPLACEMENT CHARACTER}",
        ),
        *[
            (body, "broken", None, None)
            for body in (
                build_review_payload() + ', "whole"] junk',
                build_review_payload(float("nan")),
                "[" * 99_999,
            )
        ],
    ]
    folder = write_fetched_pages(
        tmp_path,
        [
            make_review_response(1000, offset, case[0])
            for offset, case in enumerate(cases)
        ],
    )
    expected = [("1000", offset, False, *case[1:]) for offset, case in enumerate(cases)]
    assert_same_rows(queries.decode_review_responses(spark, folder), expected)


def test_payload_read_returns_one_row_per_element_and_reports_unreadable_files(
    spark, tmp_path
):
    elements = [
        build_review_payload("4", "a"),
        "null",
        '"text"',
        payload(),
        build_review_payload(2**31, 7),
        payload({"rating": 3}, {"rating": 1}),
    ]
    edge_case_json = json.dumps(
        [json.loads(build_review_payload(text=text)) for text in EDGE_CASE_STRINGS],
        indent=2,
        ensure_ascii=False,
    )
    bodies = [
        f" [{', '.join(elements)}]\n",
        edge_case_json,
        "[]",
        None,
        "",
        f"[{build_review_payload()}",
        "[1][2]",
        build_review_payload(),
    ]
    files = [
        {"file_id": file_id, "category": "a/b", "body": body}
        for file_id, body in enumerate(bodies)
    ]
    reviews_df = queries.payload_array_read(
        spark, write_tables(tmp_path, payload_files=files), f"{tmp_path}/out"
    )

    expected = [
        (0, "a/b", n, *fields)
        for n, fields in enumerate([(4, "a"), *[(None, None)] * 4, (3, None)])
    ]
    assert_same_rows(
        reviews_df,
        expected + [(1, "a/b", n, 5, text) for n, text in enumerate(EDGE_CASE_STRINGS)],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/unreadable.parquet"),
        [(n, "a/b") for n in range(3, 8)],
    )


def test_payload_folder_is_read_in_filename_order_and_overwrites_previous_output(
    spark, sample, empty, tmp_path
):
    folder = tmp_path / "saved"
    output_path = f"{tmp_path}/out"
    folder.mkdir()
    assert (
        read_payload_folder(spark, str(folder)).isEmpty()
        and queries.payload_array_read(spark, empty).isEmpty()
    )
    assert not queries.payload_array_read(spark, sample, output_path).isEmpty()
    for name, body in {
        "_outros": f"[{build_review_payload(1)}]",
        "casa + jardim": f"[{build_review_payload(2)},\n{build_review_payload(3)}]",
        "x": "",
    }.items():
        (folder / f"{name}.json").write_text(body)
    expected = [
        (0, "_outros", 0, 1, "bom"),
        (1, "casa + jardim", 0, 2, "bom"),
        (1, "casa + jardim", 1, 3, "bom"),
    ]
    assert_same_rows(
        convert_payload_files(read_payload_folder(spark, str(folder)), output_path),
        expected,
    )
    assert_same_rows(
        spark.read.parquet(f"{output_path}/unreadable.parquet"), [(2, "x")]
    )


class ReferencePageParser(HTMLParser):
    """Collect links from well-formed HTML using the standard library parser."""

    def __init__(self, body: str):
        super().__init__()
        self.path, self.anchors = [], []
        self.feed(body)

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        if tag == "a" and "href" in attributes:
            self.anchors.append(("/".join(self.path), attributes["href"]))
        if tag not in ("meta", "img", "br"):
            self.path.append(
                "next"
                if attributes.get("class") == NEXT_BUTTON_CLASS
                else attributes.get("id", tag)
            )

    def handle_endtag(self, tag):
        self.path.pop()

    def below(self, path_suffix: str) -> list[str]:
        return [
            href
            for parent_path, href in self.anchors
            if parent_path.endswith(path_suffix)
        ]


def compute_expected_results(folder: str) -> dict[str, list[tuple]]:
    """Return the expected rows for each harvest query by name, plus the link sampling pool under "pool"."""
    fetches_sql = "SELECT url, status, body, start_category FROM fetched_pages ORDER BY fetched_at, fetch_id"
    fetches = query_rows(folder, fetches_sql)
    latest_by_url = {url: (status, body) for url, status, body, _ in fetches}
    pages = {
        url: ReferencePageParser(body or "")
        for url, (status, body) in latest_by_url.items()
        if status == 200
    }
    responses = {
        row[:2]: row[3:] for row in query_rows(folder, sql.DECODE_REVIEW_RESPONSES)
    }
    results = defaultdict(list)

    for url, page in pages.items():
        item_path = "root-app/div/div/section/ol/li/div/div"
        for position, href in enumerate(
            page.below(item_path) or page.below(f"{item_path}/div"), start=1
        ):
            id_match = re.search(r"/MLB-?([0-9]{4,})", href)
            results["extract_links"].append(
                (url, position, href, id_match and id_match[1])
            )

    for category, start_url in {
        (category, url) for url, _, _, category in fetches if category is not None
    }:
        visited, url = [], start_url
        while url in pages and url not in visited:
            visited.append(url)
            results["follow_pagination"].append(
                (category, start_url, len(visited), url)
            )
            url = next(iter(pages[url].below("/next")), None)
    reachable_pages = {(row[0], row[3]) for row in results["follow_pagination"]}
    pool = [
        (category, *link[2:])
        for category, url in reachable_pages
        for link in results["extract_links"]
        if link[0] == url
    ]

    for product_id in {link[3] for link in results["extract_links"]} - {None}:
        categories = {
            category for category, _, listed_id in pool if listed_id == product_id
        }
        for offset in count():
            outcome, score, comment = responses.get(
                (product_id, offset), ("missing", None, None)
            )
            if outcome == "review":
                results["review_harvest"] += [
                    (category, product_id, offset, score, comment)
                    for category in categories
                ]
            if outcome in ("missing", "broken"):
                urls = [
                    REVIEW_URL_TEMPLATE % (product_id, primary, offset)
                    for primary in ("true", "false")
                ]
                results["pending_review_requests"].append(
                    (product_id, offset, outcome, *urls)
                )
            if outcome not in ("review", "skip"):
                break
    results["pool"] = pool
    return results


@pytest.fixture
def tangled(tmp_path) -> str:
    """Write cyclic, merging and broken pagination chains, plus products covering every review stop condition."""
    end_payload = payload({"state": "none"})
    hidden_payload = payload({"state": "hidden"}, message="hidden")
    return write_fetched_pages(
        tmp_path / "data",
        [
            make_fetched_page(
                "/a1",
                build_listing_html(build_product_cards_html(9999), "/stale"),
                category="a/b = 100%",
            ),
            make_fetched_page(
                "/a1",
                build_listing_html(build_product_cards_html(1001, 1001, 12), "/a2?x&y"),
                hour=1,
            ),
            make_fetched_page(
                "/a2?x&y",
                build_listing_html(build_product_cards_html(1002, 1003), "/a3"),
            ),
            make_fetched_page(
                "/a3", build_listing_html(build_product_cards_html(1004), "/a2?x&y")
            ),
            make_fetched_page(
                "/b1",
                build_listing_html(build_product_cards_html(1005), "/a3"),
                category="007",
            ),
            make_fetched_page(
                "/b1",
                build_listing_html(build_product_cards_html(1005), "/a3"),
                category="",
            ),
            make_fetched_page(
                "/c1",
                build_listing_html(build_product_cards_html(1006), "/c2"),
                category="c",
            ),
            make_fetched_page(
                "/c2", build_listing_html(build_product_cards_html(9998))
            ),
            make_fetched_page("/c2", "error", status=503),
            make_fetched_page(
                "/e1",
                build_listing_html("", REVIEW_URL_TEMPLATE % (1008, "true", 0)),
                category="e",
            ),
            make_review_response(1008, 0, build_listing_html("", "/e3")),
            make_fetched_page("/e3", build_listing_html()),
            make_fetched_page("/down", None, status=None, category="d"),
            make_fetched_page(
                "/unreached", build_listing_html(build_product_cards_html(1007))
            ),
            *[
                make_review_response(1001, offset, build_review_payload(text=text))
                for offset, text in enumerate([None, *EDGE_CASE_STRINGS])
            ],
            *[
                make_review_response(1002, offset, body)
                for offset, body in enumerate(
                    [
                        build_review_payload(),
                        hidden_payload,
                        build_review_payload(1),
                        end_payload,
                        build_review_payload(),
                    ]
                )
            ],
            make_review_response(1003, 0, build_review_payload(text="stale")),
            make_review_response(1003, 0, "gone", status=404, hour=1),
            make_review_response(
                1003,
                0,
                build_review_payload(text="fallback"),
                primary="false",
                status=500,
            ),
            make_review_response(1003, 2, build_review_payload(text="after a gap")),
            *[
                make_review_response(1004, offset, body)
                for offset, body in enumerate(
                    [build_review_payload(4.0), "{", build_review_payload()]
                )
            ],
            make_review_response(1005, 999_999_999, build_review_payload()),
            make_review_response(1007, 0, build_review_payload()),
        ],
    )


@pytest.mark.parametrize("data", ["tangled", "sample", "empty"])
def test_harvest_queries_match_reference_crawler(spark, request, data):
    folder = request.getfixturevalue(data)
    expected = compute_expected_results(folder)
    query_names = [
        "extract_links",
        "follow_pagination",
        "pending_review_requests",
        "review_harvest",
    ]
    *results, draws = parallel_map(
        spark,
        lambda name: getattr(queries, name)(spark, folder).collect(),
        [*query_names, "product_draws_per_category"],
    )
    for name, rows in zip(query_names, results):
        assert_same_rows(rows, expected[name])

    pools = defaultdict(list)
    for category, href, _ in expected["pool"]:
        pools[category].append(href)
    expected_draws = [
        (category, draw_no, len(pool))
        for category, pool in pools.items()
        for draw_no in range(1, 111)
    ]
    assert_same_rows([row[:3] for row in draws], expected_draws)
    assert all(row.href in pools[row.category] for row in draws)


def test_harvest_rerun_overwrites_previous_output(spark, tangled, tmp_path):
    output_path = tmp_path / "harvest"
    queries.review_harvest(spark, tangled, str(output_path))
    assert (
        len(list(output_path.glob("payloads/name=*")))
        == len(list(output_path.glob("reviews/name=*")))
        == 3
    )
    rerun_folder = write_fetched_pages(
        tmp_path / "later",
        [
            make_fetched_page(
                "/x", build_listing_html(build_product_cards_html(1234)), category="x"
            ),
            make_review_response(1234, 0, build_review_payload()),
        ],
    )
    assert_same_rows(
        queries.review_harvest(spark, rerun_folder, str(output_path)),
        [("x", "1234", 0, 5, "bom")],
    )
    assert_same_rows(
        to_external_reviews(read_harvest(spark, str(output_path))), [("x", 0, 5, "bom")]
    )
