import re
from itertools import product

import pytest

from marketlens.llm.digest_index import DigestIndex
from marketlens.llm.url_filter import judge_urls
from marketlens.runtime import create_local_df
from tests.llm.support import get_executed_plan, with_conflicting_columns
from tests.support import assert_same_rows

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def make_pages_df(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


def rules(spark, rows):
    return create_local_df(spark, rows, "host string, path string, verdict string")


def reference_filter_decision(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for domain, prefix, verdict in RULES
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_longest_matching_rule_takes_precedence(spark):
    hosts = [
        "org",
        ".org",
        "Example.ORG",
        "a.b.example.org",
        "xexample.org",
        "x.com",
        "xcom",
        "x.org:80",
        "É.net",
        "",
    ]
    paths = [
        "",
        "/",
        "/es",
        "/es/",
        "/ES/",
        "/en/12?x",
        "/en/2",
        "/fr/#/de/",
        "?/de/",
        "/de/\n",
        "/x://y.org/",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        None,
        "",
        "example.org/es/",
        "://",
        urls[3],
        f"http://{'a.' * 50_000}com/de/{'b' * 50_000}",
    ]
    decisions_df = judge_urls(make_pages_df(spark, urls), rules(spark, RULES)).drop(
        "url"
    )
    assert_same_rows(
        [row[:5] for row in decisions_df.collect()],
        [(n, *reference_filter_decision(url)) for n, url in enumerate(urls)],
    )
    assert "Exchange" not in get_executed_plan(decisions_df)


def test_blocklisted_domains_are_blocked_unless_overridden_by_rule(spark):
    # The username and password are dummy test values.
    urls = [
        "x://me:pw@WWW.bad.test.:80",
        "x://bad.test/help",
        "x://notbad.test",
        "x://a.b/cd",
        "x://two.test/",
    ]
    rule_rows = [
        ("bad.test", "/help", "allow"),
        ("a.b", "/", "block"),
        ("b", "/cd", "allow"),
        (None, "/", "block"),
    ]
    rule_rows += [("two.test", None, "allow"), ("TWO.test", "", "block")]
    blocklist_df = create_local_df(
        spark, [("Bad.test",), ("bad.test",), (None,), ("",)], "domain string"
    )
    decisions_df = judge_urls(
        with_conflicting_columns(make_pages_df(spark, urls), "host", "verdict"),
        rules(spark, rule_rows),
        blocklist_df,
    )
    assert decisions_df.orderBy("page_id").select(
        "rule", "blocked_domain", "verdict"
    ).collect() == [
        (None, "bad.test", "block"),
        ("bad.test/help", "bad.test", "allow"),
        (None, None, "allow"),
        ("a.b/", None, "block"),
        ("two.test", None, "block"),
    ]


@pytest.mark.parametrize(
    "options", [{}, {"digest_bits": 4}, {"copy_to_executors": True}]
)
def test_index_lookup_is_exact_with_multiple_files_and_digest_collisions(
    spark, tmp_path, options
):
    entries_df = create_local_df(
        spark,
        [(f"é{n}", n % 4 == 0) for n in range(0, 1000, 2)],
        "entry string, flag boolean",
    )
    index = DigestIndex.build(
        entries_df, str(tmp_path), entries_per_file=100, **options
    )
    found, flags = index.probe([f"é{n}" for n in range(1000)])
    assert len(index.files) == 5
    assert (found.tolist(), flags.tolist()) == (
        [True, False] * 500,
        [True, False, False, False] * 250,
    )


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    assert (
        judge_urls(make_pages_df(spark, ["http://a.test/"]), rules(spark, []))
        .first()
        .verdict
        == "allow"
    )
    assert judge_urls(make_pages_df(spark, []), rules(spark, RULES)).collect() == []
    for rule in [
        ("a.test", "/", None),
        ("a.test", "docs", "block"),
        ("a.test/docs", "", "block"),
    ]:
        with pytest.raises(ValueError, match="a rule needs"):
            judge_urls(make_pages_df(spark, []), rules(spark, [rule]))
