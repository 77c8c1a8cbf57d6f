"""Tests for URL rule matching and alias resolution, using synthetic sites and pages."""

import re

from reeltally.llm.queries import URL_RULES, page_verdicts
from reeltally.llm.url_filter import classify_pages, build_rule_table
from reeltally.llm.urls import extract_alias_links
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    fold,
    create_dataframe,
    query_sample,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def by_the_rules(url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (fold(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.partition('/')[0]}")
        and path.startswith(rule[rule.index("/") :])
    ]
    rule = max(matching_rules, key=len, default=None)
    return host, path, rule, URL_RULES.get(rule, "allow")


def canonical_link_html(href):
    return f'<head><link rel="canonical" href="{href}"></head>'


def test_applies_longest_rule_matching_host_or_parent_domain(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "file:///es/",
        "http://org/",
        "http://example.org",
        "x://org?/es/",
    ]
    urls += [
        "HTTP://A.Example.ORG/es/1?q=://#f",
        "http://myexample.org/es/",
        "http://example.org/ES/",
    ]
    urls += [
        "http://example.org/en/10",
        "http://example.org/en/2",
        "http://É.com/de/",
        "http://a.com:80/fr/",
    ]
    urls += [
        "http://a.com#/de/",
        "http://a.net/?u=http://a.com/de/",
        f"http://{'a.' * 50_000}com/de/\n",
    ]
    pages = with_conflicting_columns(
        create_dataframe(
            spark,
            ((page_id, url, None) for page_id, url in enumerate(urls)),
            PAGES_SCHEMA,
        )
    )
    actual = collect_sorted_rows(
        classify_pages(pages, build_rule_table(spark, URL_RULES))
    )
    assert [row[1:5] for row in actual] == list(map(by_the_rules, urls))


def test_scales_to_many_rules_and_pages_on_one_host(spark):
    # A cross join of these rules and pages would take 2.5 billion comparisons.
    ids = spark.range(50_000)
    pages = ids.selectExpr(
        "id page_id", "'http://m.big.net/é' || id || '.html' url", "'' html"
    )
    verdict_expr = "if(id % 3 = 0, 'block', 'allow') verdict"
    rules = ids.selectExpr("'big.net' host", "'/é' || id path", verdict_expr)
    assert collect_sorted_rows(
        classify_pages(pages, rules).select("page_id", "rule", "verdict")
    ) == [
        (page_id, f"big.net/é{page_id}", "allow" if page_id % 3 else "block")
        for page_id in range(50_000)
    ]


def test_extracts_alias_links_as_absolute_urls(spark):
    meta_refresh = """<meta content="0; URL='/moved'" http-equiv="Refresh">"""
    cases = {
        canonical_link_html("https://b.net/x?a=1&amp;b=2"): "https://b.net/x?a=1&b=2",
        "<LINK href='/top' REL=canonical />": "http://a.net/top",
        canonical_link_html("//c.net/"): "https://c.net/",
        canonical_link_html("./../../../up/?q=/.."): "http://a.net/up/?q=/..",
        canonical_link_html("next.html"): "http://a.net/dir/sub/next.html",
        canonical_link_html("?page=2"): "http://a.net/dir/sub/page?page=2",
        "x" * 2_000_000 + meta_refresh: "http://a.net/moved",
    }
    no_alias_cases = [
        None,
        "",
        '<meta http-equiv="refresh" content="30">',
        '<link rel="icon" href="/i">',
    ]
    no_alias_cases += [
        f"<!-- {canonical_link_html('/old')} -->",
        f"<script>'{canonical_link_html('/js')}'</script>",
        "<link " * 50_000,
    ]
    pages = create_dataframe(
        spark,
        (
            (1, "http://a.net/dir/sub/page?x#y", html)
            for html in [*cases, *no_alias_cases]
        ),
        PAGES_SCHEMA,
    )
    assert sorted(row.target for row in extract_alias_links(pages).collect()) == sorted(
        cases.values()
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rules = build_rule_table(
        spark, {"Bad.net/": "block", "good.net": "allow", "www.half.net/x": "block"}
    )
    pages = [
        (1, "http://hop0.net/", None),
        (
            2,
            "http://mirror.net/a",
            canonical_link_html("https://www.hop5.net?utm_source=feed#top"),
        ),
        (3, "http://good.net/a", canonical_link_html("http://mirror.net/a")),
        (4, "http://beyond.net/", canonical_link_html("http://good.net/a")),
        (5, "http://mirror.net/a?page=2", canonical_link_html("")),
        (6, "http://loop.net/a", canonical_link_html("b")),
        (7, "http://loop.net/b", canonical_link_html("a")),
        (8, "https://half.net:443/x/", None),
        (9, "http://www.half.net/x", None),
    ]
    redirects = [
        (f"http://hop{hop}.net/", f"http://hop{hop + 1}.net/") for hop in range(20)
    ]
    redirects += [
        ("http://hop20.net/", "http://bad.net/never-crawled"),
        (None, "http://bad.net/"),
        ("x", None),
    ]
    classified = classify_pages(
        create_dataframe(spark, pages, PAGES_SCHEMA),
        rules,
        create_dataframe(spark, redirects, "url string, target string"),
    )
    assert collect_sorted_rows(classified.drop("host", "path")) == [
        (1, None, "block", "bad.net/"),
        (2, None, "block", "bad.net/"),
        (3, "good.net", "allow", None),
        (4, None, "block", "bad.net/"),
        *((page_id, None, "allow", None) for page_id in (5, 6, 7)),
        (8, None, "block", "www.half.net/x"),
        (9, "www.half.net/x", "block", "www.half.net/x"),
    ]


def test_handles_conflicting_and_invalid_rules_and_duplicate_rows(spark):
    rules = [("a.net", "/", "block"), ("a.net", "/", "allow"), ("b.net", None, "block")]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("a.net", "/x", "maybe"),
        ("a.net", "/x", None),
    ]
    pages = [(1, "http://a.net/x", None)] * 2
    pages += [
        (None, "http://b.net", None),
        (2, None, canonical_link_html("http://b.net")),
    ]
    classified = classify_pages(
        create_dataframe(spark, pages, PAGES_SCHEMA),
        create_dataframe(spark, rules * 2, "host string, path string, verdict string"),
    )
    assert collect_sorted_rows(classified.select("page_id", "verdict")) == [
        (1, "allow"),
        (1, "allow"),
        (2, "allow"),
        (None, "block"),
    ]


def test_empty_tables(spark):
    assert (
        classify_pages(
            create_dataframe(spark, [], PAGES_SCHEMA), build_rule_table(spark, {})
        ).collect()
        == []
    )


def test_sample_verdicts_match_reference_implementation(spark, sample):
    pages = query_sample(sample, "SELECT page_id, url FROM pages ORDER BY 1")
    actual = collect_sorted_rows(page_verdicts(spark, sample).drop("blocked_by"))
    assert actual == [(page_id, *by_the_rules(url)) for page_id, url in pages]
