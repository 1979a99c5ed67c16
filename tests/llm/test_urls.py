"""Tests for URL rules, link extraction and aliases. All URLs and pages are synthetic."""

import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from tests.compare import get_physical_plan, collect_sorted_tuples
from tickwright.llm.filters.aliases import alias_classes
from tickwright.llm.filters.links import extract_alias_links, resolve_url
from tickwright.llm.filters.urls import filter_urls, create_rule_table
from tickwright.llm.plans import URL_RULES

PAGE_SCHEMA = "page_id long, url string, html string"


def make_canonical_link_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (None, "", "", None, "allow"),
        (
            "HTTP://WWW.Example.ORG/es/1?x=/y#z",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("http://a.com/de/x", "a.com", "/de/x", "com/de/", "block"),
        ("http://a.com/de/x", "a.com", "/de/x", "com/de/", "block"),
        ("http://a.com:80/de/x", "a.com:80", "/de/x", None, "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org?to=http://a.com/de/", "example.org", "", None, "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://tie.net/a", "tie.net", "/a", "tie.net", "allow"),
        ("http://É.com/fr/", "É.com", "/fr/", "com/fr/", "allow"),
    ]
    pages = spark.createDataFrame(
        [(None, row[0], None) for row in expected], PAGE_SCHEMA
    )
    pages_with_collisions = pages.withColumns(
        {
            name: F.lit(1)
            for name in ("host", "rule", "verdict", "domain", "node", "length")
        }
    )
    edge_case_rules = [
        ("block", "tie.net", None),
        ("allow", "TIE.net", ""),
        ("block", None, "/"),
        ("warn", "org", "/ES/"),
    ]
    result = filter_urls(
        pages_with_collisions, create_rule_table(spark, [*URL_RULES, *edge_case_rules])
    )
    assert (
        collect_sorted_tuples(result, "url", "host", "path", "rule", "verdict")
        == expected
    )
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("EvalPython", "InArrow", "InPandas")
    )


def test_block_propagates_to_aliases_but_not_through_allowlisted_url(spark):
    pages = [
        (
            1,
            "http://mirror.net/a?utm_source=x#top",
            make_canonical_link_html("https://spam.com/de/1"),
        ),
        (
            2,
            "https://short.net/b",
            "x" * 500_000 + "<META content='0; URL=//mirror.net/a' HTTP-EQUIV=Refresh>",
        ),
        (3, "https://moved.net", ""),
        (4, "https://good.org/c", make_canonical_link_html("https://spam.com/de/1")),
        (
            5,
            "https://behind-good.net/d",
            make_canonical_link_html("https://good.org/c"),
        ),
        (
            6,
            "https://spam.com/de/2",
            make_canonical_link_html("https://named-by-spam.net/e"),
        ),
        (7, "https://named-by-spam.net/e", make_canonical_link_html("e")),
        (8, "https://mirror.net/a?page=2", None),
        (9, None, make_canonical_link_html("https://spam.com/de/1")),
    ]
    redirect_rows = [("http://moved.net/", "//short.net/b"), (None, None)]
    redirects = spark.createDataFrame(redirect_rows, "url string, target string")
    result = filter_urls(
        spark.createDataFrame(pages, PAGE_SCHEMA),
        create_rule_table(spark, URL_RULES),
        redirects,
    )
    assert collect_sorted_tuples(
        result.where("verdict = 'block'"), "page_id", "blocked_alias"
    ) == [
        *((page_id, "://spam.com/de/1") for page_id in (1, 2, 3)),
        (6, None),
        (7, "://spam.com/de/2"),
    ]
    assert result.count() == len(pages)


def test_extracts_links_only_from_valid_canonical_and_refresh_tags(spark):
    html = (
        f"<!-- {make_canonical_link_html('/comment')} --><script>s = '{make_canonical_link_html('/script')}'</script>"
        '<link rel="stylesheet" href="/style"><link data-href="/data" rel="canonical"><a rel="canonical" href="/a">'
        "<meta http-equiv='refresh' content='30'><LINK\nhref=' /real?a=1&amp;b=2 ' REL='alternate Canonical'/>"
    )
    links = extract_alias_links(
        spark.createDataFrame([(1, "http://a.net/x", html)], PAGE_SCHEMA)
    )
    assert collect_sorted_tuples(links, "target") == [("http://a.net/real?a=1&b=2",)]


def test_resolve_url_matches_urljoin(spark):
    references = (
        "g ./g/ /g //h/g ?y #s g?y#s . .. ../g ../../../g g/../h ftp://h/".split()
    )
    cases = [
        (base, reference)
        for base in ("http://a/b/c/d?q", "https://a")
        for reference in references
    ]
    df = spark.createDataFrame(cases, "base string, reference string")
    resolved = collect_sorted_tuples(
        df.select("*", resolve_url(F.col("base"), F.col("reference")))
    )
    assert resolved == sorted(
        (base, reference, urljoin(base, reference)) for base, reference in cases
    )


def test_alias_classes_handles_chain_star_and_degenerate_edges(spark, as_if_large):
    nodes = random.Random(1).sample(range(1000), 100)
    chain, (hub, *spokes) = nodes[:30], nodes[30:]
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, hub) for spoke in spokes * 2),
        (None, hub),
        (1001, 1001),
    ]
    components = alias_classes(spark.createDataFrame(edges, "a int, b int"))
    assert collect_sorted_tuples(components) == sorted(
        (node, min(members)) for members in (chain, nodes[30:]) for node in members
    )


def test_handles_empty_inputs(spark):
    pages = spark.createDataFrame([(1, "http://a.com/de/", None)], PAGE_SCHEMA)
    assert collect_sorted_tuples(
        filter_urls(pages, create_rule_table(spark, [])), "rule", "verdict"
    ) == [(None, "allow")]
    assert (
        collect_sorted_tuples(
            filter_urls(pages.limit(0), create_rule_table(spark, URL_RULES))
        )
        == []
    )
