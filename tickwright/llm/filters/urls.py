"""Allow or block pages using URL rules, and propagate blocks to each page's aliases.

A blocked page is often reachable at other URLs: mirrors, short links, moved domains. Redirects and
canonical links group these into connected components, and blocking one member blocks the component.
This module uses only DataFrame operations, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm.filters.aliases import alias_classes
from tickwright.llm.filters.links import (
    address,
    extract_alias_links,
    host,
    path,
    resolve_url,
)
from tickwright.operators.joins import lookup_join
from tickwright.storage import materialize

ALLOW, BLOCK = "allow", "block"

_URL_KEY_COLUMNS = ["host", "path"]


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for `filter_urls` from a short list of (action, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(rows.cast("array<struct<action: string, host: string, path: string>>"))
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign each page a `verdict` of allow or block.

    `pages` has `url` and `html`. `rules`, which may be of any size, has `action`, `host` and `path`.
    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    matching rule applies, with ties resolved in favour of allow.

    A page with no matching rule is blocked if it is an alias of a blocked URL, and allowed otherwise.
    Aliases are linked transitively and in both directions by the canonical links and refresh
    redirects in `html` and by `redirects`, a crawl table of `url` and `target`. An explicit allow
    takes precedence: the URL is never blocked, and blocks do not propagate through it.

    Returns every input row with `html` dropped and these columns added or overwritten: `host`, `path`,
    `rule` (the matching rule's host and path, or null), `verdict`, `address` (the URL normalised for
    alias matching) and `blocked_alias` (the minimum blocked address that it inherits a block from).

    A null URL, or one without `://`, has an empty host and path and is allowed. Null HTML yields no
    links, and long HTML is not truncated. Duplicate rows get the same verdict. Rules with an unknown action
    or no host are ignored, and a null rule path matches every path. With no rules, all pages are allowed.
    """
    rules = _prepare_rules(rules)
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(
            redirects.select("url", resolve_url(F.col("url"), F.col("target")))
        )
    edges = materialize(
        links.select(
            address(F.col("url")).alias("a"), address(F.col("target")).alias("b")
        ),
        "links",
    )

    url = F.col("url")
    keyed_pages = pages.drop("html", "rule", "verdict", "blocked_alias")
    keyed_pages = keyed_pages.withColumns(
        {"host": host(url), "path": path(url), "address": address(url)}
    )
    with_rules = lookup_join(
        keyed_pages, _match_rules(keyed_pages, rules), _URL_KEY_COLUMNS, "left"
    )
    with_aliases = lookup_join(
        with_rules,
        _find_blocked_aliases(edges, rules),
        ["address"],
        "left",
        sized_by=keyed_pages,
    )
    blocked_alias = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
    verdict = F.coalesce(
        "verdict", F.when(blocked_alias.isNotNull(), BLOCK).otherwise(ALLOW)
    )
    return with_aliases.withColumns(
        {"verdict": verdict, "blocked_alias": blocked_alias}
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    normalised = rules.select(
        F.col("action").alias("verdict"),
        host(F.concat(F.lit("://"), "host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    valid_rules = normalised.where(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("domain") != "")
    )
    return materialize(valid_rules.distinct(), "url-rules")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `verdict` for each distinct `host` and `path` that matches a rule.

    Each URL is first joined to the rule prefix lengths for its domains, then equi-joined on its own path
    prefixes of those lengths. This avoids comparing it with every rule of a domain that has many.
    """
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    prefix_lengths = materialize(
        rules.select("domain", F.length("prefix").alias("length")).distinct(),
        "rule-lengths",
    )
    domains = urls.select(
        *_URL_KEY_COLUMNS,
        F.explode(_domain_suffixes(F.col("host"), max_labels)).alias("domain"),
    )
    prefixes = lookup_join(domains, prefix_lengths, ["domain"]).withColumn(
        "prefix", F.left("path", "length")
    )
    matches = lookup_join(prefixes, rules, ["domain", "prefix"])

    rule = F.concat("domain", "prefix")
    best_match = F.max(
        F.struct(
            F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
        )
    ).alias("best")
    return materialize(
        matches.groupBy(*_URL_KEY_COLUMNS)
        .agg(best_match)
        .select(*_URL_KEY_COLUMNS, "best.rule", "best.verdict"),
        "rulings",
    )


def _domain_suffixes(hostname: Column, max_labels: int) -> Column:
    """Return the distinct suffixes of `hostname` with 1 to `max_labels` domain labels."""
    return F.array_distinct(
        F.array(
            *(
                F.substring_index(hostname, ".", -count)
                for count in range(1, max_labels + 1)
            )
        )
    )


def _find_blocked_aliases(edges: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each `address` in a component with a blocked member, and the minimum such member as `blocked_alias`."""
    node = F.col("node")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).dropna().distinct()
    nodes = materialize(
        nodes.withColumns({"host": host(node), "path": path(node)}), "linked-addresses"
    )
    verdicts = materialize(
        lookup_join(nodes, _match_rules(nodes, rules), _URL_KEY_COLUMNS).select(
            "node", "verdict"
        ),
        "linked-verdicts",
    )

    filtered_edges = edges
    for endpoint in edges.columns:
        allowed = verdicts.where(F.col("verdict") == ALLOW).withColumnRenamed(
            "node", endpoint
        )
        filtered_edges = (
            lookup_join(filtered_edges, allowed, [endpoint], "left", edges)
            .where(F.col("verdict").isNull())
            .drop("verdict")
        )

    components = alias_classes(filtered_edges)
    blocked = components.join(verdicts.where(F.col("verdict") == BLOCK), "node")
    blocked_components = materialize(
        blocked.groupBy("root").agg(F.min("node").alias("blocked_alias")),
        "blocked-classes",
    )
    blocked_aliases = lookup_join(components, blocked_components, ["root"]).select(
        node.alias("address"), "blocked_alias"
    )
    return materialize(blocked_aliases, "blocked-aliases")
