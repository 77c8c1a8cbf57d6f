"""Rule-based filtering of web pages by URL and URL aliases, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.columns import fold_case, text_or_empty
from reeltally.llm.urls import (
    canonicalize_url,
    extract_alias_links,
    extract_host,
    extract_path,
)
from reeltally.operators.frames import join_null_safe, union_all
from reeltally.operators.graphs import connected_components
from reeltally.sources.scratch import Workspace, materialize

ALLOW, BLOCK = "allow", "block"


def build_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Parse rules like ``{"example.org/ads": "block"}`` into ``host``, ``path`` and ``verdict``."""
    rule_map = F.create_map(
        *(F.lit(part) for entry in verdicts.items() for part in entry)
    )
    entries = F.explode(rule_map.cast("map<string,string>")).alias("rule", "verdict")
    host, path = (F.regexp_extract("rule", "([^/]*)(.*)", group) for group in (1, 2))
    rules = spark.range(0, 1, 1, 1).select(entries)
    return rules.select(host.alias("host"), path.alias("path"), "verdict")


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_by``.

    A rule matches by path prefix on its host and all subdomains. The longest matching rule wins,
    and allow wins ties. URLs are aliases if they have the same canonical form or are transitively
    connected by the pages' canonical links and meta refreshes, or by ``redirects`` from ``url`` to
    ``target``. A page with no matching rule is blocked if any of its aliases is blocked, whether
    or not that alias was crawled; ``blocked_by`` names the rule. An explicitly allowed page is
    never blocked, but does not unblock its aliases.

    A null or hostless URL has no rule or alias and is allowed. Null ``html`` yields no links.
    Every row is classified, even if its id is null or duplicated. Rules with a null host or an
    unknown verdict are dropped, and a null path matches all paths. Other columns are ignored.
    Pages and URLs are never truncated, and empty input returns no rows.
    """
    with Workspace() as workspace:
        redirect_links = (
            [] if redirects is None else [redirects.select("url", "target")]
        )
        links = workspace.store(
            union_all([extract_alias_links(pages), *redirect_links])
        )
        link_urls = links.select(F.explode(F.array("url", "target")).alias("url"))
        crawled = pages.select("page_id", "url", F.lit(True).alias("is_page"))
        url = F.col("url")
        url_parts = {
            "host": extract_host(url),
            "path": extract_path(url),
            "node": canonicalize_url(url),
        }
        urls = workspace.store(
            union_all([crawled, link_urls]).withColumns(url_parts).drop("url")
        )

        edges = links.select(
            canonicalize_url(url), canonicalize_url(F.col("target"))
        ).toDF("a", "b")
        aliases = connected_components(edges.where("a != b")).select(
            "node", "component"
        )
        best_rules = _find_best_matching_rules(
            urls, workspace.store(_parse_valid_rules(rules))
        )
        url_rules = join_null_safe(urls, best_rules, ["host", "path"])
        url_rules = join_null_safe(url_rules, aliases, ["node"]).withColumn(
            "node", F.coalesce("component", "node")
        )
        url_rules = workspace.store(url_rules.drop("component"))

        blocked = url_rules.where(
            (F.col("verdict") == BLOCK) & F.isnotnull("node")
        ).groupBy("node")
        blocked = blocked.agg(F.min("rule").alias("by_alias"))
        classified = join_null_safe(url_rules.where("is_page"), blocked, ["node"])
        blocked_by = F.when(F.isnull("rule"), F.col("by_alias"))
        blocked_by = blocked_by.when(F.col("verdict") == BLOCK, F.col("rule"))
        verdict = F.when(F.isnull(blocked_by), ALLOW).otherwise(BLOCK)
        classified = classified.withColumns(
            {"verdict": verdict, "blocked_by": blocked_by}
        )
        return materialize(
            classified["page_id", "host", "path", "rule", "verdict", "blocked_by"]
        )


def _parse_valid_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule's host suffix (``ending``), path prefix (``start``) and verdict."""
    return rules.where(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        fold_case(F.col("host")).alias("ending"),
        text_or_empty("path").alias("start"),
        "verdict",
    )


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each ``host`` and ``path`` with a match.

    URLs are joined on their host suffixes, then on their path truncated to each prefix length in
    those suffixes' rules. Cost per URL is thus bounded by its length, regardless of the rule count.
    """
    prefix_lengths = rules.groupBy("ending").agg(
        F.collect_set(F.length("start")).alias("cuts")
    )
    max_labels = rules.agg(F.max(_count_host_labels("ending"))).first()[0] or 1
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels))),
        lambda n_labels: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -n_labels
        ),
    )
    host_suffixes = urls.select("host", "path", F.explode(suffixes).alias("ending"))
    matches = (
        join_null_safe(host_suffixes, prefix_lengths, ["ending"], "inner")
        .withColumn(
            "cut",
            F.explode(F.filter("cuts", lambda length: length <= F.length("path"))),
        )
        .select("host", "path", "ending", F.left("path", "cut").alias("start"))
        .join(rules, ["ending", "start"])
        .withColumn("rule", F.concat("ending", "start"))
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == ALLOW, "rule", "verdict"
    )
    best_matches = matches.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def _count_host_labels(host_col: str) -> Column:
    return F.size(F.split(host_col, r"\."))
