"""URL parsing and canonicalization, and extraction of alias links from page HTML."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.columns import fold_case

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only track the traffic source.
_TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z]+|gclid|fbclid)=|^$"
# Also match comments and scripts so that tags inside them are skipped.
_ALIAS_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|(link\b[^<>]*\brel\s*=\s*["']?canonical\b[^<>]*"""
    r"""|meta\b[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b[^<>]*))"""
)
_TAG_URL_PATTERN = r"""(?i)[\s;,](?:href|url)\s*=\s*["']?([^\s"']+)"""


def extract_host(url: Column) -> Column:
    """Return the case-folded host from the first ``://`` up to ``/``, ``?`` or ``#``, or empty."""
    return fold_case(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path from the end of the host up to ``?`` or ``#``, or an empty string."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Normalize URLs that typically redirect to each other to one form; null if there is no host.

    Strips the scheme, ``www.``, default ports, trailing slashes, tracking parameters and fragment.
    """
    host = F.regexp_replace(extract_host(url), r"^www\.|:(80|443)$", "")
    params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    path = F.rtrim(extract_path(url), F.lit("/"))
    return F.when(
        host != "", F.concat(host, path, F.lit("?"), F.array_join(params, "&"))
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return the ``url`` and ``target`` of every canonical link and meta refresh in ``html``."""
    tags = F.array_remove(
        F.regexp_extract_all("html", F.lit(_ALIAS_TAG_PATTERN), 1), ""
    )
    href = F.replace(
        F.regexp_extract("tag", _TAG_URL_PATTERN, 1), F.lit("&amp;"), F.lit("&")
    )
    links = pages.select("url", F.explode(tags).alias("tag")).withColumn(
        "address", href
    )
    target = _resolve(F.col("address"), F.col("url"))
    return links.where("address != ''").select("url", target.alias("target"))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _resolve(href: Column, base_url: Column) -> Column:
    """Resolve ``href`` against ``base_url`` to an absolute URL."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    origin = F.regexp_extract(base_url, "(?s)^.*?://[^/?#]*", 0)
    base_segments = F.split(
        F.regexp_replace(extract_path(base_url), "/[^/]*$", ""), "/"
    )
    segments = F.split(F.regexp_extract(href, "^[^?#]*", 0), "/")
    resolved_path = F.array_join(
        F.aggregate(segments, base_segments, apply_segment), "/"
    )
    return (
        F.when(href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), F.concat(F.lit("https:"), href))
        .when(href.startswith("/"), F.concat(origin, href))
        .when(href.startswith("?"), F.concat(origin, extract_path(base_url), href))
        .when(href.startswith("#"), base_url)
        .otherwise(F.concat(origin, resolved_path, F.regexp_extract(href, "[?#].*", 0)))
    )
