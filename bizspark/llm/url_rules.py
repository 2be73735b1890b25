"""Block and allow rules for web addresses that also reach a page's other addresses.

Rules name a host, with all its subdomains, and the start of a path. A blocked page often
has further addresses that redirect to it or name it as canonical. Those links join
addresses into groups, found as connected components, and a group shares its verdict.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizspark.llm.common import connected_components, saved

_ADDRESS = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"


def host(url: Column) -> Column:
    """The host of an address, A-Z in lower case; empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """The path of an address up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def canonical_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source, target`` for every page that names another address as canonical or refreshes to it.

    A target without a host, such as ``/de/x``, is taken from the page's own address.
    """
    tag = F.regexp_extract(html, r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*>", 0)
    refresh = F.regexp_extract(html, r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*>", 0)
    likely = F.col(html).rlike(r"(?i)\b(?:canonical|refresh)\b")
    targets = F.array(F.regexp_extract(tag, r"(?i)\bhref\s*=\s*[\"']?([^\s\"'>]+)", 1),
                      F.regexp_extract(refresh, r"(?i)\burl\s*=\s*[\"']?([^\s\"'>]+)", 1))
    return (pages.where(likely).select(F.col(url).alias("source"), F.explode(targets).alias("target"))
            .where("target != '' AND source IS NOT NULL").select("source", _absolute("source", "target").alias("target"))
            .where("contains(target, '://')"))


def _absolute(page: str, target: str) -> Column:
    def joined(page: str, target: str) -> str | None:
        try:
            return urljoin(page, target)
        except ValueError:  # a malformed host
            return None

    @F.pandas_udf("string")
    def of(pages: pd.Series, targets: pd.Series) -> pd.Series:
        return pd.Series([joined(p, t) for p, t in zip(pages, targets)], dtype=object)
    return of(page, target)


def matching_rules(addresses: DataFrame, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """The longest rule of each address: ``url, rule, ruled``; addresses without one are left out.

    ``addresses`` has distinct ``url``; ``rules`` are (host, path, verdict). An address is
    looked up under its host and every parent domain, so the work doesn't grow with the rules.
    """
    table = addresses.sparkSession.createDataFrame(list(rules), "rule_host string, rule_path string, ruled string")
    labels = F.split(host(F.col("url")), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    rule = F.concat("rule_host", "rule_path")
    return (addresses.select("url", path(F.col("url")).alias("path"), F.explode(domains).alias("rule_host"))
            .join(table, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
            .groupBy("url").agg(F.max_by(F.struct(rule.alias("rule"), "ruled"), F.struct(F.length(rule), rule)).alias("r")).select("url", "r.*"))


def judge(pages: DataFrame, rules: Iterable[tuple[str, str, str]], links: DataFrame, key: str = "page_id",
          url: str = "url") -> DataFrame:
    """``key, host, path, rule, verdict, via_alias`` for every row of ``pages``.

    ``links`` has ``source, target`` addresses of redirects and canonical links. An address's own rule decides.
    Without one, its group does: allowed if a rule allows any address of the group, else
    blocked if a rule blocks any, else allowed. Null addresses and those without ``://`` are
    allowed, with empty host and path. Repeated rows are kept; other columns aren't read.
    """
    links = links.dropna().distinct()
    known = pages.select(F.col(url).alias("url"))
    ends = links.select(F.col("source").alias("url")).union(links.select("target"))
    ruled = saved(matching_rules(known.union(ends).where("url IS NOT NULL").distinct(), rules))
    groups = saved(connected_components(links.select(F.xxhash64("source").alias("a"), F.xxhash64("target").alias("b"))))
    shared = (groups.join(ruled.select(F.xxhash64("url").alias("vertex"), "ruled"), "vertex")
              .groupBy("component").agg(F.min("ruled").alias("shared")))
    shared = groups.join(shared, "component").select(F.col("vertex").alias("node"), "shared")
    rows = pages.select(F.col(key), F.col(url).alias("url"), F.xxhash64(url).alias("node"))
    return rows.join(ruled, "url", "left").join(shared, "node", "left").select(
        key, host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "rule",
        F.coalesce("ruled", "shared", F.lit("allow")).alias("verdict"),
        (F.col("ruled").isNull() & F.col("shared").isNotNull()).alias("via_alias"))
