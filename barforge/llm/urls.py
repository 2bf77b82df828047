"""URL filtering in which a decision holds for every address of a page.

Rules allow or block hosts and paths. Pages that redirect to each other or name
a common canonical address are one page under several addresses: connected
components over those links spread a decision from the addresses that a rule
fits to those that none fits. Where a component has both, allowing goes first.
"""

from __future__ import annotations

import html as markup
import re
from functools import reduce
from html.entities import html5
from typing import NamedTuple
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.components import connected_components


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Tags that can name another address of the page, or the one that relative addresses start from.
_TAGS = r"(?is)<(?:link|meta|base)\b[^>]*>"
_TELLING = r"(?is)^<base|canonical|refresh"
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
#: In attributes, a name without semicolon before a letter, digit or "=" is no entity: ``?a=1&copy=2``.
_ENTITY = re.compile(r"&(?:#(?:\d+|[xX][0-9a-fA-F]+);?|[A-Za-z][A-Za-z0-9]*(?:;|(?![A-Za-z0-9=])))")
_REFRESH = re.compile(r"""\s*[\d.]*[\s;,]*(?:url\s*=\s*)?(?:"([^"]*)|'([^']*)|(.*))""", re.IGNORECASE | re.DOTALL)


def host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """An address without scheme and fragment, which do not tell pages apart."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host(url) != "", F.concat(host(url), path(url), query))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits, or null.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    none = F.lit(None).cast("struct<rule:string,verdict:string>")

    def or_else(other, rule):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        return F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(other)

    return reduce(or_else, reversed(longest_first), none)


def attributes(tag: str) -> dict[str, str]:
    """Attributes of a tag by lower-case name, with entities decoded; the first of a name counts."""

    def decoded(entity: re.Match) -> str:
        return markup.unescape(entity[0]) if entity[0][1] == "#" else html5.get(entity[0][1:], entity[0])

    found = {}
    for name, *values in _ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), _ENTITY.sub(decoded, "".join(values)))
    return found


def targets(url: str | None, tags: list[str]) -> list[str]:
    """Absolute addresses that canonical links and refreshes among a page's tags lead to."""
    start, named = None, []
    for tag in tags:
        has = attributes(tag)
        kind = tag[1:5].lower()
        if kind == "base":
            start = has.get("href") if start is None else start
        elif kind == "link" and "canonical" in has.get("rel", "").lower().split():
            named.append(has.get("href", ""))
        elif kind == "meta" and has.get("http-equiv", "").strip().lower() == "refresh":
            leads = _REFRESH.match(has.get("content", ""))
            named.append("".join(leads.groups("")) if leads else "")
    absolute = []
    for target in filter(None, map(str.strip, named)):
        try:
            absolute.append(urljoin(urljoin(url or "", (start or "").strip()), target))
        except ValueError:  # no address, such as one with an open bracket in its host
            continue
    return [a for a in absolute if re.match(r"[A-Za-z][A-Za-z0-9+.-]*://", a)]


def named_addresses(url: Column, html: Column) -> Column:
    """Other addresses of a page by its HTML: canonical link and refresh targets, made absolute."""

    @F.pandas_udf("array<string>")
    def of(urls: pd.Series, tags: pd.Series) -> pd.Series:
        return pd.Series([targets(u, t) for u, t in zip(urls, tags, strict=True)], dtype=object)

    tags = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(_TAGS), F.lit(0))
    return of(url, F.filter(tags, lambda t: t.rlike(_TELLING)))


def judge(pages: DataFrame, links: DataFrame, key: str, url: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Rows ``<key>, host, path, rule, verdict`` for every page.

    ``links`` has pairs of urls, ``source`` and ``target``, that are one page. A
    page that no rule fits gets the decision of its other addresses, allow
    before block, and is allowed if they have none. A null url has an empty host and path.
    """
    judged = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url")).select(
        "_key",
        address(F.col("_url")).alias("address"),
        host(F.col("_url")).alias("host"),
        path(F.col("_url")).alias("path"),
        fitting_rule(host(F.col("_url")), path(F.col("_url")), rules).alias("own"),
    )
    ends = links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b"))
    groups = connected_components(ends, "a", "b")
    by_rule = fitting_rule(host(F.concat(F.lit("://"), "node")), path(F.concat(F.lit("://"), "node")), rules)["verdict"]
    # "allow" sorts before "block", and nulls do not count.
    decisions = groups.withColumn("verdict", by_rule).groupBy("component").agg(F.min("verdict").alias("spread"))
    aliases = groups.join(decisions, "component").where("spread is not null").select(F.col("node").alias("address"), "spread")
    return judged.join(aliases, "address", "left").select(
        F.col("_key").alias(key),
        "host",
        "path",
        "own.rule",
        F.coalesce("own.verdict", "spread", F.lit("allow")).alias("verdict"),
    )


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the standard rules and the links in its HTML."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    links = pages.select(F.col("url").alias("source"), F.explode(named_addresses(F.col("url"), F.col("html"))).alias("target"))
    return judge(pages, links, "page_id", "url", RULES)
