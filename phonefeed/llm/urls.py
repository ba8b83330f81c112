"""URL filter: explicit rules, and block decisions that follow redirects and canonical links.

A page that moves keeps its reputation. URLs that redirect or point to each other as
canonical form a connected component, whether they were crawled or only named in a link. A
page without a rule of its own is blocked when the rules block an alias, unless they
explicitly allow another one.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonefeed.llm.components import connected_components
from phonefeed.llm.storage import Workspace

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Parameters that only track where a visitor came from.
TRACKING = r"(?i)(?<=[?&])(?:utm_\w+|ref|fbclid|gclid)=[^&#]*&?"
CANONICAL_LINKS = (
    r"""(?is)<link\b[^>]*\brel=["']?canonical\b[^>]*\bhref=["']?([^"'\s>]+)""",
    r"""(?is)<link\b[^>]*\bhref=["']?([^"'\s>]+)["']?[^>]*\brel=["']?canonical\b""",
    r"""(?is)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*\burl=["']?([^"'\s>]+)""",
)
# Ways to write an ampersand inside an HTML attribute.
AMPERSAND = r"(?i)&(?:amp|#0*38|#x0*26);"


def host_of(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty without ``://`` or for NULL."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty without ``://`` or for NULL."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def page_key(url: Column) -> Column:
    """The same text for URLs that differ only in scheme, tracking or fragment; NULL without a host.

    It reads ``host/path?query``; an empty path is ``/``, as that is what a browser asks for.
    """
    query = F.regexp_extract(F.regexp_replace(url, TRACKING, ""), r"(?s)\?([^#]*)", 1)
    path = F.when(path_of(url) == "", "/").otherwise(path_of(url))
    return F.when(host_of(url) != "", F.concat(host_of(url), path, F.lit("?"), F.rtrim(query, F.lit("&"))))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken; a query or fragment stays as it is."""
    steps = F.filter(F.split(F.regexp_extract(path, r"(?s)^[^?#]*", 0), "/"), lambda s, i: (i > 0) & (s != "."))
    none = F.array().cast("array<string>")
    taken = F.aggregate(
        steps,
        none,
        lambda done, s: F.when(s != "..", F.concat(done, F.array(s))).otherwise(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))),
    )
    return F.concat(F.lit("/"), F.array_join(taken, "/"), F.regexp_extract(path, r"(?s)[?#].*$", 0))


def resolve(url: Column, to: Column) -> Column:
    """The URL that a link target names on the page ``url``; NULL for ``mailto:`` and the like."""
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(url), r"(?s)^/(.*/)?", 1))
    return (
        F.when(to.rlike(r"^(?i)[a-z][a-z\d+.-]*://"), to)
        .when(to.rlike(r"^(?i)[a-z][a-z\d+.-]*:"), F.lit(None))
        .when(to.startswith("//"), F.concat(F.lit("http:"), to))
        .when(site == "", F.lit(None))
        .when(to.startswith("#"), url)
        .when(to.startswith("?"), F.concat(site, path_of(url), to))
        .when(to.startswith("/"), F.concat(site, _without_dots(to)))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, to))))
    )


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL without one."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``(a, b)`` page keys joined by a canonical link or a refresh redirect in the HTML.

    An end without a host is NULL.
    """
    targets = F.array(*[F.nullif(F.regexp_extract(F.col(html_column), p, 1), F.lit("")) for p in CANONICAL_LINKS])
    links = pages.select(F.col(url_column).alias("url"), F.explode(F.array_compact(targets)).alias("to"))
    target = F.regexp_replace("to", AMPERSAND, "&")
    return links.select(page_key(F.col("url")).alias("a"), page_key(resolve(F.col("url"), target)).alias("b"))


def judge_urls(
    pages: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    redirects: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """``(<id>, host, path, rule, verdict)`` for every row of ``pages``.

    ``redirects`` may add known ``(from_url, to_url)`` pairs to those found in the HTML. A
    NULL URL, or one without ``://``, has an empty host and path, fits no rule, has no
    aliases and is allowed. Repeated rows stay repeated; no rows give no rows.
    """
    work = Workspace(pages.sparkSession, "urls")
    url = F.col(url_column)
    judged = pages.select(F.col(id_column).alias("page"), host_of(url).alias("host"), path_of(url).alias("path"), page_key(url).alias("key"))
    judged = judged.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))

    links = page_links(pages, url_column, html_column)
    if redirects is not None:
        links = links.union(redirects.select(page_key(F.col("from_url")), page_key(F.col("to_url"))))
    groups = connected_components(links, "a", "b", work)

    # A key holds host and path, so the rules also judge aliases that were never crawled.
    named = F.concat(F.lit("://"), "node")
    verdicts = groups.select("component", matching_rule(host_of(named), path_of(named), rules)["verdict"].alias("verdict"))
    tainted = verdicts.groupBy("component").agg(F.max(F.col("verdict") == ALLOW).alias("allowed"), F.max(F.col("verdict") == BLOCK).alias("blocked"))
    tainted = tainted.where("blocked AND NOT allowed").select("component")
    aliases = groups.join(tainted, "component").select(F.col("node").alias("key"), F.lit(BLOCK).alias("inherited"))
    return judged.join(aliases, "key", "left").select(
        F.col("page").alias(id_column),
        "host",
        "path",
        "own.rule",
        F.coalesce("own.verdict", "inherited", F.lit(ALLOW)).alias("verdict"),
    )
