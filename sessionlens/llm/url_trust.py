"""URL filter: explicit rules first, then trust and distrust spread over the graph of sites.

A rule names a host and a path prefix; it covers the host and its subdomains, and the longest fitting rule
decides. Pages that no rule reaches are judged by links. The nodes of the graph are areas: a path prefix that a
rule sets apart on a host, or the rest of the host. So a rule for a path speaks for links from and to that path,
and never for the other pages of the host. Trust is a personalised PageRank from allowed areas along links: whom
they link to is likely good. Distrust runs against the links from blocked areas: who links to them is likely bad, the
more so the larger the share of its own links that leads there, however many others link there too.
Links inside a host are navigation and do not count. A host, without the paths set apart, also counts as linked,
both ways, with the domain it is a part of if that occurs as well. An area is blocked when its distrust reaches a
threshold and exceeds its trust.

The graph holds one row per pair of areas, however many pages link them; each round is one join and one
aggregation, and ends up in a shared scratch table. Only column expressions are used.

Defined results: a null url or one without ``://`` has an empty host and path, fits no rule and is allowed, as is
any area without evidence. Repeated rows are judged alike.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..scratch import Scratch

#: (verdict, rule); a rule is a host, a slash, and the rest of a path prefix.
Rules = tuple[tuple[str, str], ...]

LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?(//[^/?#"'\s<>][^?#"'\s<>]*+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next slash, question mark, hash or the end, A-Z lower-cased."""
    return _lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def fitting_rule(host: Column, path: Column, rules: Rules) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``; null if none fits."""
    choice = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        made = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        choice = F.when(fits, made) if choice is None else choice.when(fits, made)
    return choice if choice is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def area_of(host: Column, path: Column, rules: Rules) -> Column:
    """The host and the path prefix of the fitting rule; just ``host/`` if no rule sets the path apart."""
    rule = fitting_rule(host, F.when(path == "", "/").otherwise(path), rules)["rule"]
    return F.concat(host, F.lit("/"), F.coalesce(F.regexp_extract(rule, r"^[^/]*/(.*)$", 1), F.lit("")))


def area_links(pages: DataFrame, rules: Rules, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Distinct links between areas of different hosts (``src``, ``dst``): from pages, and between a host and its parent."""
    host, to = host_of(F.col(url_col)), F.concat(F.lit(":"), F.col("link"))
    linked = (pages.select(host.alias("host"), area_of(host, path_of(F.col(url_col)), rules).alias("src"),
                           F.explode(F.array_distinct(F.regexp_extract_all(html_col, F.lit(LINK), F.lit(1)))).alias("link"))
              .select("host", "src", host_of(to).alias("to_host"), path_of(to).alias("to_path"))
              .filter("host != '' and host != to_host")
              .select("src", area_of(F.col("to_host"), F.col("to_path"), rules).alias("dst")))
    hosts = pages.select(host.alias("host")).distinct().filter("host != ''")
    parents = hosts.select("host", F.regexp_extract("host", r"^[^.]*\.(.*)$", 1).alias("parent"))
    part_of = (parents.join(hosts.select(F.col("host").alias("parent")), "parent")
               .select(F.concat("host", F.lit("/")).alias("src"), F.concat("parent", F.lit("/")).alias("dst")))
    return linked.union(part_of).union(part_of.select("dst", "src")).distinct()


def spread(seeds: DataFrame, links: DataFrame, damping: float = 0.5, tolerance: float = 1e-3) -> DataFrame:
    """Trust and distrust per area (``area``, ``trust``, ``distrust``).

    ``seeds`` has ``area``, ``trust`` and ``distrust`` (from 0 to 1) for every area with pages. ``damping`` is how much of
    a score is passed on. An area shares its trust among the areas that it links to, and has the mean distrust of these. Rounds go on until no score changes by more than ``tolerance``; the change shrinks by
    ``damping`` each time, so their number depends on these two settings and not on the graph.
    """
    scratch = Scratch(seeds.sparkSession, "url-trust")
    degree = links.groupBy("src").agg(F.count("*").alias("n"))
    weighted = links.join(degree, "src").select("src", "dst", (damping / F.col("n")).alias("share"))
    ways = scratch.keep(weighted.select("src", "dst", F.lit("trust").alias("kind"), "share")
                        .union(weighted.select("dst", "src", F.lit("distrust"), "share")))
    start = scratch.keep(seeds.select("area", F.explode(F.map_from_arrays(
        F.array(F.lit("trust"), F.lit("distrust")), F.array("trust", "distrust"))).alias("kind", "seed")).filter("seed > 0"))
    now = start.select("area", "kind", ((1 - damping) * F.col("seed")).alias("score"))
    base, change = now, 1.0 - damping
    while change > tolerance and not ways.isEmpty():
        passed = (now.join(ways, (now["area"] == ways["src"]) & (now["kind"] == ways["kind"]))
                  .select(F.col("dst").alias("area"), ways["kind"], (F.col("score") * F.col("share")).alias("score")))
        new = scratch.keep(base.union(passed).groupBy("area", "kind").agg(F.sum("score").alias("score")))
        scratch.drop(now)
        now, change = new, change * damping
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return now.groupBy("area").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: Rules, min_distrust: float = 0.1, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """Host, path, fitting rule and verdict (``allow`` or ``block``) of every page.

    Also returns the ``trust`` and ``distrust`` of the page's area. Areas that a rule allows or blocks are the seeds;
    any other area has only what reaches it over links. With the default settings, an area without trust is blocked when
    two fifths of its links lead straight to blocked areas.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    ruled = (pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
             .withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
             .withColumn("area", area_of(F.col("host"), F.col("path"), rules)))
    seed = lambda verdict: F.max(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0))
    seeds = ruled.filter("host != ''").groupBy("area").agg(seed("allow").alias("trust"), seed("block").alias("distrust"))
    scores = spread(seeds, area_links(pages, rules, url_col, html_col))
    blocked = (F.col("distrust") >= min_distrust) & (F.col("distrust") > F.col("trust"))
    return (ruled.join(scores, "area", "left")
            .select(id_col, "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
