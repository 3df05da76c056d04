"""URL filter: fixed rules first, then a tree of path templates.

Fixed rules name a host and the beginning of a path.  URLs that no rule covers
are judged by what their site looks like: per host, URL paths form a tree of
segments.  Segments that vary (numbers, identifiers) become wildcards, and
branches whose share of known bad URLs does not differ from their siblings'
are merged into one wildcard as well, so that what remains are the few
templates that matter.  A template is rejected when the smoothed share of bad
URLs among those it covers is too high.  Known good and bad URLs come from the
fixed rules.  Built-in Spark functions only.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from advisory_lake.llm import tables


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


BLOCK, ALLOW = "block", "allow"
RULES = (
    Rule("net", "/", BLOCK),
    Rule("example.net", "/en/", ALLOW),
    Rule("example.com", "/de/", BLOCK),
    Rule("org", "/fr/", ALLOW),
)

#: Levels of the template tree; deeper segments fall under their ancestor.
DEPTH = 3
#: Weight, in URLs, of a parent's share of bad URLs in its templates' shares.
SMOOTHING = 5.0
#: Templates with a larger smoothed share of bad URLs are rejected.
MAX_BAD_SHARE = 0.5
#: Standard errors by which a branch must differ from its siblings to stay apart.
DISTINCT_ERRORS = 3.0
WILDCARD = "*"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty for null and for text without ``://``."""
    raw = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null.  Rules
    of equal length are taken in the order of host and path."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host, r.path)):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


def _segment(path: Column, level: int) -> Column:
    """A path's segment at a level, generalised where it varies: digits, long
    hexadecimal or mixed identifiers.  Null beyond the path's end."""
    raw = F.get(F.filter(F.split(path, "/"), lambda s: s != ""), F.lit(level))
    return F.when(raw.rlike(r"\d"), F.regexp_replace(F.regexp_replace(raw, r"^[0-9a-fA-F-]{8,}", WILDCARD), r"\d+", WILDCARD)
                  ).otherwise(raw)


def _branches(counts: DataFrame, level: int) -> DataFrame:
    """(host, t, seg, step) for each segment below template ``t``: the segment
    itself if its share of bad URLs stands out from its siblings', else a
    wildcard."""
    below = counts.groupBy("host", "t", F.col(f"s{level}").alias("seg")).agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    family = below.groupBy("host", "t").agg(F.sum("bad").alias("all_bad"), F.sum("n").alias("all_n"))
    rest_n = F.col("all_n") - F.col("n")
    share = (F.col("all_bad") + 0.5) / (F.col("all_n") + 1)
    gap = F.abs((F.col("all_bad") - F.col("bad")) / rest_n - F.col("bad") / F.col("n"))
    error = F.sqrt(share * (1 - share) * (1 / rest_n + 1 / F.col("n")))
    step = F.when((rest_n > 0) & (gap > DISTINCT_ERRORS * error), F.col("seg")).otherwise(WILDCARD)
    return below.join(family, ["host", "t"]).filter(F.col("seg").isNotNull()).select("host", "t", "seg", step.alias("step"))


def templates(urls: DataFrame, depth: int = DEPTH) -> DataFrame:
    """Template and smoothed share of bad URLs for every distinct host and
    generalised path.

    ``urls`` has host, path and bad (true, false, or null where unknown).
    Returns host, s0.. (generalised segments), template and bad_share.
    Unknown URLs count as not known to be bad.
    """
    levels = [f"s{i}" for i in range(depth)]
    shapes = tables.saved(
        urls.select("host", *[_segment(F.col("path"), i).alias(f"s{i}") for i in range(depth)], "bad")
        .groupBy("host", *levels).agg(F.count("*").alias("n"), F.sum(F.coalesce("bad", F.lit(False)).cast("long")).alias("bad")))
    everything = shapes.agg((F.sum("bad") / F.sum("n")).alias("share"))
    by_host = shapes.groupBy("host").agg(F.sum("bad").alias("b"), F.sum("n").alias("m")).crossJoin(F.broadcast(everything))
    current = shapes.join(by_host, "host").select(
        *shapes.columns, F.lit("").alias("t"),
        ((F.col("b") + SMOOTHING * F.col("share")) / (F.col("m") + SMOOTHING)).alias("bad_share"))
    for i, level in enumerate(levels):
        steps = _branches(current, i).withColumnsRenamed({"host": "_h", "t": "_t", "seg": "_s"})
        moved = current.join(steps, (F.col("host") == F.col("_h")) & (F.col("t") == F.col("_t")) & (F.col(level) == F.col("_s")), "left")
        moved = moved.select("host", *levels, "n", "bad", "bad_share", F.when(
            F.col("step").isNull(), F.col("t")).otherwise(F.concat("t", F.lit("/"), "step")).alias("t"))
        totals = moved.groupBy(F.col("host").alias("_h"), F.col("t").alias("_t")).agg(F.sum("bad").alias("b"), F.sum("n").alias("m"))
        current = tables.saved(
            moved.join(totals, (F.col("host") == F.col("_h")) & (F.col("t") == F.col("_t"))).select(
                "host", *levels, "n", "bad", "t",
                ((F.col("b") + SMOOTHING * F.col("bad_share")) / (F.col("m") + SMOOTHING)).alias("bad_share")))
    return current.select("host", *levels, F.col("t").alias("template"), "bad_share")


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict, template and bad_share per page.

    Null URLs and text without ``://`` have empty host and path; such pages are
    judged together, like one more host.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("_r", rule_for(F.col("host"), F.col("path"), rules))
    tree = templates(ruled.select("host", "path", (F.col("_r.verdict") == BLOCK).alias("bad")))
    levels = [f"s{i}" for i in range(DEPTH)]
    shaped = ruled.select("*", *[_segment(F.col("path"), i).alias(f"_s{i}") for i in range(DEPTH)])
    named = tree.withColumnRenamed("host", "_h")
    same = F.col("host") == F.col("_h")
    for level in levels:
        same = same & F.col(f"_{level}").eqNullSafe(F.col(level))
    return shaped.join(named, same, "left").select(
        "page_id", "host", "path", F.col("_r.rule").alias("rule"),
        F.coalesce("_r.verdict", F.when(F.col("bad_share") > MAX_BAD_SHARE, BLOCK).otherwise(ALLOW)).alias("verdict"),
        "template", "bad_share")


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge(tables.read(spark, tables_dir, "pages"))
