"""Judge urls by the longest matching host and path rule.

A rule such as ``example.org/es/`` holds for its host, all subdomains and all
longer paths. With the labels of the host reversed, the urls it fits are exactly
those whose key starts with the key of the rule, that is, an interval in sorted
order. Intervals of rules are nested or apart. In one sweep over the sorted keys
of rules and urls, the innermost open interval is the longest rule that fits;
where an interval closes, the rule around it is in force again.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SWEEP_ROWS = 10_000


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    parts = r"^([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(rest, parts, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, parts, 2), F.lit(""))


def _labels(host: str) -> Column:
    return F.reverse(F.split(host, r"\."))


def _sorted_rules(rules: DataFrame) -> DataFrame:
    """Rules with the key where their interval starts and the rule around them."""
    labels = _labels("host")
    rules = (
        rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .filter("length(host) > 0")
        .select(F.size(labels).alias("depth"), F.concat(F.array_join(labels, "."), F.lit("/"), "path").alias("key"),
                F.struct((F.length("host") + F.length("path")).alias("length"), F.concat("host", "path").alias("rule"),
                         "verdict").alias("own"))
        .groupBy("depth", "key").agg(F.max("own").alias("own"))
    )
    shorter = rules.filter(F.length("key") > 1).select(
        "depth", F.col("key").alias("inner"), F.explode(F.sequence(F.lit(1), F.length("key") - 1)).alias("n")
    ).withColumn("key", F.expr("substring(inner, 1, n)"))
    around = shorter.join(rules, ["depth", "key"]).groupBy("depth", F.col("inner").alias("key")).agg(
        F.max_by("own", "n").alias("around"))
    return rules.join(around, ["depth", "key"], "left")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Match ``url`` of ``pages`` with ``rules`` (``host``, ``path``, ``verdict``).

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule`` (host
    and path of the longest rule that fits, else null) and ``verdict`` (that
    rule's, else ``default``). Length is counted in characters of host and path.

    A null url, or one without ``://``, has an empty host and path and fits no
    rule. Of rules with equal host and path the greater verdict in alphabetical
    order holds (``block`` before ``allow``); rules without a host are ignored.
    Repeated rows are judged alike, one row each; further columns play no part.

    Every distinct url is judged once. Urls are dealt at random to sweeps, each
    with all rules, so a host with a third of all pages is spread like any other.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = pages.select("host", "path").distinct()
    rules = _sorted_rules(rules)
    counts = rules.agg(F.count(F.lit(1)).alias("n"), F.collect_set("depth").alias("depths")).first()
    sweeps = urls.count() // max(_SWEEP_ROWS, 4 * counts["n"]) + 1

    labels = _labels("host")
    keys = (
        urls.withColumn("labels", labels)
        .withColumn("depth", F.explode(F.filter(F.array(*map(F.lit, sorted(counts["depths"]))).cast("array<int>"),
                                                lambda d: d <= F.size("labels"))))
        .select("depth", F.pmod(F.xxhash64("host", "path"), F.lit(sweeps)).alias("sweep"),
                F.concat(F.array_join(F.slice("labels", 1, F.col("depth")), "."), F.lit("/"), "path").cast("binary").alias("key"),
                F.lit(1).alias("kind"), F.struct("host", "path").alias("url"))
    )
    every = F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1)).cast("array<long>")).alias("sweep")
    opens = rules.select("depth", every, F.col("key").cast("binary").alias("key"), F.struct(F.col("own").alias("rule")).alias("now"))
    closes = rules.select("depth", every, F.concat(F.col("key").cast("binary"), F.lit(b"\xff")).alias("key"),
                          F.struct(F.col("around").alias("rule")).alias("now"))
    sweep = W.partitionBy("sweep", "depth").orderBy("key", "kind").rowsBetween(W.unboundedPreceding, 0)
    best = (
        opens.union(closes).withColumn("kind", F.lit(0)).unionByName(keys, allowMissingColumns=True)
        .withColumn("now", F.last("now", ignorenulls=True).over(sweep))
        .filter("kind = 1")
        .groupBy("url.host", "url.path").agg(F.max("now.rule").alias("best"))
    )
    return pages.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
