"""URL rules by a sorted range join.

A rule is a host and the start of a path. It holds for that host and its subdomains. Under
a key of the reversed host and the path, the urls that one rule covers within one host are
an interval, and the intervals of two rules are nested or apart. Each url stands under the
key of every domain it belongs to. A sweep over the sorted keys of a domain then carries
the stack of rules that are open at each point, and the last one on it that still covers
the url is the longest for that domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordloom.llm.slices import slice_counts


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased in A-Z, and path of a url; both empty if it is null or has no `://`."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """One row per page: its id, host, path, rule and verdict.

    `rules` has the columns host, path and verdict; its hosts are lower case and a path
    starts with `/`. Of the rules that fit, the one with the most characters wins, then
    the one with the longer host. rule is that rule's host and path together, or null,
    when the verdict is `default`. Repeated rules count once (the smallest verdict if they
    disagree) and rules with a null are ignored. Pages that repeat, or have a null id, are
    judged each; other columns are ignored.
    """
    host, path = host_and_path(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    # Equal urls are judged once, so a page that occurs very often costs one row per task.
    distinct = urls.filter(F.length("host") > 0).select("host", "path").distinct()

    once = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    once = once.withColumn("domain", reversed_host(F.col("host")))
    labels = F.split(F.col("host"), r"\.", -1)
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.reverse(F.slice(labels, -n, n)), ".")
    )
    under = distinct.withColumn("domain", F.explode(domains)).join(once.select("domain").distinct(), "domain")

    # A domain with many urls is swept in several slices, each with all rules of the domain.
    counts = slice_counts(under, ["domain"])
    key = F.pmod(F.xxhash64("host", "path"), F.col("slices")).alias("slice")
    points = under.join(counts, "domain").select("domain", key, "path", "host")
    starts = once.join(counts, "domain").select(
        "domain", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "path", F.lit(None).cast("string").alias("host")
    )
    order = Window.partitionBy("domain", "slice").orderBy("path", F.col("host").isNotNull())

    # The stack at a rule's start: the rules of the domain that enclose it and itself, by length.
    prefix = F.explode(F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.col("path").substr(F.lit(1), n)))
    outer = once.select("domain", F.col("path").alias("prefix"), F.struct(F.length("path").alias("size"), "path", "verdict").alias("outer"))
    stacks = (
        once.select("domain", "path", prefix.alias("prefix"))
        .join(outer, ["domain", "prefix"])
        .groupBy("domain", "path")
        .agg(F.sort_array(F.collect_list("outer")).alias("stack"))
    )
    # The joins leave a domain's rows together, so its slices have to be dealt out here.
    events = points.unionByName(starts.join(stacks, ["domain", "path"]), allowMissingColumns=True).repartition("domain", "slice")
    swept = events.withColumn("stack", F.last("stack", ignorenulls=True).over(order)).filter(F.col("host").isNotNull())
    covering = F.filter("stack", lambda outer: F.col("path").startswith(outer["path"]))
    hits = swept.withColumn("hit", F.try_element_at(covering, F.lit(-1))).filter("hit is not null")
    rule = F.concat(reversed_host(F.col("domain")), F.col("hit.path"))
    best = hits.groupBy("host", "path").agg(
        F.max(F.struct(F.length(rule).alias("size"), F.length("domain").alias("depth"), rule.alias("rule"), F.col("hit.verdict").alias("verdict"))).alias("best")
    )
    return urls.join(best, ["host", "path"], "left").select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
