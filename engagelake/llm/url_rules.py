"""Judging pages by host and path rules with a sort-merge range join.

A host is written backwards, label by label, so a rule's host and all its
subdomains are one interval of keys. Rules and pages are sorted by key together. A
sweep over them keeps the stack of nested rules that began last; those whose
interval still holds the page's key are the ones that apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagelake.llm.tables import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """For each host with rules, its key and all rules of that host and of the hosts above it."""
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").distinct()
    rules = rules.where("host is not null and path is not null").withColumn("labels", _labels(F.col("host")))
    hosts = rules.select("labels").distinct()
    above = hosts.select(_key(F.col("labels")).alias("key"), F.explode(F.transform(F.sequence(F.lit(1), F.size("labels")), lambda n: _key(F.slice("labels", 1, n)))).alias("own"))
    rule = F.struct(F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "path", "own", "verdict")
    return above.join(rules.withColumn("own", _key(F.col("labels"))), "own").groupBy("key").agg(F.collect_list(rule).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The host, path, rule and verdict of every page's url.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains
    if the url's path starts with its own; the longest that fits wins, and
    ``otherwise`` is the verdict where none does. A null url, or one without
    ``://``, has an empty host and path. Repeated pages and null ids keep their rows.
    The rules of one host and of those above it travel together.
    """
    url = F.coalesce("url", F.lit(""))
    parts = pages.select("page_id", F.translate(F.regexp_extract(url, URL, 1), UPPER, LOWER).alias("host"), F.regexp_extract(url, URL, 2).alias("path"))
    points = parts.withColumn("key", _key(_labels(F.col("host")))).withColumn("point", F.lit(1))
    events = points.unionByName(rule_stacks(rules).withColumn("point", F.lit(0)), allowMissingColumns=True)
    # The path also orders the rows, so that the pages of one large host fill several tasks.
    swept = saved(events.repartitionByRange("key", "point", "path").withColumn("part", F.spark_partition_id()), "sorted_urls")

    so_far = Window.partitionBy("part").orderBy("key", "point").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    final = swept.groupBy("part").agg(F.expr("max_by(stack, key) filter (where point = 0)").alias("last"))  # one row a partition
    begun = final.select("part", F.last("last", ignorenulls=True).over(earlier).alias("begun"))
    reached = swept.withColumn("stack", F.last("stack", ignorenulls=True).over(so_far)).where("point = 1").join(begun, "part")
    active = F.filter(F.coalesce("stack", "begun"), lambda r: F.startswith(F.col("key"), r["own"]) & F.startswith(F.col("path"), r["path"]))
    best = reached.withColumn("best", F.array_max(active))
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
