"""URL allow and block rules applied by a sorted sweep.

Reversing a host's labels ("www.example.com" -> "com.example.www.") turns
"this host and its subdomains" into a prefix, and a prefix into an interval of
the sort order. URLs and the ends of all intervals are sorted together; at each
URL the rules of the last interval end before it are the ones in force.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.storage import written


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` -> ``com.example.www.``; a rule's key is a prefix of all its subdomains' keys."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_table(spark, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rules given as (verdict, host, path) as a table."""
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def _interval_ends(rules: DataFrame) -> DataFrame:
    """Both ends of each rule host's interval with the stack of rules in force from there on.

    The stack lists the rules of the host and of all hosts it is nested in,
    longest host first, then longest path. After an interval ends, the stack
    of the enclosing host applies again.
    """
    rules = rules.select("verdict", F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path")).distinct()
    hosts = rules.select("host").distinct()
    labels = F.split("host", r"\.")
    # Each host meets the rules of every suffix of its own name.
    above = hosts.select(
        "host", F.posexplode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("up", "rule_host")
    )
    met = above.join(rules.withColumnRenamed("host", "rule_host"), "rule_host")

    def stack(own: Column) -> Column:
        entry = F.struct(F.length("rule_host").alias("h"), F.length("path").alias("p"), "verdict", "rule_host", "path")
        return F.sort_array(F.collect_list(F.when(own, entry)), asc=False)

    stacks = met.groupBy("host").agg(stack(F.lit(True)).alias("inside"), stack(F.col("up") > 0).alias("after"))
    # "/" follows "." in the sort order and no host contains it, so it closes the interval exactly.
    ends = stacks.withColumn("key", reversed_host(F.col("host"))).select(
        F.explode(
            F.array(
                F.struct("key", F.col("inside").alias("stack")),
                F.struct(F.concat(F.expr("substr(key, 1, length(key) - 1)"), F.lit("/")).alias("key"), F.col("after").alias("stack")),
            )
        ).alias("e")
    )
    return ends.select("e.key", "e.stack")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """One row per page row: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    A rule (host, path) fits its host and all subdomains when the URL's path
    starts with the rule's. The longest host wins, then the longest path; two
    verdicts for one host and path resolve to the later in the alphabet. A URL
    without a fitting rule gets ``default`` and a null ``rule``. Null URLs and
    those without ``://`` have an empty host and path. Other columns of
    ``pages`` are ignored.
    """
    urls = pages.select(
        "page_id",
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
    ).withColumn("key", reversed_host(F.col("host")))
    events = urls.withColumn("is_url", F.lit(1)).unionByName(
        _interval_ends(rules).withColumn("is_url", F.lit(0)), allowMissingColumns=True
    )
    # The hash deals the URLs of one large host over several ranges.
    events = events.withColumn("spread", F.xxhash64("page_id", "path"))
    ordered = written(
        events.repartitionByRange("key", "is_url", "spread").withColumn("range", F.spark_partition_id()), "url_ranges"
    )

    # Each range starts with the stack that the ranges before it left in force.
    last = ordered.filter("is_url = 0").groupBy("range").agg(F.max_by("stack", "key").alias("stack"))
    ranges = ordered.groupBy("range").agg(F.count("*").alias("n")).join(last, "range", "left")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("range", F.last("stack", ignorenulls=True).over(before).alias("carried"))

    sweep = Window.partitionBy("range").orderBy("key", "is_url", "spread").rowsBetween(Window.unboundedPreceding, 0)
    judged = (
        ordered.withColumn("active", F.last("stack", ignorenulls=True).over(sweep))
        .filter("is_url = 1")
        .join(carried, "range")
        .withColumn("active", F.coalesce("active", "carried"))
        .withColumn("hit", F.get(F.filter("active", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0)))
    )
    return judged.select(
        "page_id",
        "host",
        "path",
        F.concat("hit.rule_host", "hit.path").alias("rule"),
        F.coalesce("hit.verdict", F.lit(default)).alias("verdict"),
    )
