"""Allow and block URLs by host and path rules with a sort-merge range join.

A rule names a host and a path, such as ``example.net/en/``.  It fits URLs
on that host or a subdomain whose path starts with the rule's path.  With
the host's labels reversed (``net.example/en/``) a rule is a prefix, and the
keys with that prefix form an interval in sorted order.  Intervals of
prefixes are nested or apart, so a sweep over URLs and rules in key order
only needs the stack of intervals that are open: each rule carries its own
stack (the rules that are prefixes of it), and the last rule before a URL
hands it over.

A host has few parent domains, so each URL is looked up once for each of
them, as ``net/en/..``, ``net.example/en/..`` and so on.  URLs and rules are
dealt together into ranges of keys, and each range is swept on its own.  All
that a range needs from those before it is the stack of the last rule there.
So no rule is copied, and the work spreads however many rules there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldhouse import runtime
from fieldhouse.llm.tables import lower_ascii

ROWS_PER_RANGE = 100_000


def _reversed(host):
    return F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (after the first ``://``, ``A-Z`` lower-cased) and
    ``path`` (from there to ``?`` or ``#``).  Both are empty if the URL is
    null or has no ``://``."""
    rest = F.when(F.col("url").contains("://"), F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return pages.withColumn("host", lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1))).withColumn(
        "path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    )


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule's key with the stack of rules open at that key."""
    slash = F.locate("/", F.col("rule"))
    host = F.when(slash > 0, F.expr("substring(rule, 1, locate('/', rule) - 1)")).otherwise(F.col("rule"))
    path = F.when(slash > 0, F.expr("substring(rule, locate('/', rule))")).otherwise("")
    keyed = (
        rules.where(F.col("rule").isNotNull() & F.col("verdict").isin("allow", "block"))
        .withColumn("key", F.concat(_reversed(lower_ascii(host)), F.lit(" "), path))
        .groupBy("key")
        .agg(F.max(F.struct("verdict", "rule")).alias("own"))  # a rule given twice: block wins
    )
    prefixes = keyed.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.col("key").substr(F.lit(1), n))).alias("open"))
    opened = keyed.select(F.col("key").alias("open"), F.struct(F.length("own.rule").alias("size"), F.col("key").alias("key"), "own.rule", "own.verdict").alias("rule"))
    return prefixes.join(opened, "open").groupBy("key").agg(F.collect_list("rule").alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule`` and its
    ``verdict`` to every row of ``pages`` (column ``url``).

    ``rules`` has ``rule`` (host and path in one string) and ``verdict``
    (``allow`` or ``block``); others are ignored.  Where no rule fits,
    ``rule`` is null and the verdict is ``default``.  Equal rules: block
    wins.  Rows with repeated or null URLs are all kept, and columns of
    ``pages`` with the added names are replaced.
    """
    spark = pages.sparkSession
    named = with_host_and_path(pages.drop("host", "path", "rule", "verdict"))
    ranges = 1 + (pages.count() + rules.count()) // ROWS_PER_RANGE
    labels = F.split("host", r"\.", -1)
    # One probe for the host and one for each parent domain.
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.reverse(F.slice(labels, -n, n)), "."))
    probes = named.select("host", "path").distinct().select(
        "host", "path", F.explode(F.transform(hosts, lambda h: F.concat(h, F.lit(" "), F.col("path")))).alias("key"), F.lit(1).alias("kind")
    )
    openings = _rule_stacks(rules).withColumn("kind", F.lit(0))
    dealt = (
        probes.unionByName(openings, allowMissingColumns=True)
        .repartitionByRange(ranges, "key", "kind")
        .withColumn("range", F.spark_partition_id())
    )
    stored = runtime.scratch_path(spark, "url-ranges")
    dealt.write.parquet(stored)
    dealt = spark.read.schema(dealt.schema).parquet(stored)

    # One row per range: the stack that the ranges before it leave open.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    left_open = (
        dealt.groupBy("range")
        .agg(F.max_by("stack", F.when(F.col("kind") == 0, F.col("key"))).alias("stack"))
        .select("range", F.last("stack", ignorenulls=True).over(earlier).alias("stack"), F.lit(0).alias("kind"))
    )
    # These rows have no key, which sorts first.
    sweep = Window.partitionBy("range").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (
        dealt.unionByName(left_open, allowMissingColumns=True)
        .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .where("kind = 1")
    )
    judged = (
        swept.withColumn("best", F.array_max(F.filter("stack", lambda r: F.col("key").startswith(r["key"]))))
        .where("best is not null")
        .groupBy("host", "path")
        .agg(F.max("best").alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    return named.join(judged, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
