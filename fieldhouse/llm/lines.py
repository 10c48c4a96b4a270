"""Drop lines that many documents share, with levelled sorted runs.

A line's key is the line without white space at its ends and with ``A-Z``
lower-cased.  What is known about the keys lies in *runs*: Parquet tables
sorted by key hash, with the number of documents and the largest document id
of each key.  Documents come in batches.  A new batch is merge-anti-joined
with the runs, so keys on which they already have the last word are not
stored again, and what is left becomes a run of its own.  When a level holds
``fan_in`` runs, they are merged into one run of the next level, so there
are never more than a few runs per level and each key is rewritten only once
per level.

A key is known by two independent 64-bit hashes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse import runtime
from fieldhouse.llm.tables import id_key, lower_ascii

WHITE = " \t\n\x0b\x0c\r"
HASHES = ["h1", "h2"]


def line_key(line: Column) -> Column:
    return lower_ascii(F.btrim(line, F.lit(WHITE)))


def _lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2"))


class LineRuns:
    """Runs of line keys, for batches that come in falling order of
    document id, so that the first document seen with a key is the largest.

    A key is settled once ``min_docs`` documents are known to have it: no
    later batch can change what happens to its lines.
    """

    def __init__(self, spark: SparkSession, min_docs: int, fan_in: int = 3):
        self.spark, self.min_docs, self.fan_in = spark, min_docs, fan_in
        self.levels: list[list[DataFrame]] = []

    def _store(self, run: DataFrame) -> DataFrame:
        path = runtime.scratch_path(self.spark, "line-run")
        run.sortWithinPartitions(*HASHES).write.parquet(path)
        return self.spark.read.parquet(path)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = reduce(DataFrame.unionByName, runs)
        return rows.groupBy(*HASHES).agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def settled(self) -> DataFrame | None:
        """Keys that at least ``min_docs`` documents have, so far."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("docs") >= self.min_docs) if runs else None

    def add(self, batch: DataFrame) -> None:
        """Add the keys of new documents (distinct ``doc_key, h1, h2``)."""
        known = self.settled()
        if known is not None:
            batch = batch.join(known.select(*HASHES), HASHES, "left_anti")
        counted = batch.groupBy(*HASHES).agg(F.count(F.lit(1)).alias("docs"), F.max("doc_key").alias("last_doc"))
        self._put(0, self._store(counted))

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_in:
            merged = self._store(self._merged(self.levels[level]))
            self.levels[level] = []
            self._put(level + 1, merged)


def drop_shared_lines(docs: DataFrame, min_length: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Remove shared lines from ``docs`` (columns ``doc_id``, ``text``).

    Lines whose key has at least ``min_length`` characters and occurs in at
    least ``min_docs`` documents go, except in the largest ``doc_id`` that
    has the key.  Adds ``n_lines`` (before), ``n_dropped`` and ``kept_text``,
    and replaces columns with these names.  A null text becomes one empty
    line.  Rows with the same id count as one document; null ids count as
    one document that is smaller than all others.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped", "kept_text")
    keys = F.filter(F.transform(_lines(F.col("text")), line_key), lambda k: F.length(k) >= min_length)
    path = runtime.scratch_path(spark, "line-keys")
    (
        docs.select(id_key(F.col("doc_id")).alias("doc_key"), F.explode(F.array_distinct(F.transform(keys, _hashes))).alias("h"))
        .select("doc_key", "h.*")
        .write.parquet(path)
    )
    lines = spark.read.parquet(path)

    steps = [i / batches for i in range(batches - 1, 0, -1)]
    bounds = lines.select(F.percentile_approx("doc_key", F.array(*map(F.lit, steps)), F.lit(1000))).first()[0] if steps else []
    runs = LineRuns(spark, min_docs)
    above = None
    for low in [*(bounds or []), None]:
        part = lines if low is None else lines.where(F.col("doc_key") > low)
        runs.add((part if above is None else part.where(F.col("doc_key") <= above)).distinct())
        above = low

    # Stored first: a plain table lets Spark split a key that very many
    # documents share.
    path = runtime.scratch_path(spark, "shared-lines")
    runs.settled().write.parquet(path)
    shared = spark.read.parquet(path)
    drops = (
        lines.join(shared, HASHES)
        .where(F.col("doc_key") < F.col("last_doc"))
        .groupBy("doc_key")
        .agg(F.collect_set(F.struct(*HASHES)).alias("_gone"))
        .withColumnRenamed("doc_key", "_doc")
    )
    drops = runtime.cut_lineage(drops)
    if runtime.row_count_at_most(drops, runtime.BROADCAST_ROW_LIMIT // 20):
        drops = F.broadcast(drops)
    all_lines = _lines(F.col("text"))
    kept = F.when(F.col("_gone").isNull(), all_lines).otherwise(
        F.filter(all_lines, lambda line: ~((F.length(line_key(line)) >= min_length) & F.array_contains("_gone", _hashes(line_key(line)))))
    )
    return (
        docs.withColumn("_doc", id_key(F.col("doc_id")))
        .join(drops, "_doc", "left")
        .withColumn("_kept", kept)
        .withColumn("n_lines", F.size(all_lines).cast("long"))
        .withColumn("n_dropped", F.col("n_lines") - F.size("_kept"))
        .withColumn("kept_text", F.array_join("_kept", "\n"))
        .drop("_doc", "_gone", "_kept")
    )
