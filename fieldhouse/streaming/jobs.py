"""Structured Streaming jobs over match result files and fare records.

Every job reads new files from a source folder, keeps its progress (and
any aggregation state) in a checkpoint folder, and can be stopped and
started again at any point without losing or repeating input:

* ``ingest_matches`` appends raw rows to a Parquet table through the file
  sink, whose commit log makes the append exactly-once;
* ``win_counts``, ``route_fares`` and ``hourly_postings`` keep running
  aggregates in the state store and write changed keys into a keyed
  table updated in place (see ``sinks.upsert_by_key``);
* ``current_results`` merges every micro-batch into the current-results
  table with the idempotent keyed merge.

No watermark is set: late rows count towards their own key however late
they arrive, which is what the results promise.  The state that keeps
grows with the number of keys (teams, routes, event-hours), not with rows.

``run_available`` runs a job until the input present at start is
consumed, then stops; called again later it resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fieldhouse.operators import quality as Q
from fieldhouse.operators.matches import parse_match_keys, slot_rows
from fieldhouse.schemas import FARES, RAW_MATCHES
from fieldhouse.streaming.sinks import upsert_by_key

MATCH_ROW_SCHEMA = RAW_MATCHES + ", posted_at timestamp"
FARE_ROW_SCHEMA = FARES


def match_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(MATCH_ROW_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def fare_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FARE_ROW_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def run_available(writer: DataStreamWriter) -> None:
    """Start the query, process what is available now, and stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_matches(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int | None = None):
    """Append newly arrived match rows to the raw match table at ``sink``."""
    rows = match_stream(spark, source, max_files)
    run_available(
        rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    )


def _keyed_sink(target: str, keys: list[str]):
    def write(batch: DataFrame, _epoch: int) -> None:
        upsert_by_key(batch, target, keys)

    return write


def win_counts(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None):
    """Running plays and wins per team, kept up to date in ``target``."""
    rows = match_stream(spark, source, max_files)
    counts = (
        slot_rows(parse_match_keys(rows))
        .where(F.col("team").isNotNull())
        .groupBy("team")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum(F.col("won").cast("long")).alias("wins"))
    )
    run_available(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_keyed_sink(target, ["team"]))
    )


def hourly_postings(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None):
    """Rows posted per year, event and UTC hour, and how many had a winner.

    The hour is computed from epoch seconds, so it does not depend on the
    session time zone.
    """
    rows = parse_match_keys(match_stream(spark, source, max_files))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("posted_at") / 3600) * 3600)
    decided = F.coalesce(F.col("redscore") != F.col("bluescore"), F.lit(False))
    counts = rows.groupBy("year", "event", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("postings"), F.count(F.when(decided, F.lit(1))).alias("decided")
    )
    run_available(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_keyed_sink(target, ["year", "event", "hour"]))
    )


def route_fares(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None):
    """Running rows, fare count and mean fare per directed route."""
    rows = fare_stream(spark, source, max_files)
    agg = rows.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("markets"),
        F.count("mktfare").alias("fares"),
        F.avg("mktfare").alias("avg_fare"),
    )
    run_available(
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_keyed_sink(target, ["origin", "dest"]))
    )


def current_results(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = None):
    """Merge arriving match rows into the current-results table."""
    rows = match_stream(spark, source, max_files)

    def merge(batch: DataFrame, _epoch: int) -> None:
        Q.merge_results(batch, target)

    run_available(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge))
