"""Data quality and upkeep of the match table: quarantine of bad rows,
conflicting reports of one match, and the keyed merge that keeps one
current row per match key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.functions.keys import key_parses
from fieldhouse.operators.matches import SLOTS, parse_match_keys
from fieldhouse.schemas import RAW_MATCHES, column_names
from fieldhouse.sources.keyed import merge_buckets, read_buckets

# A well-formed slot: "frc" and the team number, nothing else.
TEAM_SLOT_PATTERN = r"^frc[0-9]+\z"

MATCH_COLUMNS = tuple(column_names(RAW_MATCHES)) + ("posted_at",)


def quarantine_reason() -> Column:
    """The first failed check of a raw match row, or NULL for a clean row.

    Checks in order: the key parses; no slot is NULL; every slot is
    ``frc`` plus digits; neither score is NULL.  A -1 score is allowed.
    """
    any_null = F.lit(False)
    any_bad = F.lit(False)
    for s in SLOTS:
        any_null = any_null | F.col(s).isNull()
        any_bad = any_bad | ~F.col(s).rlike(TEAM_SLOT_PATTERN)
    return (
        F.when(~key_parses("matchid"), F.lit("bad_key"))
        .when(any_null, F.lit("missing_slot"))
        .when(any_bad, F.lit("bad_slot"))
        .when(F.col("redscore").isNull() | F.col("bluescore").isNull(), F.lit("missing_score"))
    )


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", quarantine_reason())


def write_checked_matches(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write clean and quarantined rows apart in one pass.

    Rows go to ``path/status=clean`` and ``path/status=quarantine`` (the
    latter with its reason), replacing the previous run.  Returns both
    tables as stored.
    """
    checked = with_quarantine_reason(raw).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    checked.write.mode("overwrite").partitionBy("status").parquet(path)
    # A given schema also reads a folder in which one of the two is missing.
    stored = raw.sparkSession.read.schema(checked.schema).parquet(path)
    clean = stored.where("status = 'clean'").drop("status", "reason")
    return clean, stored.where("status = 'quarantine'").drop("status")


def conflicting_results(raw: DataFrame) -> DataFrame:
    """Match keys reported with more than one distinct (slots, scores)
    version; exact repeats alone are not a conflict.  NULLs compare equal
    inside the version struct."""
    version = F.struct(*SLOTS, "redscore", "bluescore")
    return (
        raw.groupBy("matchid")
        .agg(
            F.countDistinct(version).alias("versions"),
            F.count(F.lit(1)).alias("rows"),
            F.min("posted_at").alias("first_posted"),
            F.max("posted_at").alias("last_posted"),
        )
        .where(F.col("versions") > 1)
    )


def latest_results(rows: DataFrame) -> DataFrame:
    """One row per match key: its latest posting; among rows tied on that,
    the greater red score, then the greater blue score (NULL lowest).

    The winner is the maximum of a struct ordered by those fields and then
    by the slots, a total order, so any arrival order or batch split picks
    the same row.  As an aggregate it folds map-side, so a key reported very
    many times never gathers all of its rows in one task.
    """
    ordered = F.struct("posted_at", "redscore", "bluescore", *SLOTS, "matchid")
    return (
        rows.groupBy("matchid")
        .agg(F.max(ordered).alias("w"))
        .select(*[F.col(f"w.{c}").alias(c) for c in MATCH_COLUMNS])
    )


def merge_results(batch: DataFrame, target: str, buckets: int = 64) -> None:
    """Merge ``batch`` into the current-results table at ``target``.

    The table is kept in hash buckets of the key (``buckets`` of them at first;
    they divide as the table grows).  Only buckets the batch touches are read,
    merged and rewritten; the others are left as they are.  Because the winner
    of a key is a total order over its rows, merging is idempotent and the
    result does not depend on arrival order or batch boundaries.
    """
    merge_buckets(
        latest_results(batch), target, ["matchid"], buckets,
        lambda incoming, current: latest_results(incoming.unionByName(current)),
    )


def read_results(spark, target: str) -> DataFrame:
    return read_buckets(spark, target).select(*MATCH_COLUMNS)


# The level of a match that decides an event: "f" and the number of the final.
FINAL_LEVEL_PATTERN = r"^f[0-9]+\z"


def load_gaps(listings: DataFrame, raw: DataFrame) -> DataFrame:
    """Per listed event, what its match file lacks.

    Qualification matches are numbered from 1, so a number missing below the
    highest one is a hole; ``finals`` is 0 where the file stops before the
    final.  Postings of one match are reduced to one row before anything is
    counted, so repeats and corrections change nothing and a busy event's rows
    fold in the tasks that read them.  Match numbers beyond 64 bits count as
    unparsable.
    """
    number = F.when(F.col("level") == "q", F.expr("try_cast(substring(match, 2) AS BIGINT)"))
    final = F.when(F.col("level").rlike(FINAL_LEVEL_PATTERN), F.struct("level", "match"))
    present = (
        parse_match_keys(raw)
        .select(
            F.col("year").cast("int").alias("year"),
            F.lower("event").alias("event"),
            F.when(number > 0, number).alias("number"),
            final.alias("final"),
        )
        .where(F.col("number").isNotNull() | F.col("final").isNotNull())
        .distinct()
        .groupBy("year", "event")
        .agg(F.count("number").alias("loaded"), F.max("number").alias("last"), F.count("final").alias("finals"))
    )
    return (
        listings.select(F.col("event_season").alias("year"), F.lower("event_code").alias("event"))
        .distinct()
        .join(present, ["year", "event"], "left")
        .select(
            "year",
            "event",
            F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
            "last",
            (F.col("last") - F.col("loaded")).alias("missing"),
            F.coalesce("finals", F.lit(0)).cast("long").alias("finals"),
        )
    )
