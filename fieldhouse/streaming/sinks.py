"""Keyed tables that streaming jobs update in place.

``upsert_by_key`` replaces the rows of the keys present in a batch and
leaves every other row untouched.  A batch reads and rewrites only the hash
buckets it touches.  Replaying a batch writes the same rows again, so the
sink is idempotent, which is what a ``foreachBatch`` sink needs for
exactly-once results after a restart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.sources.keyed import BUCKET, merge_buckets, read_buckets


def upsert_by_key(batch: DataFrame, target: str, keys: Sequence[str], buckets: int = 32) -> None:
    """Make ``target`` hold ``batch``'s row for each of its keys.

    ``batch`` must hold at most one row per key (the new full value).  A NULL
    in a key is a value like any other.
    """

    def combine(incoming: DataFrame, current: DataFrame) -> DataFrame:
        new = incoming.select([F.col(k).alias(f"_new_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys]
        return incoming.unionByName(current.join(new, same, "left_anti"))

    merge_buckets(batch, target, keys, buckets, combine)


def read_keyed(spark: SparkSession, target: str) -> DataFrame:
    return read_buckets(spark, target).drop(BUCKET)
