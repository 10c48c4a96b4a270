"""Tables in hash buckets of a key, of which a merge rewrites only some.

A bucket is named by the leading bits of the hash of the key, behind a one:
bucket 1 would hold every key, and buckets ``2b`` and ``2b + 1`` are the halves
of bucket ``b``.  A bucket that a merge leaves with more than ``BUCKET_ROWS``
rows is divided into halves, quarters and so on, so a bucket always fits in a
task however large the table grows.  Its own folder then holds a single row of
NULLs, and readers pass over folders that have been divided.

A merge reads just the buckets that its rows fall into.  The new buckets are
first written whole to a folder beside the table (``<table>_pending``) and
then copied over the old ones.  A merge that stopped in between is finished
by the next one, so no row of a half-written bucket is lost.  One merge at a
time may run on a table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"
KEY_HASH = "_key_hash"

# Most rows of one bucket; a few hundred megabytes of match results.
BUCKET_ROWS = 4_000_000


def _file(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    files, p = _file(spark, path)
    return files.exists(p)


def _ancestor(depth: int) -> Column:
    """The bucket that has ``depth`` bits of a row's key hash."""
    return F.shiftrightunsigned(KEY_HASH, 64 - depth).bitwiseOR(F.lit(1 << depth).cast("long")).cast("int")


def _buckets(spark: SparkSession, target: str) -> tuple[list[int], list[int]]:
    """The buckets of a table that hold rows, and those that were divided."""
    files, p = _file(spark, target)
    names = [entry.getPath().getName() for entry in files.listStatus(p)]
    found = {int(name.split("=")[1]) for name in names if name.startswith(f"{BUCKET}=")}
    divided = {b >> k for b in found for k in range(1, b.bit_length())} & found
    return sorted(found - divided), sorted(divided)


def _with_bucket(rows: DataFrame, buckets: list[int], depth: int) -> DataFrame:
    """Add the bucket of the table that each row belongs to, or the one of
    ``depth`` bits where the table has none yet."""
    place = _ancestor(depth)
    # Deeper buckets come last and so are asked first.
    for d in sorted({b.bit_length() - 1 for b in buckets}):
        here = [b for b in buckets if b.bit_length() - 1 == d]
        place = F.when(_ancestor(d).isin(here), _ancestor(d)).otherwise(place)
    return rows.withColumn(BUCKET, place)


def _publish(spark: SparkSession, pending: str, target: str, bucket: str) -> None:
    """Copy finished buckets over those of the table, divide those that have
    grown too large, and mark that done."""
    rows = spark.read.parquet(pending)
    # One row per bucket that was touched.
    grown = rows.groupBy(bucket).count().where(F.col("count") > BUCKET_ROWS).collect()
    place, deeper = F.col(bucket), {}
    for old, n in grown:
        deeper.setdefault(old.bit_length() - 1 + math.ceil(math.log2(n / BUCKET_ROWS)), []).append(old)
    for depth, old in deeper.items():
        place = F.when(F.col(bucket).isin(old), _ancestor(depth)).otherwise(place)
    rows = rows.withColumn(bucket, place).drop(KEY_HASH)
    if grown and path_exists(spark, target):
        stored, _ = _buckets(spark, target)
        emptied = [(old,) for old, _ in grown if old in stored]
        if emptied:
            rows = rows.unionByName(spark.createDataFrame(emptied, f"{bucket} int"), allowMissingColumns=True)
    (
        rows.repartition(bucket)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(bucket)
        .parquet(target)
    )
    files, mark = _file(spark, f"{pending}/_published")
    files.create(mark).close()


def read_buckets(spark: SparkSession, target: str) -> DataFrame:
    """The rows of a table written by ``merge_buckets``, with their bucket."""
    # The last merge's folder tells the columns, even of a table without rows.
    schema = spark.read.parquet(f"{target}_pending").drop(KEY_HASH).schema
    _, divided = _buckets(spark, target)
    rows = spark.read.schema(schema).parquet(target)
    return rows.where(~F.col(BUCKET).isin(divided)) if divided else rows


def merge_buckets(
    incoming: DataFrame,
    target: str,
    keys: Sequence[str],
    buckets: int,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Merge ``incoming`` into the table at ``target``.

    ``combine(incoming, current)`` gives the new rows of the buckets that
    ``incoming`` touches from their ``current`` ones.  ``buckets`` is the number
    of buckets to start with, rounded up to a power of two.
    """
    spark = incoming.sparkSession
    pending = f"{target}_pending"
    key_hash = F.xxhash64(*keys)
    depth = max(1, math.ceil(math.log2(max(buckets, 2))))
    if path_exists(spark, f"{pending}/_SUCCESS") and not path_exists(spark, f"{pending}/_published"):
        _publish(spark, pending, target, BUCKET)
    if path_exists(spark, target):
        stored, _ = _buckets(spark, target)
        incoming = _with_bucket(incoming.withColumn(KEY_HASH, key_hash), stored, depth).persist(StorageLevel.DISK_ONLY)
        # At most one value per bucket; as literals they prune the scan.
        touched = [row[0] for row in incoming.select(BUCKET).distinct().collect()]
        current = read_buckets(spark, target).where(F.col(BUCKET).isin(touched))
        merged = combine(incoming.drop(BUCKET, KEY_HASH), current.drop(BUCKET)).withColumn(KEY_HASH, key_hash)
        # The schema is read from the old folder; its rows are not.
        _with_bucket(merged, stored, depth).write.mode("overwrite").parquet(pending)
        incoming.unpersist()
    else:
        rows = incoming.withColumn(KEY_HASH, key_hash)
        _with_bucket(rows, [], depth).write.mode("overwrite").parquet(pending)
    _publish(spark, pending, target, BUCKET)
