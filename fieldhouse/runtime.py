"""Session-level helpers: shared folders for checkpoints and snapshots, and
size checks that guard every broadcast."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may have before it is broadcast to every
# task.  Rows of the sides we broadcast are a handful of columns, so this
# keeps a broadcast well under a few tens of megabytes.
BROADCAST_ROW_LIMIT = 200_000


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage that every executor sees.
    Only a local-mode session without the setting gets a private temporary
    folder, which is what tests and single-machine runs use.
    """
    root = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="fieldhouse-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/fieldhouse/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used between rounds of iterative jobs so that a lost executor only
    recomputes the last round, and plans stay short.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    For state that goes through joins in round after round.  A checkpoint hands
    on what Spark has inferred about its columns, which multiplies with every
    join until planning takes longer than the work; a table read from files
    starts afresh.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has no more than ``limit`` rows.

    Reads at most ``limit + 1`` rows, so the check stays cheap even when the
    answer is no.
    """
    return df.limit(limit + 1).count() <= limit


def bounded_count(df: DataFrame, limit: int) -> int:
    """The row count of ``df`` if it is at most ``limit``, else ``limit + 1``;
    never reads more than ``limit + 1`` rows."""
    return df.limit(limit + 1).count()


def lookup_side(df: DataFrame) -> DataFrame:
    """``df`` stored once, for a join in which rows of the other side pile up
    on few keys.

    It is broadcast if its row count proves small, so the other side stays
    where it is.  Otherwise both sides are plain shuffles, which Spark can
    split where a key is too large for one task.
    """
    side = stored(df, "lookup")
    # Counting stored rows reads no column, only the numbers in the files.
    return F.broadcast(side) if side.count() <= BROADCAST_ROW_LIMIT else side
