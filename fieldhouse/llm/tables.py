"""Text tables as stored Parquet files, and what every job needs of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldhouse.sources.tables import read_table

DOCUMENTS = "documents"
BENCHMARK = "benchmark"
PAGES = "pages"
LABELS = "labels"
EMBEDDINGS = "embeddings"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Stands for a null id wherever ids are compared; smaller than any real one.
NO_ID = -(2**63)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DOCUMENTS)


def lower_ascii(text: Column) -> Column:
    """``text`` with ``A-Z`` lower-cased and every other character kept."""
    return F.translate(text, UPPER, UPPER.lower())


def id_key(doc_id: Column) -> Column:
    """A document id as a long that is never null."""
    return F.coalesce(doc_id.cast("long"), F.lit(NO_ID))


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, kept away from training."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
