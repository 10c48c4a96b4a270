"""How quality filters interact: what each removes, alone and after others.

The text filters need counts of words, distinct words, code points, capitals and
symbols.  A table gives the class of every byte, and a transducer with two states,
inside and outside a word, reads the bytes once: it counts the classes, and where
it enters or leaves a word it puts out one end of a span.  Spans are hashed, equal
hashes within a text are compared byte by byte, and only truly new words count.

A document's part in every order of the filters follows from the set of filters
that it fails.  So documents are counted by that set first, and the orders are laid
out over these few counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from fieldhouse.llm.tables import id_key
from fieldhouse.llm.text import column_blocks, mix, widened

# Classes of bytes.
SPACE, CAPITAL, SYMBOL, CONTINUES, OTHER = range(5)
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#$%&*|"

COUNTS = ("n_words", "n_distinct", "n_points", "n_capitals", "n_symbols")
# The filters in the order of the bits that stand for them.
FILTERS = "ABCDE"


def _byte_classes() -> np.ndarray:
    table = np.full(256, OTHER, np.uint8)
    table[list(SPACES)] = SPACE
    table[ord("A") : ord("Z") + 1] = CAPITAL
    table[list(SYMBOLS)] = SYMBOL
    table[0x80:0xC0] = CONTINUES
    return table


CLASS = _byte_classes()
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = np.uint64(0xD6E8FEB86659FD93)


def _span_hashes(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span; spans lie in order and do not overlap."""
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    powers = np.cumprod(np.full(int(length.max()), _BASE))
    flat = _BYTE[data[np.repeat(start, length) + place]] * powers[place]
    return mix(np.add.reduceat(flat, np.cumsum(length) - length) ^ length.astype(np.uint64))


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the spans from ``a`` and from ``b`` hold the same bytes."""
    if not length.size:
        return np.zeros(0, bool)
    first = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(first, length)
    return np.logical_and.reduceat(data[np.repeat(a, length) + place] == data[np.repeat(b, length) + place], first)


def profile_texts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text of a block of bytes, given its offsets."""
    texts = offsets.size - 1
    kind = CLASS[data]

    def per_text(hit: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(hit)])[offsets]
        return np.diff(upto)

    inside = np.concatenate([[False], kind != SPACE, [False]])
    enters, leaves = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    # A word also ends where its text does.
    cut = offsets[1:-1]
    joined = cut[inside[cut] & inside[cut + 1]] if data.size else cut[:0]
    enters[joined] = leaves[joined] = True
    start, stop = np.flatnonzero(enters), np.flatnonzero(leaves)
    owner = np.searchsorted(offsets, start, "right") - 1
    return {
        "n_words": np.bincount(owner, minlength=texts),
        "n_distinct": np.bincount(owner[_first_uses(data, start, stop - start, owner)], minlength=texts),
        "n_points": per_text(kind != CONTINUES),
        "n_capitals": per_text(kind == CAPITAL),
        "n_symbols": per_text(kind == SYMBOL),
    }


def _first_uses(data: np.ndarray, start: np.ndarray, length: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The spans that differ from every other one before them in their text."""
    if not start.size:
        return start
    hashes = _span_hashes(data, start, length)
    order = np.lexsort((hashes, owner))
    again = np.flatnonzero((np.diff(hashes[order]) == 0) & (np.diff(owner[order]) == 0)) + 1
    equal = length[order[again - 1]] == length[order[again]]
    alike = again[equal]
    equal[equal] = _same_bytes(data, start[order[alike - 1]], start[order[alike]], length[order[alike]])
    new = np.ones(start.size, bool)
    new[again[equal]] = False
    # Different words with one hash may lie mixed, so their texts are counted plainly.
    for text in np.unique(owner[order[again[~equal]]]):
        mine = np.flatnonzero(owner[order] == text)
        new[mine], seen = False, set()
        for i in mine:
            at = order[i]
            word = data[start[at] : start[at] + length[at]].tobytes()
            new[i] = word not in seen
            seen.add(word)
    return order[new]


def profile(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each text by its counts: ``n_words`` (runs without ASCII white
    space), ``n_distinct`` of them, ``n_points``, ``n_capitals`` and
    ``n_symbols``.  A null text counts as an empty one."""
    others = F.struct(*[F.col(c) for c in docs.columns if c != text])
    rows = docs.select(others.alias("doc"), F.col(text).alias("text"))
    schema = widened(StructType([StructField("doc", rows.schema["doc"].dataType)]), **dict.fromkeys(COUNTS, "long"))
    arrow_schema = to_arrow_schema(schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, data, offsets in column_blocks(batches):
            found = profile_texts(data, offsets)
            columns = [held.column("doc").cast(arrow_schema.field("doc").type), *[pa.array(found[c].astype(np.int64)) for c in COUNTS]]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return rows.mapInArrow(count, schema).select("doc.*", *COUNTS)


def failed_filters() -> Column:
    """The text filters that a profile fails, as bits: A under 50 words, B under
    65% distinct words, C over 5% capitals, D any symbol of ``#$%&*|``."""
    fails = [
        F.col("n_words") < 50,
        100 * F.col("n_distinct") < 65 * F.col("n_words"),
        100 * F.col("n_capitals") > 5 * F.col("n_points"),
        F.col("n_symbols") > 0,
    ]
    return sum(F.when(f, F.lit(1 << i)).otherwise(0) for i, f in enumerate(fails))


def count_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (source) and set of failed filters.

    ``failed`` holds the bits of ``FILTERS``; E fails for a text that a document
    with a smaller id has as well.  ``n`` counts all documents, ``good`` and
    ``toxic`` those that ``labels`` marks.  Copies are first counted by text,
    id and part, so a text with very many copies never meets in one task.
    """
    marks = labels.groupBy(F.col("doc_id").alias("of")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    known = docs.select(
        "doc_id",
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("content"),
        "text",
    )
    profiled = profile(known).withColumn("failed", failed_filters()).drop(*COUNTS)
    marked = profiled.join(marks, F.col("doc_id") == F.col("of"), "left").select(
        "part", "content", "failed", id_key(F.col("doc_id")).alias("id"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")],
    )
    alike = ["content", "failed", "part", "good", "toxic"]
    by_id = marked.groupBy(*alike, "id").agg(F.count(F.lit(1)).alias("n"))
    # The first id of each kind of copy, with the number of its rows.
    by_kind = by_id.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first"))
    first = by_kind.groupBy(F.col("content").alias("same")).agg(F.min("first.id").alias("first_id"))
    kinds = by_kind.join(first, F.col("content") == F.col("same")).withColumn(
        "originals", F.when(F.col("first.id") == F.col("first_id"), F.col("first.n")).otherwise(0)
    )
    repeat = 1 << FILTERS.index("E")
    outcomes = F.array(
        F.struct(F.col("failed").alias("failed"), F.col("originals").alias("n")),
        F.struct((F.col("failed") + repeat).alias("failed"), (F.col("n") - F.col("originals")).alias("n")),
    )
    return (
        kinds.select("part", "good", "toxic", F.inline(outcomes))
        .groupBy("part", "failed")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
    )


def audit_orders(failures: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, per part.

    ``failures`` comes from ``count_failures``.  One row per part,
    ``filter_order`` and ``step`` (from 1), zeros included, counting documents:
    ``kept`` after the step, ``removed`` in it, ``redundant`` (they fail the
    filter but were removed before), ``unique_fails`` (they fail no other),
    ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, what the
    filter removes summed over all orders.
    """
    orders = list(permutations(range(len(FILTERS))))
    steps = [
        ("".join(FILTERS[f] for f in order), step + 1, sum(1 << f for f in order[:step]), 1 << order[step])
        for order in orders
        for step in range(len(order))
    ]
    spark = failures.sparkSession
    plan = spark.createDataFrame([(steps,)], "steps array<struct<filter_order string, step int, before int, this int>>")
    # At most one entry for each set of filters.
    counts = failures.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))
    laid_out = counts.join(F.broadcast(plan)).select("part", "counts", F.inline("steps"))

    def total(of: str, wanted) -> Column:
        return F.aggregate(
            F.filter("counts", wanted), F.lit(0).cast("long"), lambda sum_, c: sum_ + c[of]
        )

    before, this = F.col("before"), F.col("this")

    def removed(c: Column) -> Column:
        return (c["failed"].bitwiseAND(before) == 0) & (c["failed"].bitwiseAND(this) != 0)

    # Of a document's failed filters, each comes first in an equal share of the orders.
    share = F.aggregate(
        F.filter("counts", lambda c: c["failed"].bitwiseAND(this) != 0),
        F.lit(0).cast("long"),
        lambda sum_, c: sum_ + c["n"] * (F.lit(len(orders)) / F.bit_count(c["failed"])).cast("long"),
    )
    return laid_out.select(
        "part",
        "filter_order",
        "step",
        total("n", lambda c: c["failed"].bitwiseAND(before.bitwiseOR(this)) == 0).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", lambda c: (c["failed"].bitwiseAND(before) != 0) & (c["failed"].bitwiseAND(this) != 0)).alias("redundant"),
        total("n", lambda c: c["failed"] == this).alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
        share.alias("shapley"),
    )
