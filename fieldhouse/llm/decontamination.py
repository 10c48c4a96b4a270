"""Find benchmark text inside documents with a prefix-filtered set join.

Each benchmark item gives windows of ``size`` consecutive words; an item of
fewer words, but not none, is one window.  A document holds a window only if
it holds all of its words, so it is enough to look for one of them: the
window's rarest word in the documents (the prefix of a set whose overlap
must be complete).  Where a document has that word, the word's place in the
window fixes where the window would begin; the length bound drops places
where it would not fit, and the words there are compared one by one.

Everything is DataFrame operations.  The windows are broadcast only if their
number is small.  Otherwise Spark joins them by shuffling on the rare word: only
the places of words are dealt by it, and the words around them are compared
where the documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse import runtime
from fieldhouse.llm.tables import id_key, lower_ascii

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased words of a text; a null or wordless text has none."""
    trimmed = F.regexp_replace(lower_ascii(F.coalesce(text, F.lit(""))), "^" + NOT_WORD, "")
    return F.filter(F.split(trimmed, NOT_WORD), lambda w: w != "")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows of the items' words: ``window`` (array) and the
    sorted distinct ``items`` (their ids as strings) that have it."""
    w = items.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (
        w.select("item", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("window"))
        .groupBy("window")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )


def find_windows(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Every place where a document holds a window of a benchmark item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  Returns ``doc_key, text_key`` (which name the document, also
    where an id is null or repeated), ``start`` (0-based word), ``n`` words
    and ``items``.
    """
    windows = runtime.cut_lineage(item_windows(items, size))
    small = runtime.row_count_at_most(windows, runtime.BROADCAST_ROW_LIMIT)

    texts = docs.select(id_key(F.col("doc_id")).alias("doc_key"), F.xxhash64("text").alias("text_key"), words(F.col("text")).alias("w"))
    spoken = texts.select(F.explode("w").alias("word"))
    if small:
        vocabulary = windows.select(F.explode("window").alias("word")).distinct()
        spoken = spoken.join(F.broadcast(vocabulary), "word", "left_semi")
    seen = spoken.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Words that no document has are the rarest: their windows find nothing.
    ranked = (
        windows.select("window", "items", F.posexplode("window").alias("place", "word"))
        .join(seen, "word", "left")
        .groupBy("window", "items")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rare"))
        .where("rare.n > 0")
        .select("window", "items", F.col("rare.word").alias("word"), F.col("rare.place").alias("place"))
    )
    ranked = runtime.cut_lineage(ranked)
    start, n = F.col("at") - F.col("place"), F.size("window")
    fits = (start >= 0) & (start + n <= F.col("n_words"))
    same = F.slice("w", F.greatest("start", F.lit(0)) + 1, n) == F.col("window")
    place = ["doc_key", "text_key", F.size("w").alias("n_words"), F.posexplode("w").alias("at", "word")]
    if small:
        found = texts.select("w", *place).join(F.broadcast(ranked), "word").where(fits).withColumn("start", start)
    else:
        places = texts.select(*place).join(ranked, "word").where(fits)
        places = runtime.cut_lineage(places.select("doc_key", "text_key", start.alias("start"), "window", "items").distinct())
        found = texts.join(places, ["doc_key", "text_key"])
    return found.where(same).select("doc_key", "text_key", "start", n.alias("n"), "items")


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """How much of each document is benchmark text.

    Adds to every row of ``docs``: ``n_words``, ``n_hit`` (words inside any
    window found), ``item_ids`` (sorted strings) and ``contaminated``
    (``n_hit > 0``).  Columns of ``docs`` with these names are replaced.  A
    null or empty text has no words.  Rows with a repeated or null id are
    judged one by one.
    """
    docs = docs.drop("n_words", "n_hit", "item_ids", "contaminated")
    found = find_windows(docs, items, size)
    hits = (
        found.select("doc_key", "text_key", "items", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("word"))
        .groupBy("doc_key", "text_key")
        .agg(F.countDistinct("word").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"))
    )
    # Written first, so that its true size decides how the join runs.
    hits = runtime.cut_lineage(hits.withColumnsRenamed({"doc_key": "_doc", "text_key": "_text"}))
    return (
        docs.withColumns({"_doc": id_key(F.col("doc_id")), "_text": F.xxhash64("text"), "n_words": F.size(words(F.col("text"))).cast("long")})
        .join(F.broadcast(hits) if runtime.row_count_at_most(hits, runtime.BROADCAST_ROW_LIMIT) else hits, ["_doc", "_text"], "left")
        .drop("_doc", "_text")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
        .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>")))
        .withColumn("contaminated", F.col("n_hit") > 0)
    )
