"""Similarity join on word n-grams by MinHash banding.

Texts with the same n-grams in the same order form one node.  The MinHash
signature of a node is cut into bands; the number of rows per band and of
bands follow from the similarity and the recall asked for.  Nodes that agree
in a band meet in a bucket and are compared on their full n-gram sets:

1. Each node with the smallest one of its bucket (the pivot).
2. Where that leaves several groups in a bucket, each node with the centre:
   the one with the smallest share of n-grams that no other node has.  Edited
   copies of one text are mostly closer to the centre than to each other.
3. Nodes that are still in different groups, if two bounds allow it.
   ``1 - Jaccard`` is a distance, so two texts cannot be closer than the
   difference of their distances to the centre.  And two texts share at most
   what both share with the centre, plus what they have beyond it and some
   other node has too.

So a bucket of very many near copies costs two comparisons each, and no link
that would join two groups is lost.  Groups are connected components.

Links are counted afterwards, if asked for.  Both ends of a link are in one
group, so all nodes of a group are compared with each other.  Large groups are
dealt into blocks, and each pair of blocks returns a count per node only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse import runtime
from fieldhouse.llm import text as T
from fieldhouse.llm.minhash import SHINGLE, minima
from fieldhouse.llm.tables import id_key
from fieldhouse.operators.graph import connected_components

RECALL = 0.999
MOST_SLOTS = 128
NODES_PER_BLOCK = 256
GRAMS_PER_STEP = 8192
TEXT = ["set1", "set2"]


def choose_bands(similarity: float, recall: float, most_slots: int = MOST_SLOTS) -> tuple[int, int]:
    """Number of bands and rows per band: the longest bands (fewest chance
    meetings) with which a pair at ``similarity`` shares a band with
    probability ``recall`` within ``most_slots`` permutations."""
    best = (most_slots, 1)
    for rows in range(1, most_slots + 1):
        meet = similarity**rows
        bands = math.ceil(math.log(1 - recall) / math.log(1 - meet)) if meet < 1 else 1
        if bands * rows > most_slots:
            break
        best = (bands, rows)
    return best


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = runtime.scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _set_keys(grams: np.ndarray, at: np.ndarray) -> list[pa.Array]:
    """The two halves of a 128-bit key of each text's n-grams in order, null
    for a text without words."""
    place = (np.arange(grams.size) - np.repeat(at[:-1], np.diff(at))).astype(np.uint64)
    has = np.diff(at) > 0
    keys = np.zeros((2, has.size), np.uint64)
    if has.any():
        for k in range(2):
            keys[k, has] = np.add.reduceat(T.mix(grams + T.mix(place + np.uint64(1 + (k << 40)))), at[:-1][has])
    return [pa.array(k.view(np.int64), mask=~has) for k in keys]


def sketches(docs: DataFrame, bands: int, rows: int, size: int = SHINGLE) -> DataFrame:
    """Per row: a 128-bit key of its n-grams and one hash per band, both
    null for a text without words."""
    wanted = docs.select("doc_id", id_key(F.col("doc_id")).alias("doc_key"), F.xxhash64("text").alias("text_key"), "text")
    schema = T.widened(wanted.drop("text").schema, set1="long", set2="long", bands="array<long>")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in T.column_blocks(batches):
            grams, at = T.shingles(*T.word_hashes(data, offsets), size)
            low = minima(grams, at, bands * rows).reshape(-1, bands, rows)
            band = np.arange(1, bands + 1, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
            for k in range(rows):
                band = T.mix(band + low[:, :, k])
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(c) for c in ("doc_id", "doc_key", "text_key")),
                    *_set_keys(grams, at),
                    pa.ListArray.from_arrays(np.arange(at.size, dtype=np.int32) * bands, band.view(np.int64).ravel()),
                ],
                names=schema.names,
            )

    return wanted.mapInArrow(sketch, schema).withColumn("bands", F.when(F.col("set1").isNotNull(), F.col("bands")))


def gram_sets(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_key``, the key of the n-grams in order, and the sorted distinct
    n-gram hashes of each text."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in T.column_blocks(batches):
            found, at = T.shingles(*T.word_hashes(data, offsets), size)
            keys, found = _set_keys(found, at), found.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_key"), *keys, pa.array([np.unique(found[a:b]) for a, b in zip(at[:-1], at[1:])], pa.list_(pa.int64()))],
                names=["doc_key", *TEXT, "grams"],
            )

    return docs.mapInArrow(grams, "doc_key long, set1 long, set2 long, grams array<long>")


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact Jaccard similarity ``j`` of each pair ``u, v``, and how many
    n-grams they share."""
    both = pairs.join(sets.select(F.col("doc_key").alias("u"), F.col("grams").alias("gu")), "u").join(
        sets.select(F.col("doc_key").alias("v"), F.col("grams").alias("gv")), "v"
    )
    both = both.withColumn("shared", F.size(F.array_intersect("gu", "gv")))
    j = F.col("shared") / (F.size("gu") + F.size("gv") - F.col("shared"))
    return both.groupBy("u", "v").agg(F.max(j).alias("j"), F.max("shared").alias("shared"))


def _shareable(sets: DataFrame) -> DataFrame:
    """Per ``node``: the size of its n-gram set, how many of these another
    node has too, and whether ``several`` texts have its id, so that no
    bound holds."""
    grams = sets.select("doc_key", F.explode("grams").alias("gram"))
    lone = grams.groupBy("gram").agg(F.min("doc_key").alias("node"), F.max("doc_key").alias("last")).where("node = last")
    lone = lone.groupBy("node").agg(F.count(F.lit(1)).alias("lone"))
    sizes = sets.groupBy(F.col("doc_key").alias("node")).agg(
        F.max(F.size("grams")).alias("size"), (F.min(F.xxhash64("grams")) != F.max(F.xxhash64("grams"))).alias("several")
    )
    return sizes.join(lone, "node", "left").select("node", "size", "several", (F.col("size") - F.coalesce("lone", F.lit(0))).alias("shareable"))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node, component``) after further links between them."""
    ends = links.select("u", "v")
    for end in ("u", "v"):
        ends = ends.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"c{end}")), end)
    ends = _stored(ends.where("cu != cv").select(F.col("cu").alias("u"), F.col("cv").alias("v")).distinct(), "group-links")
    if ends.isEmpty():
        return groups
    labels = ends.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    moved = connected_components(ends, labels).select(F.col("node").alias("component"), F.col("component").alias("new"))
    moved = _stored(moved, "joined-groups")
    return _stored(groups.join(moved, "component", "left").select("node", F.coalesce("new", "component").alias("component")), "groups")


def _still_apart(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Members (``band, node``) of the buckets that hold several groups,
    without the pivots."""
    apart = buckets.where("node > pivot").join(groups, "node").select("band", "node", "component")
    mixed = apart.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("band")
    return _stored(apart.join(mixed, "band").drop("component"), "apart")


def _possible_links(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``u, v`` of one bucket and different groups that the bounds
    allow.  ``members`` has a row per bucket and node, with what it shares
    with the centre."""
    # No text is closer than the share of n-grams that some other text has.
    members = members.where(F.col("several") | (F.col("shareable") >= (similarity - 1e-9) * F.col("size")))
    # All that are linked to the centre are in one group already.
    far = members.where(F.col("several") | (F.col("central_j") < similarity))
    other = members.select("band", *(F.col(c).alias(f"other_{c}") for c in members.columns if c != "band"))

    def least(column: str):
        return F.least(column, f"other_{column}")

    most = least("central") + least("beyond")
    close = (
        (F.abs(F.col("central_j") - F.col("other_central_j")) <= 1 - similarity + 1e-9)
        & (most >= (similarity - 1e-9) * (F.col("size") + F.col("other_size") - most))
        & (F.element_at(F.array_intersect("bands", "other_bands"), 1) == F.col("band"))  # once, in the first band they share
    )
    both_far = F.col("other_several") | (F.col("other_central_j") < similarity)
    return (
        far.join(other, "band")
        .where((F.col("component") != F.col("other_component")) & (~both_far | (F.col("node") < F.col("other_node"))))
        .where(close | F.col("several") | F.col("other_several"))
        .select(least("node").alias("u"), F.greatest("node", "other_node").alias("v"))
        .distinct()
    )


def _linked(sets: list[np.ndarray], left: int, similarity: float) -> np.ndarray:
    """Which of the first ``left`` sets are similar to which of the others,
    or to which of all if there are no others."""
    sizes = np.array([s.size for s in sets])
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    column = (np.cumsum(common) - 1)[gram]
    order = np.flatnonzero(common[gram])
    order = order[np.argsort(column[order], kind="stable")]
    column, owner = column[order], np.repeat(np.arange(sizes.size), sizes)[order]
    right = left % sizes.size
    shared = np.zeros((left, sizes.size - right))
    for first in range(0, int(common.sum()), GRAMS_PER_STEP):
        a, b = np.searchsorted(column, [first, first + GRAMS_PER_STEP])
        has = np.zeros((sizes.size, column[b - 1] - first + 1), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        shared += has[:left] @ has[right:].T
    return shared / (sizes[:left, None] + sizes[None, right:] - shared) >= similarity


def _count_links(texts: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Per text (``set1, set2``) that has any: ``links``, the number of rows
    with another text of its group that is similar enough."""
    several = texts.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    several = several.select("component", F.ceil(F.col("n") / NODES_PER_BLOCK).alias("blocks"))
    members = (
        texts.join(runtime.lookup_side(several), "component")
        .join(sets.withColumnRenamed("doc_key", "node"), ["node", *TEXT])
        .withColumn("block", F.pmod("set1", "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    pair = ["component", "low", "high"]
    members = members.select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", *TEXT, "copies", "grams")

    def count(rows: pa.Table) -> pa.RecordBatch:
        low, high, block, set1, set2, copies = (rows.column(c).to_numpy() for c in ("low", "high", "block", *TEXT, "copies"))
        # Repeated rows of one document have the same text: one of them stands for all.
        _, once = np.unique(np.stack([block, set1, set2]), axis=1, return_index=True)
        grams = rows.column("grams").combine_chunks()
        values, at = grams.values.to_numpy(), grams.offsets.to_numpy()
        within = low[0] == high[0]
        left = once.size if within else int((block[once] == low[0]).sum())
        links = np.zeros(once.size, np.int64)
        if 0 < left and (within or left < once.size):
            linked = _linked([values[at[i] : at[i + 1]] for i in once], left, similarity)
            if within:
                np.fill_diagonal(linked, False)
                links = linked @ copies[once]
            else:
                links = np.concatenate([linked @ copies[once[left:]], copies[once[:left]] @ linked])
        return pa.RecordBatch.from_arrays([pa.array(set1[once]), pa.array(set2[once]), pa.array(links)], names=[*TEXT, "links"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # the last pair of blocks may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(c).to_numpy() for c in pair])
            cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1), batch.num_rows]
            if held and any(held[0].column(c)[0] != batch.column(c)[0] for c in pair):
                yield count(pa.Table.from_batches(held))
                held = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                held.append(batch.slice(a, b - a))
                if b < batch.num_rows:
                    yield count(pa.Table.from_batches(held))
                    held = []
        if held:
            yield count(pa.Table.from_batches(held))

    dealt = members.repartition(*pair).sortWithinPartitions(*pair)
    return dealt.mapInArrow(counts, "set1 long, set2 long, links long").where("links > 0").groupBy(*TEXT).agg(F.sum("links").alias("links"))


def _find_groups(docs: DataFrame, similarity: float, recall: float, size: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sketches of all rows; each distinct text with its ``node``,
    ``copies`` and ``component``; and the n-gram sets of texts that may have
    near duplicates."""
    seen = _stored(sketches(docs, *choose_bands(similarity, recall), size), "sketches")
    nodes = _stored(
        seen.where("set1 is not null").groupBy(*TEXT).agg(F.min("doc_key").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")),
        "texts",
    )
    members = nodes.select("node", F.explode("bands").alias("band"))
    pivots = members.groupBy("band").agg(F.min("node").alias("pivot"), F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = _stored(members.join(_stored(pivots.drop("n"), "pivots"), "band"), "buckets")

    # Few enough of these ids are sent to every task, so that no text moves.
    wanted = runtime.lookup_side(buckets.select(F.col("node").alias("doc_key")).distinct())
    texts = docs.select(id_key(F.col("doc_id")).alias("doc_key"), "text").join(wanted, "doc_key", "left_semi")
    sets = _stored(gram_sets(texts, size), "gram-sets")

    pairs = buckets.where("node > pivot").select(F.col("pivot").alias("u"), F.col("node").alias("v")).distinct()
    compared = _stored(_compare(pairs, sets), "compared")
    links = compared.where(F.col("j") >= similarity)
    groups = connected_components(links.select("u", "v"), nodes.select("node").distinct())

    apart = _still_apart(buckets, groups)
    shareable = _stored(_shareable(sets.join(apart.select(F.col("node").alias("doc_key")).distinct(), "doc_key", "left_semi")), "shareable")
    apart = apart.join(shareable, "node")
    inner = F.struct("several", (-F.col("shareable") / F.col("size")).alias("order"), "node")
    centres = apart.groupBy("band").agg(F.min(inner)["node"].alias("centre"))
    apart = _stored(apart.join(_stored(centres, "centres"), "band"), "around-centres")
    pairs = apart.where("node != centre").select(F.col("centre").alias("u"), F.col("node").alias("v")).distinct()
    central = _stored(_compare(pairs, sets), "compared-with-centres")
    groups = _joined(groups, central.where(F.col("j") >= similarity))

    members = (
        apart.join(central.select(F.col("u").alias("centre"), F.col("v").alias("node"), F.col("j").alias("central_j"), F.col("shared").alias("central")), ["centre", "node"])
        .withColumn("beyond", F.greatest(F.col("shareable") - F.col("central"), F.lit(0)))
        .join(groups, "node")
        .join(nodes.select("node", "bands").dropDuplicates(["node"]), "node")
        .drop("centre")
    )
    late = _stored(_compare(_possible_links(_stored(members, "members"), similarity), sets).where(F.col("j") >= similarity), "late-links")
    groups = _joined(groups, late)
    return seen, _stored(nodes.drop("bands").join(groups, "node"), "groups"), sets


def _with_class(seen: DataFrame, texts: DataFrame) -> DataFrame:
    """``seen`` with the columns of ``texts`` and ``class_id``."""
    own = F.when(F.col("component").isNull(), F.col("doc_id"))
    return seen.join(texts, TEXT, "left").withColumn("class_id", F.coalesce(F.when(F.col("component") != F.lit(-(2**63)), F.col("component")), own))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = RECALL, size: int = SHINGLE) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of at
    least ``similarity``.

    Returns a row for each row of ``docs`` (``doc_id``, ``text``):
    ``doc_id, text_key`` (hash of the text), ``class_id`` (smallest document
    id of the group, which is its own for a document without near
    duplicates) and ``n_links`` (how many other rows of the group are that
    similar to this one).  A text without words has no links.  For the
    groups, rows with the same id count as one document, and so do all null
    ids.
    """
    seen, texts, sets = _find_groups(docs, similarity, recall, size)
    links = _stored(_count_links(texts, sets, similarity), "link-counts")
    texts = _stored(texts.join(links, TEXT, "left"), "counted")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
    return _with_class(seen, texts).select("doc_id", "text_key", "class_id", n_links.cast("long").alias("n_links"))


def keep_one(docs: DataFrame, similarity: float = 0.8, last: bool = False) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the
    smallest id, or with ``last`` the largest.  Every column of ``docs`` stays.
    Repeated rows become one."""
    seen, texts, _ = _find_groups(docs, similarity, RECALL, SHINGLE)
    found = _with_class(seen, texts)
    kept = F.col("class_id")
    if last:
        found = _stored(found.select("doc_id", "doc_key", "text_key", "class_id"), "classes")
        ends = found.where("class_id is not null").groupBy("class_id").agg(F.max("doc_id").alias("end"), F.count(F.lit(1)).alias("n"))
        found = found.join(runtime.lookup_side(ends.where("n > 1").drop("n")), "class_id", "left")
        kept = F.coalesce("end", "class_id")
    copy = ~F.col("doc_id").eqNullSafe(kept)
    marks = (
        found.groupBy(F.col("doc_key").alias("_doc"), F.coalesce("text_key", F.lit(0)).alias("_text"))
        .agg(F.max(copy.cast("int")).alias("_copy"), F.count(F.lit(1)).alias("_rows"))
        .where("_copy = 1 or _rows > 1")
    )
    marks = runtime.cut_lineage(marks)
    keys = ["_doc", "_text"]
    keyed = docs.withColumns({"_doc": id_key(F.col("doc_id")), "_text": F.coalesce(F.xxhash64("text"), F.lit(0))})
    marked = keyed.join(marks, keys, "left")
    once = marked.where("_rows is null")
    repeated = marked.where("_rows > 1 and _copy = 0").dropDuplicates(keys)
    return once.unionByName(repeated).select(*docs.columns)
