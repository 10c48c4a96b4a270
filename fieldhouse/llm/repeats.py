"""Remove byte strings that an earlier document already has.

The method is prefix doubling, as in building a suffix array: strings of
length ``2h`` at a position are named by the pair of names of length ``h`` at
that position and ``h`` further on, and a last pair reaches any length in
between.

Names are hashes, so equal strings get equal names in every task, and Spark
only has to bring equal names together.  To keep that small, not every
position takes part at first:

1. Every string of the full length is represented by one *anchor*, the
   shorter string inside it with the smallest name.  Neighbouring strings
   mostly share an anchor.  Anchors that no second document has drop out,
   with all the strings that they stand for.
2. The strings around the anchors left are named at full length and compared
   with all others of the same anchor; each finds the smallest document that
   has it.

Documents are dealt into blocks of a few megabytes.  A block sends each of
its distinct anchors, and each distinct piece of text around one, only once,
however many of its documents hold it, so a passage that a third of all
documents share does not pile up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.llm import text as T
from fieldhouse.llm.tables import id_key

BLOCK = 2 << 20
PART = 1 << 18  # bytes of a block that are named at a time
NAMES_PER_BUCKET = 1 << 19
LONGEST_REACH = 63  # strings per anchor, one bit each


def _named(data: np.ndarray, lengths: tuple[int, int]) -> list[np.ndarray]:
    """Names of the strings of each length at every position, by doubling."""
    found = {}
    names, size = T._BYTE_HASH[data], 1
    while True:
        for length in lengths:
            if size <= length < 2 * size:
                shift = length - size
                found[length] = T.mix(names[: names.size - shift] * T._factor(40) + names[shift:])
        if len(found) == len(set(lengths)):
            return [found[length] for length in lengths]
        names, size = names[:-size] * T._factor(size.bit_length()) + names[size:] if names.size > size else names[:0], 2 * size


def _smallest(names: np.ndarray, reach: int) -> np.ndarray:
    """For each position, the place of the smallest of ``reach`` names from
    there on; the first one of equals."""
    value, place, size = names, np.arange(names.size, dtype=np.int32), 1
    while size < reach:
        step = min(size, reach - size)
        left, right = value[: value.size - step], value[step:]
        first = left <= right
        value = np.where(first, left, right)
        place = np.where(first, place[: place.size - step], place[step:])
        size += step
    return place


class Anchored:
    """Runs of neighbouring strings that share an anchor, in some texts.

    Per run: ``name`` of the anchor, ``start`` (position in ``data``),
    ``count`` of strings, the ``text`` number, and ``content``, a name for all
    the bytes the run covers.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        short = max(length // 2 - 1, length - LONGEST_REACH + 1)
        self.data, self.offsets, self.length = data, offsets, length
        n = data.size - length + 1
        empty = np.zeros(0, np.int64)
        self.name = self.content = np.zeros(0, np.uint64)
        self.start = self.count = self.text = empty
        if n <= 0:
            return
        short_names, full = _named(data, (short, length))
        anchor = _smallest(short_names, length - short + 1)[:n]
        owner = np.repeat(np.arange(offsets.size - 1, dtype=np.int32), np.diff(offsets))
        inside = owner[:n] == owner[length - 1 :]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
        last = inside.copy()
        last[:-1] &= ~inside[1:] | (anchor[1:] != anchor[:-1])
        self.start, end = np.flatnonzero(first), np.flatnonzero(last)
        self.count = end - self.start + 1
        self.text = owner[self.start].astype(np.int64)
        # Named anew: the smallest names all begin alike, and would share a bucket.
        self.name = T.mix(short_names[anchor[self.start]] * T._factor(50))
        self.content = T.mix(full[self.start] + T.mix(full[end] + self.count.astype(np.uint64)))


def _parts(table: pa.Table, length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Anchored]]:
    for rows, data, offsets in T.column_blocks(iter(table.combine_chunks().to_batches()), limit=PART):
        yield rows, rows.column("doc_key").to_numpy(), Anchored(data, offsets, length)


def _groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts ``key``, where each group of equals starts in
    it, and the size of each group."""
    order = np.argsort(key)
    ordered = key[order]
    start = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if key.size else order
    return order, start, np.diff(start, append=key.size)


def _buckets(names: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Sorted names by their leading bits."""
    edges = np.searchsorted(names, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.zeros(1, np.int64)
    for bucket, (a, b) in enumerate(zip(edges.tolist(), [*edges[1:].tolist(), names.size])):
        if a < b:
            yield bucket, slice(a, b)


def _block_names(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The block's distinct anchor names, sorted, and whether two of its
    documents have each.  Names keep 48 bits; the rest would not pay."""
    found = [(a.name >> np.uint64(16) << np.uint64(16), docs[a.text]) for _, docs, a in _parts(table, length)]
    name, doc = (np.concatenate(x) for x in zip(*found))
    order, start, _ = _groups(name)
    if not start.size:
        return name, np.zeros(0, bool)
    doc = doc[order]
    return name[order][start], np.minimum.reduceat(doc, start) != np.maximum.reduceat(doc, start)


def _shared(table: pa.Table, replies: list[dict], length: int) -> np.ndarray:
    """The sorted anchor names of a block that another document has."""
    name, _ = _block_names(table, length)
    bits = [np.frombuffer(r["reply"], np.uint8) for r in sorted(replies, key=lambda r: r["bucket"])]
    return name[np.concatenate(bits).astype(bool)] if bits else name[:0]


def _contexts(table: pa.Table, shared: np.ndarray, length: int):
    """The runs of a block whose anchor is shared: their parts, and all of
    them with a flag for the first document of each distinct content."""
    parts = []
    for rows, docs, a in _parts(table, length):
        name = a.name >> np.uint64(16) << np.uint64(16)
        at = np.minimum(np.searchsorted(shared, name), max(0, shared.size - 1))
        keep = np.flatnonzero(shared[at] == name) if shared.size else np.zeros(0, np.int64)
        parts.append((rows, docs, a, keep))
    content = np.concatenate([a.content[k] for _, _, a, k in parts])
    doc = np.concatenate([docs[a.text[k]] for _, docs, a, k in parts])
    return parts, content, doc


def _send_names(length: int, bits: int):
    def send(table: pa.Table) -> pa.Table:
        name, twice = _block_names(table, length)
        block = table.column("block")[0].as_py()
        out = [
            {"bucket": b, "block": block, "names": (name[s].view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes(), "twice": np.packbits(twice[s]).tobytes()}
            for b, s in _buckets(name, bits)
        ]
        return pa.Table.from_pylist(out, pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("names", pa.binary()), ("twice", pa.binary())]))

    return send


REPLY = pa.schema([("block", pa.int64()), ("kind", pa.int64()), ("bucket", pa.int64()), ("reply", pa.binary())])
REPLY_DDL = "block long, kind long, bucket long, reply binary"


def _find_shared(table: pa.Table) -> pa.Table:
    """Which names of a bucket occur in two documents or more."""
    rows = table.to_pylist()
    names = []
    for r in rows:
        six = np.frombuffer(r["names"], np.uint8).reshape(-1, 6)
        names.append(np.concatenate([np.zeros((len(six), 2), np.uint8), six], axis=1).view(np.uint64).ravel())
    sizes = [n.size for n in names]
    twice = np.concatenate([np.unpackbits(np.frombuffer(r["twice"], np.uint8), count=n) for r, n in zip(rows, sizes)])
    _, where, count = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
    shared = np.zeros(count.size, bool)
    shared[where[twice > 0]] = True
    shared = (shared | (count > 1))[where].astype(np.uint8)
    cuts = np.cumsum([0, *sizes])
    return pa.Table.from_pylist(
        [{"block": r["block"], "kind": 0, "bucket": r["bucket"], "reply": shared[a:b].tobytes()} for r, a, b in zip(rows, cuts, cuts[1:])], REPLY
    )


def _distinct_contexts(parts: list, content: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each distinct content: its anchor name, first document and the
    index of a run that has it; sorted by name, then content."""
    order = np.lexsort((doc, content))
    first = order[np.concatenate([[True], content[order][1:] != content[order][:-1]])] if order.size else order
    name = np.concatenate([a.name[k] for _, _, a, k in parts])[first]
    order = np.lexsort((content[first], name))
    return name[order], doc[first][order], first[order]


def _send_contexts(length: int, bits: int):
    def send(table: pa.Table, replies: pa.Table) -> pa.Table:
        schema = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("docs", pa.binary()), ("sizes", pa.binary()), ("bytes", pa.binary())])
        if not table.num_rows:
            return schema.empty_table()
        parts, content, doc = _contexts(table, _shared(table, replies.to_pylist(), length), length)
        name, doc, run = _distinct_contexts(parts, content, doc)
        size = np.concatenate([a.count[k] for _, _, a, k in parts])[run] + length - 1
        whole = np.concatenate([a.data for _, _, a, _ in parts]).tobytes()
        begins = np.cumsum([0, *(a.data.size for _, _, a, _ in parts)])
        begin = np.concatenate([a.start[k] + at for (_, _, a, k), at in zip(parts, begins)])[run]
        block = table.column("block")[0].as_py()
        out = [
            {
                "bucket": b,
                "block": block,
                "docs": doc[s].tobytes(),
                "sizes": (size[s] - length).astype(np.uint8).tobytes(),  # beyond the first string
                "bytes": b"".join(whole[i : i + n] for i, n in zip(begin[s].tolist(), size[s].tolist())),
            }
            for b, s in _buckets(name, bits)
        ]
        return pa.Table.from_pylist(out, schema)

    return send


def _find_repeats(length: int):
    def find(table: pa.Table) -> pa.Table:
        """For each context, one bit per string: a smaller document has it."""
        rows = table.to_pylist()
        docs = np.concatenate([np.frombuffer(r["docs"], np.int64) for r in rows])
        sizes = np.concatenate([np.frombuffer(r["sizes"], np.uint8) for r in rows]).astype(np.int64) + length
        data = np.frombuffer(b"".join(r["bytes"] for r in rows), np.uint8)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        count = sizes - length + 1
        names = []
        for a in range(0, sizes.size, 10_000):
            b = min(a + 10_000, sizes.size)
            full = _named(data[offsets[a] : offsets[b]], (length, length))[0]
            begin = np.repeat(offsets[a:b] - offsets[a] - np.cumsum(count[a:b]) + count[a:b], count[a:b])
            names.append(full[begin + np.arange(begin.size)])
        names, owner = np.concatenate(names), np.repeat(np.arange(sizes.size), count)
        bit = np.arange(owner.size) - np.repeat(np.cumsum(count) - count, count)
        order, start, size = _groups(names)
        doc = docs[owner]
        again = np.zeros(names.size, bool)
        again[order] = np.repeat(np.minimum.reduceat(doc[order], start), size) < doc[order]
        masks = np.bitwise_or.reduceat(again.astype(np.uint64) << bit.astype(np.uint64), np.cumsum(count) - count)
        cuts = np.cumsum([0, *(len(r["sizes"]) for r in rows)])
        return pa.Table.from_pylist(
            [{"block": r["block"], "kind": 1, "bucket": r["bucket"], "reply": masks[a:b].tobytes()} for r, a, b in zip(rows, cuts, cuts[1:])], REPLY
        )

    return find


def _cut_out(length: int, schema: pa.Schema):
    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return schema.empty_table()
        replies = replies.to_pylist()
        parts, content, doc = _contexts(table, _shared(table, [r for r in replies if r["kind"] == 0], length), length)
        _, first_doc, run = _distinct_contexts(parts, content, doc)
        masks = [np.frombuffer(r["reply"], np.uint64) for r in sorted(replies, key=lambda r: r["bucket"]) if r["kind"] == 1]
        masks = np.concatenate(masks) if masks else np.zeros(0, np.uint64)
        order = np.argsort(content[run])
        at = order[np.searchsorted(content[run], content, sorter=order)] if content.size else np.zeros(0, np.int64)
        # All of a run goes if this block has it in a smaller document.
        mask = np.where(doc > first_doc[at], np.uint64(2**64 - 1), masks[at]) if content.size else masks
        out = {name: [] for name in schema.names}
        done = 0
        for rows, _, a, keep in parts:
            change = np.zeros(a.data.size + 1, np.int32)
            own, count, start = mask[done : done + keep.size], a.count[keep], a.start[keep]
            done += keep.size
            for bit in range(int(count.max()) if count.size else 0):
                hit = start[(count > bit) & (own >> np.uint64(bit) & np.uint64(1) > 0)] + bit
                change[hit] += 1
                change[hit + length] -= 1
            gone = np.cumsum(change[:-1]) > 0
            edge = np.zeros(a.data.size + 1, bool)
            edge[a.offsets] = True
            for i, (s, e) in enumerate(zip(a.offsets[:-1], a.offsets[1:])):
                turns = np.flatnonzero(np.diff(gone[s:e].view(np.int8), prepend=0, append=0)).reshape(-1, 2)
                out["spans"].append(turns)
                out["kept"].append(a.data[s:e][~gone[s:e]].tobytes())
                out["n_bytes"].append(int(e - s))
            out["doc_id"] += rows.column("doc_id").to_pylist()
        flat = np.concatenate(out["spans"])
        cuts = np.cumsum([0, *map(len, out["spans"])]).astype(np.int32)
        spans = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["start", "stop"])
        return pa.Table.from_arrays(
            [pa.array(out["doc_id"], schema.field("doc_id").type), pa.array(out["n_bytes"], pa.int64()), pa.ListArray.from_arrays(cuts, spans), pa.array(out["kept"], pa.binary())],
            names=schema.names,
        )

    return cut


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also
    starts in a document with a smaller ``doc_id``.

    Texts are judged as UTF-8 bytes, as they came in; matches never cross
    documents.  Returns per row: ``doc_id, n_bytes, spans`` (the removed
    ``start`` and ``stop`` offsets, maximal and in order) and ``kept`` (the
    other bytes).  A null text is empty.  Rows with the same id do not count
    as smaller than each other; null ids are the smallest.
    """
    if length < 16 or length > 200:
        raise ValueError("length must lie between 16 and 200 bytes")
    keyed = docs.select("doc_id", id_key(F.col("doc_id")).alias("doc_key"), "text")
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK
    bits = int(total // 13 // NAMES_PER_BUCKET).bit_length()
    texts = keyed.withColumn("block", F.pmod(F.xxhash64("doc_key", "text"), F.lit(blocks)))
    by_block = texts.groupBy("block")

    names = by_block.applyInArrow(_send_names(length, bits), "bucket long, block long, names binary, twice binary")
    shared = names.groupBy("bucket").applyInArrow(_find_shared, REPLY_DDL)
    contexts = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        _send_contexts(length, bits + 2), "bucket long, block long, docs binary, sizes binary, bytes binary"
    )
    repeats = contexts.groupBy("bucket").applyInArrow(_find_repeats(length), REPLY_DDL)
    result = T.widened(docs.select("doc_id").schema, n_bytes="long", spans="array<struct<start:long,stop:long>>", kept="binary")
    doc_type = pa.int64() if docs.schema["doc_id"].dataType.simpleString() == "bigint" else pa.int32()
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    arrow = pa.schema([("doc_id", doc_type), ("n_bytes", pa.int64()), ("spans", span), ("kept", pa.binary())])
    return by_block.cogroup(shared.unionByName(repeats).groupBy("block")).applyInArrow(_cut_out(length, arrow), result)
