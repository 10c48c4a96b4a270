"""Compress vectors to a few bytes: one code per part, from learned codebooks.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in the codebook of its position.  Codebooks are learned by
Lloyd's rounds: assign every part to its nearest entry, then move each entry to
the mean of its parts.

Rounds compare trees instead of points.  Up to ``CHUNK_ROWS`` vectors are stored
together, ordered for each position so that neighbours form the nodes of a
binary tree; the entries form another.  The boxes around two nodes bound all
distances between them.  Starting at both roots, pairs of nodes are dropped if
another entry is surely nearer.  A node with a single entry left is assigned as a
whole, by the sum of its parts.  What is left at the leaves is compared one by
one.  All arithmetic is on whole numbers, so the result does not depend on how
the rows are dealt over tasks.

Per round, tasks return one row per entry that they used, and only the codebooks
reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from fieldhouse import runtime
from fieldhouse.llm.text import widened

CHUNK_ROWS = 8192
LEAF_ROWS = 64
# Whole numbers up to this are exact in double precision, and the next are exact as integers.
EXACT_FLOAT, EXACT_LONG = 2**53, 2**63


class Tree:
    """A binary tree over ordered rows: node ``i`` of level ``k`` holds rows
    ``n * i >> k`` to ``n * (i + 1) >> k``, which is never none."""

    def __init__(self, rows: np.ndarray, depth: int):
        self.rows, self.depth = rows, depth
        cuts = self.cuts(depth)[:-1]
        self.low, self.high = [np.minimum.reduceat(rows, cuts)], [np.maximum.reduceat(rows, cuts)]
        for _ in range(depth):
            self.low.insert(0, np.minimum(self.low[0][::2], self.low[0][1::2]))
            self.high.insert(0, np.maximum(self.high[0][::2], self.high[0][1::2]))

    def cuts(self, level: int) -> np.ndarray:
        return len(self.rows) * np.arange((1 << level) + 1) >> level


def tree_depth(rows: int, leaf: int) -> int:
    return max(0, (rows // leaf).bit_length() - 1)


def tree_order(rows: np.ndarray, depth: int) -> np.ndarray:
    """An order in which every node of the tree is halved along its widest side."""
    order, n = np.arange(len(rows)), len(rows)
    for level in range(depth):
        cuts = n * np.arange((1 << level) + 1) >> level
        here = rows[order]
        widest = np.argmax(np.maximum.reduceat(here, cuts[:-1]) - np.minimum.reduceat(here, cuts[:-1]), axis=1)
        node = np.repeat(np.arange(1 << level), np.diff(cuts))
        order = order[np.lexsort((here[np.arange(n), widest[node]], node))]
    return order


class Codebook:
    """The entries of one position, and the tree over them."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        depth = tree_depth(len(entries), 1)
        self.order = tree_order(entries, depth)
        self.tree = Tree(entries[self.order], depth)
        self.largest = int(np.abs(entries).max(initial=0))

    def distances(self, parts: np.ndarray, among: np.ndarray) -> np.ndarray:
        """Exact squared distances from every part to the entries ``among``."""
        bound = parts.shape[1] * (int(np.abs(parts).max(initial=0)) + self.largest) ** 2
        if 4 * bound >= EXACT_LONG:
            raise ValueError("vector components are too large to compare exactly")
        kind = np.float64 if 4 * bound < EXACT_FLOAT else np.int64
        parts, entries = parts.astype(kind), self.entries[among].astype(kind)
        squares = (parts * parts).sum(1)[:, None] + (entries * entries).sum(1)
        return (squares - 2 * (parts @ entries.T)).astype(np.int64)

    def compare(self, parts: Tree) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, np.ndarray]]]:
        """Walk down both trees at once.

        Returns the row ranges that belong to one entry as a whole (start, stop,
        entry), and those at the leaves with several entries left (start, stop,
        entries in ascending order)."""
        whole, open_leaves = [], []
        ours, theirs = np.zeros(1, np.int64), np.zeros(1, np.int64)
        levels = max(parts.depth, self.tree.depth)
        for level in range(levels + 1):
            k, m = min(level, parts.depth), min(level, self.tree.depth)
            low, high = parts.low[k][ours].astype(np.float64), parts.high[k][ours].astype(np.float64)
            elow, ehigh = self.tree.low[m][theirs], self.tree.high[m][theirs]
            gap = np.maximum(np.maximum(elow - high, low - ehigh), 0)
            reach = np.maximum(ehigh - low, high - elow)
            nearest, farthest = (gap * gap).sum(1), (reach * reach).sum(1)
            first = np.flatnonzero(np.diff(ours, prepend=-1))
            count = np.diff(first, append=ours.size)
            # The slack covers rounding where the squares are no longer exact.
            keep = nearest <= np.repeat(np.minimum.reduceat(farthest, first), count) * (1 + 1e-9)
            ours, theirs = ours[keep], theirs[keep]
            first = np.flatnonzero(np.diff(ours, prepend=-1))
            count = np.diff(first, append=ours.size)
            rows, cuts = parts.cuts(k), self.tree.cuts(m)
            single = (count == 1) & (np.diff(cuts)[theirs[first]] == 1)
            for at in first[single]:
                whole.append((int(rows[ours[at]]), int(rows[ours[at] + 1]), int(self.order[cuts[theirs[at]]])))
            if level == levels:
                for at, n in zip(first[~single], count[~single]):
                    left = np.concatenate([self.order[cuts[e] : cuts[e + 1]] for e in theirs[at : at + n]])
                    open_leaves.append((int(rows[ours[at]]), int(rows[ours[at] + 1]), np.sort(left)))
                break
            undecided = np.repeat(~single, count)
            ours, theirs = ours[undecided], theirs[undecided]
            if not ours.size:
                break
            # Both children of our node, each with both children of theirs.
            if m < self.tree.depth:
                ours, theirs = np.repeat(ours, 2), np.repeat(2 * theirs, 2) + np.tile([0, 1], ours.size)
            if k < parts.depth:
                ours, theirs = np.concatenate([2 * ours, 2 * ours + 1]), np.tile(theirs, 2)
                order = np.argsort(ours, kind="stable")
                ours, theirs = ours[order], theirs[order]
        return whole, open_leaves

    def sums(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the parts nearest to each entry."""
        count = np.zeros(len(self.entries), np.int64)
        total = np.zeros(self.entries.shape, np.int64)
        whole, open_leaves = self.compare(Tree(rows, tree_depth(len(rows), LEAF_ROWS)))
        if whole:
            start, stop, entry = np.array(whole).T
            upto = np.concatenate([np.zeros((1, rows.shape[1]), np.int64), np.cumsum(rows, 0, np.int64)])
            np.add.at(count, entry, stop - start)
            np.add.at(total, entry, upto[stop] - upto[start])
        if open_leaves:
            entry = np.concatenate([among[self.distances(rows[a:b], among).argmin(1)] for a, b, among in open_leaves])
            left = np.concatenate([rows[a:b] for a, b, _ in open_leaves]).astype(np.int64)
            order = np.argsort(entry, kind="stable")
            used, first = np.unique(entry[order], return_index=True)
            count[used] += np.diff(first, append=entry.size)
            total[used] += np.add.reduceat(left[order], first)
        return count, total

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first of equals, and the squared
        distance to it."""
        entry, error = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        whole, open_leaves = self.compare(Tree(rows, tree_depth(len(rows), LEAF_ROWS)))
        for a, b, among in [*((a, b, np.array([e])) for a, b, e in whole), *open_leaves]:
            away = self.distances(rows[a:b], among)
            best = away.argmin(1)
            entry[a:b], error[a:b] = among[best], away[np.arange(b - a), best]
        return entry, error


def _stored_chunks(vectors: DataFrame, vector: str, parts: int, scale: int) -> DataFrame:
    """Vectors as whole numbers in chunks, written to the shared folder: the
    other columns of each chunk's rows (``members``), their components
    (``numbers``) and, for each position, the order of its tree (``orders``)."""
    others = [c for c in vectors.columns if c != vector]
    rows = vectors.select(F.struct(*others).alias("member"), F.col(vector).cast("array<double>").alias("vector"))
    members = StructField("members", ArrayType(rows.schema["member"].dataType))
    schema = widened(StructType([members]), numbers="binary", orders="binary")
    arrow_schema = to_arrow_schema(schema)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                chunk = batch.slice(start, CHUNK_ROWS)
                n, column = chunk.num_rows, chunk.column("vector")
                lengths = np.unique(column.value_lengths().to_numpy(zero_copy_only=False))
                if lengths.size > 1 or lengths[0] % parts or not lengths[0]:
                    raise ValueError(f"vectors must have one length that {parts} divides, not {lengths.tolist()}")
                values = np.floor(column.flatten().to_numpy(zero_copy_only=False) * scale)
                if np.abs(values).max() >= 2**31:
                    raise ValueError("vector components are too large to compare exactly")
                numbers = values.astype("<i4").reshape(n, -1)
                depth = tree_depth(n, LEAF_ROWS)
                orders = np.stack([tree_order(part, depth) for part in np.split(numbers, parts, axis=1)]).astype("<i4")
                held = chunk.column("member")
                listed = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), held).cast(arrow_schema.field(0).type)
                yield pa.RecordBatch.from_arrays(
                    [listed, pa.array([numbers.tobytes()]), pa.array([orders.tobytes()])], schema=arrow_schema
                )

    path = runtime.scratch_path(vectors.sparkSession, "vector-chunks")
    rows.mapInArrow(store, schema).write.parquet(path)
    return vectors.sparkSession.read.schema(schema).parquet(path)


def _parts(chunk: dict, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each position's order of the rows, and its parts in that order."""
    orders = np.frombuffer(chunk["orders"], "<i4").reshape(parts, -1)
    numbers = np.frombuffer(chunk["numbers"], "<i4").reshape(orders.shape[1], -1)
    for order, part in zip(orders, np.split(numbers, parts, axis=1)):
        yield order, part[order]


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is neither NULL nor holds a NULL or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return vectors.where(F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False)))


def compress(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks and encode every vector.

    A component ``x`` counts as the whole number ``floor(scale * x)``.  The
    codebooks start from the vectors with the ``entries`` smallest ids (at most
    256; fewer if there are fewer vectors).  Ties go to the entry with the lower
    number, means are rounded down, and an entry that no part is nearest to stays.

    Returns the rows with a usable vector (see ``usable``), the vector replaced
    by ``code`` (two hexadecimal digits per part) and ``error`` (squared
    distance to the code's entries), and the codebooks as an array of parts,
    entries and components.  Other columns are kept, also under clashing names:
    ``code`` and ``error`` then come last.  Rows with equal or NULL ids are
    vectors of their own; NULL ids count as the largest.  An empty table gives
    no rows and empty codebooks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code of two digits has 1 to 256 entries")
    vectors = usable(vectors, vector)
    start = vectors.select(id_column, F.col(vector).cast("array<double>").alias("v")).orderBy(F.asc_nulls_last(id_column), "v").limit(entries)
    first = [row.v for row in start.collect()]
    if len({len(v) for v in first}) > 1 or any(len(v) % parts for v in first):
        raise ValueError(f"vectors must have one length that {parts} divides")
    first = np.array(first)
    if not first.size:
        books = np.zeros((parts, 0, 0), np.int64)
    else:
        books = np.stack(np.split(np.floor(first * scale).astype(np.int64), parts, axis=1))
    chunks = _stored_chunks(vectors, vector, parts, scale)
    for _ in range(rounds if first.size else 0):
        books = _moved(chunks, books)
    return _encoded(chunks, books), books


def _moved(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the mean of its parts."""
    parts, entries, width = books.shape

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(book) for book in books]
        count, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = {c: batch.column(c)[i].as_buffer() for c in ("numbers", "orders")}
                for p, (_, rows) in enumerate(_parts(chunk, parts)):
                    n, t = codebooks[p].sums(rows)
                    count[p] += n
                    total[p] += t
        part, entry = np.nonzero(count)
        sums = pa.FixedSizeListArray.from_arrays(pa.array(total[part, entry].ravel()), width).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(count[part, entry]), sums],
            names=["part", "entry", "n", "sums"],
        )

    sums = chunks.select("numbers", "orders").mapInArrow(gather, "part int, entry int, n long, sums array<long>")
    means = sums.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")
    )
    books = books.copy()
    for row in means.collect():  # at most one row per entry
        books[row.part, row.entry] = np.array(row.sums) // row.n
    return books


def _encoded(chunks: DataFrame, books: np.ndarray) -> DataFrame:
    parts = len(books)
    member = chunks.schema["members"].dataType.elementType
    schema = StructType([StructField("member", member), *StructType.fromDDL("code string, error long").fields])
    arrow_schema = to_arrow_schema(schema)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(book) for book in books if book.size]
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = {c: batch.column(c)[i].as_buffer() for c in ("numbers", "orders")}
                members = batch.column("members")[i].values
                codes, errors = np.zeros((len(members), parts), np.uint8), np.zeros(len(members), np.int64)
                for p, (order, rows) in enumerate(_parts(chunk, parts)):
                    entry, error = codebooks[p].encode(rows)
                    codes[order, p] = entry
                    errors[order] += error
                digits, size = codes.tobytes().hex(), 2 * parts
                text = pa.array([digits[k : k + size] for k in range(0, len(digits), size)])
                yield pa.RecordBatch.from_arrays([members.cast(arrow_schema.field(0).type), text, pa.array(errors)], schema=arrow_schema)

    return chunks.mapInArrow(encode, schema).select("member.*", "code", "error")
