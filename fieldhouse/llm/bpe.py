"""Encode a corpus to token ids and back, each distinct word only once.

Byte-level BPE first splits a text into short pieces ("words", most with the
space before them) and then merges the bytes of each piece by rank, which is the
costly step.  A corpus repeats its words, so:

1. tasks split their documents and store, for each block of them, a list of its
   distinct words and the places in this list that make up the texts;
2. the lists are shuffled by word, in as many parts as there are partitions, and
   every distinct word of the corpus is encoded once;
3. its ids go back to the blocks whose lists hold it, and each document is put
   together from them by position.

A frequent word is listed once per block, however often it occurs, so no task
receives more of it than there are blocks.  Neither texts nor places are ever
shuffled: blocks are stored in buckets, to which the encoded words come.

Ids are stored as little-endian unsigned 32-bit integers (``numpy.frombuffer``
with ``"<u4"``).
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from fieldhouse import runtime
from fieldhouse.llm.packing import PATTERN
from fieldhouse.llm.text import column_blocks, widened

# Texts that share a word list: many enough for words to repeat, few enough for
# the memory of a task.
BLOCK_BYTES = 16 << 20

# Documents that leave a task together.
DOCS_AT_ONCE = 500

# Stands for the byte that separates the words of a list; no UTF-8 text holds it.
ZERO = b"\xff"

# White space as Unicode defines it, which ``\s`` does not name in every library.
WORDS = regex.compile(PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


@lru_cache(maxsize=1)
def _ranks(ranks_file: str) -> dict[bytes, int]:
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _encoding(ranks_file: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(ranks_file), special_tokens={})


@lru_cache(maxsize=1)
def _token_bytes(ranks_file: str) -> list[bytes]:
    """The bytes of each token by its id."""
    ranks = _ranks(ranks_file)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _compressed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _expanded(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers by their first, second and further bytes, which compress better
    than whole numbers, as most are small."""
    return _compressed(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(_expanded(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class Block:
    """Documents that share a word list."""

    def __init__(self):
        self.docs: list[pa.Array] = []
        self.places: list[np.ndarray] = []
        self.words: dict[str, int] = {}
        self.size = 0

    def add(self, docs: pa.Array, data: np.ndarray, offsets: np.ndarray) -> None:
        content, cuts, words = data.tobytes(), offsets.tolist(), self.words
        for start, stop in zip(cuts, cuts[1:]):
            found = WORDS.findall(content[start:stop].decode())
            self.places.append(np.array([words.setdefault(w, len(words)) for w in found], "<u4"))
        self.docs.append(docs)
        self.size += len(content)

    def parts(self, count: int) -> tuple[np.ndarray, list[list[bytes]]]:
        """The part of every word, and the words of each part in the order of the list."""
        encoded = [w.encode() for w in self.words]
        part = np.fromiter(map(zlib.crc32, encoded), np.uint32, len(encoded)) % count
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(count + 1)).tolist()
        order = order.tolist()
        return part, [[encoded[i] for i in order[a:b]] for a, b in zip(cuts, cuts[1:])]


def _split(docs: DataFrame, text: str, parts: int) -> DataFrame:
    """Documents in blocks with word lists, written to the shared folder.

    One row per block has the other columns of its documents (``docs``), their
    numbers of words (``lengths``), the ``places`` of these words and the part
    that each word of the list is in (``part_of``).  A further row per ``part``
    has its ``words``.  All rows of a block lie in the same bucket.
    """
    spark = docs.sparkSession
    others = F.struct(*[F.col(c) for c in docs.columns if c != text])
    rows = docs.select(others.alias("doc"), F.col(text).alias("text"))
    held = StructField("docs", ArrayType(rows.schema["doc"].dataType))
    schema = widened(
        StructType([held]), lengths="array<int>", places="binary", part_of="binary", block="long", part="int", words="binary"
    )
    arrow_schema = to_arrow_schema(schema)

    def columns(n: int, **given: pa.Array) -> pa.RecordBatch:
        filled = [given[f.name].cast(f.type) if f.name in given else pa.nulls(n, f.type) for f in arrow_schema]
        return pa.RecordBatch.from_arrays(filled, schema=arrow_schema)

    def finished(number: int, block: Block) -> Iterator[pa.RecordBatch]:
        part_of, lists = block.parts(parts)
        yield columns(
            1,
            block=pa.array([number]),
            docs=pa.ListArray.from_arrays(pa.array([0, len(block.places)], pa.int32()), pa.concat_arrays(block.docs)),
            lengths=pa.array([[len(p) for p in block.places]]),
            places=pa.array([_packed(np.concatenate(block.places))]),
            part_of=pa.array([_packed(part_of)]),
        )
        filled = [(p, _compressed(b"\0".join(w.replace(b"\0", ZERO) for w in words))) for p, words in enumerate(lists) if words]
        if filled:
            part, words = zip(*filled)
            yield columns(len(part), block=pa.array([number] * len(part)), part=pa.array(part), words=pa.array(words))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = TaskContext.get().partitionId() << 32, Block()
        for held, data, offsets in column_blocks(batches):
            block.add(held.column("doc"), data, offsets)
            if block.size >= BLOCK_BYTES:
                yield from finished(number, block)
                number, block = number + 1, Block()
                pa.default_memory_pool().release_unused()  # for the other tasks of the executor
        if block.docs:
            yield from finished(number, block)
        del block
        pa.default_memory_pool().release_unused()

    # A table is needed only to tell Spark of the buckets; its files stay.
    name = f"split_words_{uuid.uuid4().hex}"
    writer = rows.mapInArrow(split, schema).write.bucketBy(parts, "block")
    writer.option("path", runtime.scratch_path(spark, "words")).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def _encode_words(lists: DataFrame, ranks_file: str) -> DataFrame:
    """Replace the ``words`` of each row by ``ids``: how many each has, and all of
    them.  The rows of a part come one after the other, and a word is encoded
    where its part has it first."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, current, known = _encoding(ranks_file), None, {}
        for batch in batches:
            counts, ids = [], []
            for part, data in zip(batch.column("part").to_pylist(), batch.column("words").to_pylist()):
                if part != current:
                    current, known = part, {}
                words = _expanded(data).split(b"\0")
                for word in set(words).difference(known):
                    known[word] = encoding.encode_ordinary(word.replace(ZERO, b"\0").decode())
                found = list(map(known.__getitem__, words))
                counts.append(_packed(np.fromiter(map(len, found), np.int64, len(found))))
                ids.append(_packed(np.fromiter(chain.from_iterable(found), np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("of"), batch.column("part"), pa.array(counts, pa.binary()), pa.array(ids, pa.binary())],
                names=["of", "part", "counts", "ids"],
            )

    by_part = lists.repartition("part").sortWithinPartitions("part")
    return by_part.mapInArrow(encode, "of long, part int, counts binary, ids binary")


def encode(docs: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """The token ids of every text.

    ``ranks_file`` holds the vocabulary as base64 tokens with their ranks, which
    are the ids.  Special tokens in a text are ordinary text.  Returns the other
    columns of ``docs``, ``ids`` (binary) and ``n_tokens``.  A null text counts
    as an empty one and has no ids.  Repeated rows, null ids and columns named
    like the results are kept.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = _split(docs, text, parts)
    lists = stored.where(F.col("part").isNotNull()).select(F.col("block").alias("of"), "part", "words")
    texts = stored.where(F.col("part").isNull()).select("block", "docs", "lengths", "places", "part_of")
    doc = StructField("doc", stored.schema["docs"].dataType.elementType)
    schema = widened(StructType([doc]), ids="binary", n_tokens="long")
    arrow_schema = to_arrow_schema(schema)

    def assemble(texts: pa.Table, words: pa.Table) -> pa.Table:
        """Replace each place of a block's documents by the ids of its word."""
        block = {name: texts.column(name)[0] for name in ("docs", "lengths", "places", "part_of")}
        words = words.sort_by("part")
        # Words in the order of their parts, and where each of the list is among them.
        count = np.concatenate([np.zeros(0, np.int64), *map(_unpacked, words.column("counts").to_pylist())]).astype(np.int64)
        flat = np.concatenate([np.zeros(0, "<u4"), *map(_unpacked, words.column("ids").to_pylist())])
        order = np.argsort(_unpacked(block["part_of"].as_py()), kind="stable")
        length, first = np.empty_like(count), np.empty_like(count)
        length[order], first[order] = count, np.cumsum(count) - count
        places, lengths = _unpacked(block["places"].as_py()), block["lengths"].values.to_numpy()
        held, batches, start = block["docs"].values.cast(arrow_schema.field("doc").type), [], 0
        for row in range(0, len(lengths), DOCS_AT_ONCE):
            out, n_tokens = [], []
            for size in lengths[row : row + DOCS_AT_ONCE].tolist():
                at = places[start : start + size]
                n = length[at]
                found = flat[np.repeat(first[at] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
                out.append(found.tobytes())
                n_tokens.append(found.size)
                start += size
            some = [held.slice(row, DOCS_AT_ONCE), pa.array(out, pa.binary()), pa.array(n_tokens, pa.int64())]
            batches.append(pa.RecordBatch.from_arrays(some, schema=arrow_schema))
        pa.default_memory_pool().release_unused()
        return pa.Table.from_batches(batches, arrow_schema)

    words = _encode_words(lists, ranks_file)
    blocks = texts.groupBy("block").cogroup(words.groupBy("of")).applyInArrow(assemble, schema)
    return blocks.select("doc.*", "ids", "n_tokens")


def decode(encoded: DataFrame, ranks_file: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for.

    Every id is looked up in the table of token bytes, which is as large as the
    vocabulary and so fits in each task.  Null ids give NULL; an id that the
    vocabulary lacks fails the job.  The bytes are UTF-8 wherever the ids come
    from whole texts.
    """
    rows = encoded.select(F.struct(*encoded.columns).alias("row"))
    place = encoded.columns.index(ids)
    schema = widened(StructType([rows.schema.fields[0]]), decoded="binary")
    arrow_schema = to_arrow_schema(schema)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _token_bytes(ranks_file)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                row = batch.column("row").slice(start, DOCS_AT_ONCE)
                texts = [
                    None if i is None else b"".join(map(table.__getitem__, np.frombuffer(i, "<u4").tolist()))
                    for i in row.field(place).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([row.cast(arrow_schema.field("row").type), pa.array(texts, pa.binary())], schema=arrow_schema)

    return rows.mapInArrow(look_up, schema).select("row.*", "decoded")
