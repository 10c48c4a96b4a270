"""Whole texts as numpy arrays: blocks of bytes, word and n-gram hashes.

The functions here run inside Spark tasks on Arrow batches.  They work on
blocks of about a megabyte, so memory stays small however many rows a batch
holds; one text longer than that forms a block of its own.  A null text
counts as an empty one.

A *word* is a run of ASCII letters, digits and non-ASCII characters, with
``A-Z`` lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20

_U = np.uint64
# Odd multipliers with well mixed bits, for the hashes below.
_A, _B, _C = _U(0x9E3779B97F4A7C15), _U(0xBF58476D1CE4E5B9), _U(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over all output bits."""
    x = (x ^ (x >> _U(30))) * _B
    x = (x ^ (x >> _U(27))) * _C
    return x ^ (x >> _U(31))


def _word_bytes() -> np.ndarray:
    """Lower-cased value of each byte that belongs to a word, else 0."""
    table = np.zeros(256, np.uint8)
    for b in range(256):
        if b >= 128 or chr(b).isalnum():
            table[b] = b + 32 if 65 <= b <= 90 else b
    return table


_WORD = _word_bytes()
_BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * _A)
_powers = np.ones(1, np.uint64)


def _power(n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base modulo 2**64."""
    global _powers
    if n > _powers.size:
        _powers = np.cumprod(np.full(max(n, 64), _A)) * pow(int(_A), -1, 1 << 64)
    return _powers[:n]


def column_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into blocks of about ``limit`` bytes of text.

    Yields the rows of the block, their UTF-8 bytes laid end to end, and the
    offset of each text in these bytes, with the total at the end.
    """
    for batch in batches:
        text = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
        n = len(text)
        if not n:
            continue
        _, where, data = text.buffers()
        at = np.frombuffer(where, np.int64)[text.offset : text.offset + n + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        start = 0
        while start < n:
            stop = int(np.searchsorted(at, at[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), n)
            yield batch.slice(start, stop - start), data[at[start] : at[stop]], at[start : stop + 1] - at[start]
            start = stop


def _factor(k: int) -> np.uint64:
    """The odd multiplier for place ``k`` of a run."""
    return _U(pow(int(_C), k + 1, 1 << 64))


def text_arrays(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``texts`` laid end to end, and their offsets."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(e) for e in encoded], dtype=np.int64)]).astype(np.int64)
    return np.frombuffer(b"".join(encoded), np.uint8), offsets


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and each text's offset in these hashes."""
    value = _WORD[data]
    where = np.flatnonzero(value)
    if not where.size:
        return np.zeros(0, np.uint64), np.zeros(offsets.size, np.int64)
    first = np.ones(where.size, bool)
    first[1:] = np.diff(where) != 1
    text_start = np.zeros(data.size + 1, bool)
    text_start[offsets] = True
    first |= text_start[where]
    starts = np.flatnonzero(first)
    length = np.diff(starts, append=where.size)
    place = np.arange(where.size) - np.repeat(starts, length)
    hashes = np.add.reduceat(_BYTE_HASH[value[where]] * _power(int(length.max()))[place], starts)
    return mix(hashes ^ length.astype(np.uint64)), np.searchsorted(where[starts], offsets)


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and the texts'
    offsets in them.  A text of fewer words, but not none, has one shingle
    of all its words."""
    n = words.size
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)  # words from here to the end of the text
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += np.where(left > k, padded[k : k + n], _U(0)) * _factor(k)
    is_first = np.zeros(n + 1, bool)
    is_first[offsets] = True
    keep = (left >= size) | is_first[:n]
    count = np.concatenate([[0], np.cumsum(keep)])
    return mix(total[keep]), count[offsets]


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of a block as numbers, and the texts' offsets in them."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return points, begins[offsets]


def ngrams(symbols: np.ndarray, offsets: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket (of ``2**bits``) of every run of ``size`` symbols within a
    text, and the place where each run starts."""
    n = symbols.size - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += (symbols[k : k + n].astype(np.uint64) + _U(1)) * _factor(k)
    last = np.repeat(offsets[1:], np.diff(offsets))[:n] - np.arange(n)
    place = np.flatnonzero(last >= size)
    return (mix(total[place]) >> _U(64 - bits)).astype(np.int64), place


def distinct_buckets(
    found: list[tuple[np.ndarray, np.ndarray]], texts: int, bits: int
) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct buckets among ``found``, a list of
    buckets with the number of the text each belongs to, in text order."""
    seen = np.zeros(1 << bits, bool)
    cuts = [np.searchsorted(owner, np.arange(texts + 1)) for _, owner in found]
    for i in range(texts):
        seen[:] = False
        for (bucket, _), cut in zip(found, cuts):
            seen[bucket[cut[i] : cut[i + 1]]] = True
        yield np.flatnonzero(seen)


def widened(schema: StructType, **added: str) -> StructType:
    """``schema`` with further columns, given as name and type."""
    return StructType([*schema.fields, *StructType.fromDDL(", ".join(f"{k} {v}" for k, v in added.items())).fields])
