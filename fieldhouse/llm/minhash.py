"""MinHash signatures and fingerprints of whole texts.

A text is the set of its shingles, runs of ``SHINGLE`` words.  A signature
holds, for each of a number of universal hash permutations, the smallest
value among the shingles; two texts agree in a slot with a probability equal
to the Jaccard similarity of their sets.  A fingerprint keeps one byte per
slot, written as hexadecimal text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.llm import text as T
from fieldhouse.llm.tables import id_key

SHINGLE = 5
SLOTS = 128
NOTHING = np.uint64(2**64 - 1)
DOCUMENTS_PER_RANGE = 4_000
MOST_RANGES = 10_000


def signatures(data: np.ndarray, offsets: np.ndarray, slots: int = SLOTS, size: int = SHINGLE) -> np.ndarray:
    """One row of ``slots`` minima per text; a text without words has
    ``NOTHING`` in every slot."""
    grams, at = T.shingles(*T.word_hashes(data, offsets), size)
    return minima(grams, at, slots)


def minima(grams: np.ndarray, at: np.ndarray, slots: int) -> np.ndarray:
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 2**63, slots, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = draw.integers(0, 2**64, slots, np.uint64, endpoint=False)
    out = np.full((at.size - 1, slots), NOTHING)
    has = np.flatnonzero(np.diff(at))
    if has.size:
        for k in range(slots):
            out[has, k] = np.minimum.reduceat(grams * factors[k] + shifts[k], at[has])
    return out


def fingerprints(signature: np.ndarray) -> np.ndarray:
    """One byte per slot."""
    return (T.mix(signature) & np.uint64(255)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of fingerprints, row by row, corrected
    for slots that agree by chance."""
    chance = 1 / 256
    return np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0.0, 1.0)


def with_next(docs: DataFrame) -> DataFrame:
    """Deal ``docs`` (``doc_id``, ``text``) into partitions sorted by id, in
    which every document is followed by the next one.

    Ranges of ids are cut at ids that exist, so the first document of a
    range is known beforehand; a copy of it ends the range before, and a
    copy of the very first document ends the last range.  Returns ``doc_id,
    text, part, role``: 0 for the document itself, 1 for such a copy.
    """
    docs = docs.select("doc_id", "text", id_key(F.col("doc_id")).alias("doc_key"))
    n = docs.count()
    ranges = min(MOST_RANGES, 1 + n // DOCUMENTS_PER_RANGE)
    shares = F.array(*(F.lit(i / ranges) for i in range(ranges)))
    low, cuts = docs.select(F.min("doc_key"), F.percentile_approx("doc_key", shares, F.lit(10 * ranges))).first()
    bounds = np.array(sorted({low, *(cuts or [])}) if n else [0])
    last = len(bounds) - 1

    @F.pandas_udf("array<int>")
    def parts(key: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, key, "right") - 1
        first = bounds[own] == key.to_numpy()
        return pd.Series([[p, (p or last + 1) - 1] if f else [p] for p, f in zip(own.tolist(), first.tolist())])

    return (
        docs.select("doc_id", "text", "doc_key", F.posexplode(parts("doc_key")).alias("role", "part"))
        .repartition(max(1, len(bounds)), "part")
        .sortWithinPartitions("part", "role", "doc_key", "text")
        .drop("doc_key")
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited form of it.

    In the edited form, the last quarter of the characters (rounded down) is
    replaced by as many characters from the start of the next document, or
    all of it if it is shorter.  The next document follows in order of id,
    and of text where ids repeat; null ids come first, and after the last
    comes the first.  A null text is empty, and all texts without words have
    the same fingerprint.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``; the last two compare the
    fingerprint with that of the edited text and of the next document.
    """
    schema = T.widened(
        docs.select("doc_id").schema,
        n_chars="long",
        edited_sha256="string",
        fingerprint="string",
        edited_fingerprint="string",
        near_edited="double",
        near_next="double",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last document of a block waits for the next block
        for rows, data, offsets in T.column_blocks(batches):
            prints = fingerprints(signatures(data, offsets))
            ids, parts, roles = (rows.column(c).to_pylist() for c in ("doc_id", "part", "role"))
            texts = [t or "" for t in rows.column("text").to_pylist()]
            if held:
                ids, parts, roles, texts = [held[0], *ids], [held[1], *parts], [held[2], *roles], [held[3], *texts]
                prints = np.concatenate([held[4], prints])
            held = ids[-1], parts[-1], roles[-1], texts[-1], prints[-1:]
            own = [i for i in range(len(ids) - 1) if roles[i] == 0]
            if not own:
                continue
            cut = [len(texts[i]) // 4 for i in own]
            edited = [texts[i][: len(texts[i]) - n] + texts[i + 1][:n] for i, n in zip(own, cut)]
            edited_prints = fingerprints(signatures(*T.text_arrays(edited)))
            following = np.array(own) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([ids[i] for i in own], rows.schema.field("doc_id").type),
                    pa.array([len(texts[i]) for i in own], pa.int64()),
                    pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited]),
                    pa.array([p.tobytes().hex() for p in prints[own]]),
                    pa.array([p.tobytes().hex() for p in edited_prints]),
                    pa.array(likeness(prints[own], edited_prints)),
                    pa.array(likeness(prints[own], prints[following])),
                ],
                names=schema.names,
            )

    return with_next(docs).mapInArrow(compare, schema)
