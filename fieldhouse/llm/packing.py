"""Pack token ids into sequences without padding: binary-length pieces.

A document's ids are cut into pieces whose lengths are powers of two: as
many of the full length as fit, then one for each bit of the rest, longest
first.  Each piece is a sequence of its own, so no sequence crosses
documents and none needs padding; pieces of equal length share a bucket
(``length``), from which batches of one shape can be read.

A text is tokenised by its distinct words.  Byte-level BPE always splits
before a single space or line break, so the ids of the words, each with the
white space before it, are the ids of the text when laid end to end.  Texts
with other white space are tokenised whole, and so are texts that hold the
vocabulary's added token, which has an id of its own after all ranks.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse.llm import text as T

# How byte-level BPE splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOUBLE = re.compile(r"\s\s")
CACHE_SIZE = 500_000
END_OF_TEXT = 0
ADDED = "<|endoftext|>"


def _is_regular(text: str) -> bool:
    """Whether single spaces and line breaks between words are the only
    white space."""
    return (
        bool(text)
        and not (text[0].isspace() or text[-1].isspace() or DOUBLE.search(text))
        and len(text.split()) == text.count(" ") + text.count("\n") + 1
    )


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit integers."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={ADDED: max(ranks.values()) + 1})
        self.begins = np.zeros(max(ranks.values()) + 1, bool)
        for token, rank in ranks.items():
            self.begins[rank] = token[:1] in (b" ", b"\n")
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special={ADDED}), "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Find the ids of all ``words`` in one go: a word starts wherever a
        token begins with white space."""
        ids = np.array(self.encoding.encode_ordinary("".join(w if w[0] == "\n" else " " + w for w in words)), "<u4")
        cuts = np.append(np.flatnonzero(self.begins[ids]), ids.size) * 4
        ids, cuts = ids.tobytes(), cuts.tolist()
        self.known.update(zip(words, map(ids.__getitem__, map(slice, cuts, cuts[1:]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        # A line break stays with the word after it, a space does not.
        words = [t.replace("\n", " \n").split(" ") if _is_regular(t) and ADDED not in t else None for t in texts]
        new = list(set().union(*(w[1:] for w in words if w)).difference(self.known))
        if new:
            self._learn(new)
        out = [
            self._ids(t) if w is None else self._ids(w[0]) + b"".join(map(self.known.__getitem__, w[1:]))
            for t, w in zip(texts, words)
        ]
        if len(self.known) > CACHE_SIZE:  # the first words seen are the frequent ones
            for word in new:
                del self.known[word]
        return out


@lru_cache(maxsize=1)
def word_tokenizer(ranks_file: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokenizer(ranks_file)


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two, longest first, that sum to ``n``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, ranks_file: str, longest: int = 1024) -> DataFrame:
    """Cut every document into sequences of at most ``longest`` ids (a power
    of two).  ``ranks_file`` holds the byte-level BPE vocabulary by rank.

    Each document's ids end with id 0; a null or empty text has only that
    one.  Returns one row per piece: ``doc_id``, ``start`` (ids of the
    document before it), ``length``, ``ids`` (array), ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``, which is always 0.  Rows
    with repeated or null ids are documents of their own.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    schema = T.widened(
        docs.select("doc_id").schema, start="long", length="long", ids="array<int>", ids_crc32="long", doc_tokens="long"
    )
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(ranks_file)
        for rows, _, _ in T.column_blocks(batches):
            out = {f.name: [] for f in schema.fields}
            texts = [t or "" for t in rows.column("text").to_pylist()]
            encoded = [ids + end for ids in tokenizer.encode(texts)]
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoded):
                start = 0
                for n in piece_lengths(len(ids) // 4, longest):
                    out["doc_id"].append(doc_id)
                    out["start"].append(start)
                    out["length"].append(n)
                    out["ids_crc32"].append(zlib.crc32(ids[4 * start : 4 * (start + n)]))
                    out["doc_tokens"].append(len(ids) // 4)
                    start += n
            flat = np.frombuffer(b"".join(encoded), "<i4")
            cuts = np.concatenate([[0], np.cumsum(out["length"])]).astype(np.int32)
            out["ids"] = pa.ListArray.from_arrays(cuts, flat)
            out["doc_id"] = pa.array(out["doc_id"], rows.schema.field("doc_id").type)
            yield pa.RecordBatch.from_arrays([pa.array(v) if isinstance(v, list) else v for v in out.values()], names=list(out))

    # A partition gives the same rows in the same order when it is run again,
    # so the numbers stay the same after a lost executor.
    pieces = docs.select("doc_id", "text").mapInArrow(cut, schema)
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
