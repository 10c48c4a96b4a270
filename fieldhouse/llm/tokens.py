"""Token counts under a unigram model, from a trie of distinct pre-tokens.

A text is cut into pre-tokens: a line break, or a run of spaces with the
characters up to the next space.  Each partition collects the distinct
pre-tokens of its texts and finds, for each, the likeliest split into
vocabulary pieces by dynamic programming.  Pre-tokens are visited in sorted
order, which walks their trie depth first: the scores along the shared
prefix with the previous pre-token are kept, so every trie node is scored
once, and only the path to the current node is held in memory.

The vocabulary is a public SentencePiece file.  Its pieces are ordered by
frequency, and their probabilities follow from the rank by Zipf's law.  A
character outside the vocabulary costs one token for each of its bytes.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from fieldhouse.llm import text as T

SPACE = "▁"
PRE_TOKEN = re.compile(r"\n| *[^ \n]+| +")
CACHE_SIZE = 400_000


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probability of every ordinary piece of a vocabulary file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / (rank + 1) for rank in range(len(pieces))))
    return {piece: -math.log(rank + 1) - total for rank, piece in enumerate(pieces)}


def trie_counts(pre_tokens: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """Number of pieces in the likeliest split of each distinct pre-token.

    Among equally likely splits, the one with the longest last piece counts.
    """
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - 10
    out: dict[str, int] = {}
    best, count = [0.0], [0]  # along the path from the root to the current node
    path = ""
    for token in sorted(pre_tokens):
        shared = 0
        for a, b in zip(path, token):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], count[shared + 1 :]
        for end in range(shared + 1, len(token) + 1):
            n_bytes = len(token[end - 1].encode("utf-8", "replace"))
            top, pieces = best[end - 1] + unknown * n_bytes, count[end - 1] + n_bytes
            for start in range(max(0, end - longest), end):
                score = scores.get(token[start:end])
                if score is not None and best[start] + score > top:
                    top, pieces = best[start] + score, count[start] + 1
            best.append(top)
            count.append(pieces)
        out[token] = count[-1]
        path = token
    return out


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_pretokens`` and ``n_tokens`` to every row of ``docs``.

    A null or empty text has none.  Columns with these names are replaced,
    and all others stay.  Memory is bounded by the trie path and a cache of
    pre-tokens that is emptied when full.
    """
    docs = docs.drop("n_pretokens", "n_tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = piece_scores(model_file)
        known: dict[str, int] = {}
        for rows, _, _ in T.column_blocks(batches, limit=8 * T.BLOCK_BYTES):
            texts = [PRE_TOKEN.findall(t or "") for t in rows.column("text").to_pylist()]
            new = set().union(*texts).difference(known)
            if len(known) + len(new) > CACHE_SIZE:
                known.clear()
                new = set().union(*texts)
            as_pieces = {t: t.replace(" ", SPACE) for t in new}
            counts = trie_counts(set(as_pieces.values()), scores)
            known.update((t, counts[p]) for t, p in as_pieces.items())
            n_tokens = [sum(map(known.__getitem__, tokens)) for tokens in texts]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(map(len, texts), pa.int64()), pa.array(n_tokens, pa.int64())],
                names=[*rows.schema.names, "n_pretokens", "n_tokens"],
            )

    return docs.mapInArrow(count, T.widened(docs.schema, n_pretokens="long", n_tokens="long"))
