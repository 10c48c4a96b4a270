"""Token ids against the tokenizer on whole texts, and the round trip."""

import hashlib
import os

import numpy as np
import pytest
from corpus import made_up_documents

from fieldhouse.llm import bpe, queries

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD_TEXTS = ["  a  b\n\n c\t\t", " 's!'s ''re I'LL don't", "\x1c \x85a ​　 b", "x<|endoftext|>y", "a" * 5000,
             " " * 3000 + "end", "日本語のテキスト १२३ naïve é", "🙂🙂 👩‍👩‍👧 \U0010ffff", "\r\n\r\n x \n"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_equals_the_tokenizer(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    encoding = bpe._encoding(RANKS)
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc_id, text in rows:
        ids = encoding.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
    got = [tuple(r) for r in queries.encoded_documents(spark, root).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("limit", [1, 16 << 20])
def test_odd_texts_in_small_and_large_blocks(spark, monkeypatch, limit):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", limit)
    rows = made_up_documents() + list(enumerate(ODD_TEXTS))
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, ids int").repartition(3)
    encoded = bpe.encode(df, RANKS)
    assert encoded.columns == ["doc_id", "ids", "ids", "n_tokens"]
    encoding = bpe._encoding(RANKS)
    got = [(r[0], np.frombuffer(r[2], "<u4").tolist()) for r in encoded.collect()]
    expected = [(i, encoding.encode_ordinary(t or "")) for i, t in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_long_word_lists_and_empty_tables(spark):
    """A block with more words than two bytes can number, and none at all."""
    text = " ".join(f"{i:x}q" for i in range(70_000))
    df = spark.createDataFrame([(1, text), (2, text[::-1])], "doc_id long, text string").coalesce(1)
    back = bpe.decode(bpe.encode(df, RANKS), RANKS)
    assert {r.doc_id: r.decoded.decode() for r in back.collect()} == {1: text, 2: text[::-1]}
    assert bpe.encode(df.limit(0), RANKS).collect() == []
    blank = bpe.encode(spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string"), RANKS)
    assert [(len(r.ids), r.n_tokens) for r in bpe.decode(blank, RANKS).collect()] == [(0, 0)] * 2
    nulls = spark.createDataFrame([(1, None)], "doc_id long, ids binary")
    assert bpe.decode(nulls, RANKS).first().decoded is None
