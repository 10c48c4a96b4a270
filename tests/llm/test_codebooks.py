"""Vector codes against a plain version of Lloyd's rounds."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from fieldhouse.llm import codebooks, queries


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks of ``id, vector`` rows in plain integers."""
    kept = [(i, np.floor(1024 * np.array(v, float)).astype(np.int64)) for i, v in rows
            if v is not None and None not in v and np.isfinite(np.array(v, float)).all()]
    kept.sort(key=lambda r: r[0])
    cut = np.stack([np.split(v, parts) for _, v in kept], axis=1)
    books = cut[:, :entries].copy()

    def nearest(p):
        away = ((cut[p][:, None, :] - books[p][None]) ** 2).sum(2)
        return away.argmin(1), away.min(1)

    for _ in range(rounds):
        for p in range(parts):
            entry, _ = nearest(p)
            for e in range(books.shape[1]):
                if (entry == e).any():
                    books[p, e] = cut[p][entry == e].sum(0) // (entry == e).sum()
    found = [nearest(p) for p in range(parts)]
    codes = ["".join(f"{found[p][0][i]:02x}" for p in range(parts)) for i in range(len(kept))]
    return {i: (codes[k], int(sum(found[p][1][k] for p in range(parts)))) for k, (i, _) in enumerate(kept)}, books


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_equals_plain_rounds(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{root}/embeddings.parquet").collect()
    expected, books = plain_codes([(r.vec_id, r.embedding) for r in rows])
    by_label = defaultdict(int)
    for r in rows:
        by_label[r.label] += expected.get(r.vec_id, (None, 0))[1]
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    got = queries.vector_codes(spark, root).collect()
    labels = {r.vec_id: r.label for r in rows}
    assert len(got) == len(expected)
    for r in got:
        assert (r.code, r.error) == expected[r.vec_id]
        assert r.label_error == by_label[labels[r.vec_id]] and r.codebooks_sha256 == digest


def test_grouped_vectors_and_copies(spark):
    """Tight groups are assigned as whole nodes, many copies and ties included."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 8))
    rows = [(i, (centres[i % 9] + rng.normal(size=8) * 0.01).tolist()) for i in range(3000)]
    rows += [(3000 + i, [0.5] * 8) for i in range(3000)] + [(7000, None), (7001, [float("nan")] * 8), (7002, [None] * 8)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, code string").repartition(3)
    expected, books = plain_codes(rows, parts=2, entries=12)
    coded, got_books = codebooks.compress(df, parts=2, entries=12)
    assert (got_books == books).all()
    assert coded.columns == ["vec_id", "code", "code", "error"]
    assert {r[0]: (r[2], r[3]) for r in coded.collect()} == expected


def test_tight_nodes_are_assigned_as_a_whole():
    book = codebooks.Codebook(np.random.default_rng(3).integers(-1000, 1000, (8, 4)))
    rows = np.sort(np.repeat(book.entries[[5, 2]], 256, axis=0) + np.arange(512)[:, None] % 3, axis=0)
    whole, open_leaves = book.compare(codebooks.Tree(rows, 3))
    assert whole and sum(b - a for a, b, _ in whole) + sum(b - a for a, b, _ in open_leaves) == len(rows)
    away = ((rows[:, None] - book.entries) ** 2).sum(2)
    assert all((away[a:b].argmin(1) == e).all() for a, b, e in whole)
    assert all(np.isin(away[a:b].argmin(1), among).all() for a, b, among in open_leaves)


def test_small_tables_and_large_numbers(spark):
    schema = "vec_id long, embedding array<float>, label int"
    coded, books = codebooks.compress(spark.createDataFrame([], schema))
    assert coded.collect() == [] and books.size == 0
    rows = [(1, [1e5, 0.0, 0.0, -1e5]), (3, [99999.0, 0.0, 0.0, 1e5]), (None, [0.0] * 4), (2, [0.0] * 4), (3, None)]
    coded, _ = codebooks.compress(spark.createDataFrame([(*r, None) for r in rows], schema), entries=2)
    expected, _ = plain_codes([(9 if i is None else i, v) for i, v in rows], entries=2)
    assert {9 if r.vec_id is None else r.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    with pytest.raises(Exception, match="one length"):
        codebooks.compress(spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0] * 4, 0)], schema), entries=1)[0].collect()
