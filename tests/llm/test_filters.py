"""The filter audit against plain counting, one document and order at a time."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from corpus import made_up_documents

from fieldhouse.llm import filters, queries, text

FIELDS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def plain_profile(t):
    words = re.findall(r"[^\x20\x09-\x0D]+", t)
    return len(words), len(set(words)), len(t), len(re.findall("[A-Z]", t)), len(re.findall(r"[#$%&*|]", t))


def plain_audit(docs, labels):
    """The audit of ``doc_id, text, source`` rows by applying every order."""
    first = {}
    for i, t, _ in docs:
        first[t or ""] = min(first.get(t or "", float("inf")), float("-inf") if i is None else i)
    rows = defaultdict(list)
    for i, t, source in docs:
        words, distinct, points, capitals, symbols = plain_profile(t or "")
        failed = {"A": words < 50, "B": 100 * distinct < 65 * words, "C": 100 * capitals > 5 * points, "D": symbols > 0,
                  "E": (float("-inf") if i is None else i) > first[t or ""]}
        rows[source or ""].append((frozenset(f for f in failed if failed[f]), *labels.get(i, (0, 0))))
    out = {}
    for part, members in rows.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[0]]
                redundant = sum(f in m[0] for m in members) - len(gone)
                left = [m for m in left if f not in m[0]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = (len(left), len(gone), redundant, sum(m[0] == {f} for m in members),
                                                   sum(m[1] for m in gone), sum(m[2] for m in gone))
        for key in [k for k in out if k[0] == part]:
            out[key] += (shapley[key[1][key[2] - 1]],)
    return out


def as_dict(rows):
    return {(r.part, r.filter_order, r.step): (*[r[f] for f in FIELDS], r.shapley) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_equals_plain_audit(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source").collect()]
    labels = {}
    for r in spark.read.parquet(f"{root}/labels.parquet").collect():
        old = labels.get(r.doc_id, (0, 0))
        labels[r.doc_id] = (max(old[0], int(r.quality == 1)), max(old[1], int(r.toxic == 1)))
    got = queries.filter_interactions(spark, root).collect()
    assert as_dict(got) == plain_audit(docs, labels) and len(got) == len(as_dict(got))


def test_odd_rows_and_empty_tables(spark):
    rng = random.Random(2)
    docs = [(i, t, rng.choice(["web", "", None])) for i, t in made_up_documents()] * 2
    docs += [(900 + i, "Same text & more", "web") for i in range(50)]
    labels = {i: (1, i % 2) for i in range(0, 950, 3)}
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, n int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    assert as_dict(filters.audit_orders(filters.count_failures(df, marks)).collect()) == plain_audit(docs, labels)
    assert filters.audit_orders(filters.count_failures(df.limit(0), marks)).collect() == []


def test_profile_counts_within_texts(monkeypatch):
    """Also where words touch the next text, and where all hashes are equal."""
    texts = ["ab", "ab cd", "", " x", "é\x85é É #1", "\t\n", "aB aB ab cd cd", "日本 日本", "a bb a bb ccc a", "a" * 300 + " b"]
    for weak in (False, True):
        if weak:
            monkeypatch.setattr(filters, "_span_hashes", lambda data, start, length: np.zeros(start.size, np.uint64))
        found = filters.profile_texts(*text.text_arrays(texts))
        assert list(zip(*[found[c].tolist() for c in filters.COUNTS])) == [plain_profile(t) for t in texts]
    assert filters.profile_texts(*text.text_arrays([""]))["n_words"].tolist() == [0]
