"""Language identification with sparse multinomial logistic regression.

A text is described by TF-IDF weights of its character n-grams, hashed to a
fixed number of buckets.  Document frequencies come from every labelled text
(a Spark aggregate with one row per bucket).  The weights are fitted by
follow-the-regularised-leader with an elastic-net penalty on a bounded
sample of labelled texts, and a temperature chosen on held-back texts of
that sample turns the scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldhouse.llm import text as T

BITS = 16
SIZES = (1, 2, 3)
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row per n-gram bucket, with the inverse document
    frequency and the temperature multiplied in, and a column per language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters with case folded (ASCII and Latin-1) and ASCII signs as 0."""
    points, at = T.code_points(data, offsets)
    upper = ((points >= 65) & (points <= 90)) | ((points >= 0xC0) & (points <= 0xDE) & (points != 0xD7))
    points = np.where(upper, points + 32, points)
    return np.where((points < 128) & ((points < 97) | (points > 122)), 0, points), at


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: buckets, and the text each belongs to.  Runs
    that start with a sign are left out; they would only repeat others."""
    letters, at = _letters(data, offsets)
    owner = np.repeat(np.arange(at.size - 1), np.diff(at))
    for size in SIZES:
        bucket, place = T.ngrams(letters, at, size, BITS)
        keep = letters[place] != 0
        yield bucket[keep], owner[place[keep]]


def _vectors(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: the buckets it has and the share of its n-grams in each."""
    found = list(_features(data, offsets))
    key = np.concatenate([owner << BITS | bucket for bucket, owner in found])
    key, count = np.unique(key, return_counts=True)
    cut = np.searchsorted(key, np.arange(offsets.size) << BITS)
    for a, b in zip(cut[:-1], cut[1:]):
        yield key[a:b] & ((1 << BITS) - 1), count[a:b] / max(1, count[a:b].sum())


def _document_frequency(labelled: DataFrame) -> tuple[int, np.ndarray]:
    """In how many texts each bucket occurs, over all labelled texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(1 << BITS, np.int64), 0
        for rows, data, offsets in T.column_blocks(batches):
            for has in T.distinct_buckets(list(_features(data, offsets)), rows.num_rows, BITS):
                total[has] += 1
            texts += rows.num_rows
        has = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": np.append(has, -1), "n": np.append(total[has], texts)})

    rows = labelled.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    frequency, texts = np.zeros(1 << BITS), 0
    for bucket, n in rows.collect():  # at most one row per bucket
        if bucket < 0:
            texts = n
        else:
            frequency[bucket] = n
    return texts, frequency


def _follow_the_leader(rows: list, classes: int, epochs: int, rate: float, l1: float, l2: float) -> np.ndarray:
    """Per-coordinate FTRL-proximal steps; the last row is the bias."""
    z, n = np.zeros(((1 << BITS) + 1, classes)), np.zeros(((1 << BITS) + 1, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            where, value, label = rows[i]
            w = weights(z[where], n[where])
            score = value @ w
            share = np.exp(score - score.max())
            share /= share.sum()
            share[label] -= 1
            gradient = value[:, None] * share
            step = (np.sqrt(n[where] + gradient**2) - np.sqrt(n[where])) / rate
            z[where] += gradient - step * w
            n[where] += gradient**2
    return weights(z, n)


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""

    def loss(t: float) -> float:
        s = scores / t
        s = s - s.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), labels]))

    return min(np.geomspace(0.1, 10, 41), key=loss) if len(labels) else 1.0


def fit(
    labelled: DataFrame,
    sample_per_language: int = 700,
    epochs: int = 3,
    rate: float = 0.5,
    l1: float = 1e-3,
    l2: float = 1e-3,
) -> LanguageModel:
    """Fit a model on ``labelled`` (columns ``text``, ``lang``, and ``key``,
    which only picks the sample).

    Document frequencies use all rows.  The weights use a sample of about
    ``sample_per_language`` texts of each language, or all if it has fewer.
    Rows with a null text or language are left out; with no rows left, the
    model knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((1 << BITS, 0), np.float32), np.zeros(0))
    texts, frequency = _document_frequency(labelled)
    idf = np.log((1 + texts) / (1 + frequency)) + 1

    draw = F.pmod(F.xxhash64("key", "text"), F.lit(1_000_000)) / F.lit(1_000_000)
    wanted = F.lit(False)
    for lang, n in sizes.items():
        wanted = wanted | ((F.col("lang") == lang) & (draw < min(1.0, sample_per_language / n)))
    sample = labelled.where(wanted).select("text", "lang").limit(2 * sample_per_language * len(languages)).toArrow()
    rows = []
    for part, data, offsets in T.column_blocks(iter(sample.to_batches())):
        for lang, (where, value) in zip(part.column("lang").to_pylist(), _vectors(data, offsets)):
            rows.append((np.append(where, 1 << BITS), np.append(10 * value * idf[where], 1.0), languages.index(lang)))

    held = [r for i, r in enumerate(rows) if i % 5 == 4]
    w = _follow_the_leader([r for i, r in enumerate(rows) if i % 5 != 4], len(languages), epochs, rate, l1, l2)
    t = _temperature(np.array([v @ w[where] for where, v, _ in held]), np.array([c for *_, c in held], int))
    return LanguageModel(languages, (10 * idf[:, None] * w[:-1] / t).astype(np.float32), w[-1] / t)


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; a null text has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    A null text, or one without any letter, is ``und`` with score 0, and so
    is every text if the model knows no language.  Other columns stay, but
    any that already have these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in T.column_blocks(batches):
            n = rows.num_rows
            total, count = np.zeros((n, len(model.languages))), np.zeros(n)
            for bucket, owner in _features(data, offsets):
                if bucket.size:
                    first = np.flatnonzero(np.diff(owner, prepend=-1))
                    total[owner[first]] += np.add.reduceat(model.weights[bucket], first, axis=0)
                    count += np.bincount(owner, minlength=n)
            share = total / np.maximum(count, 1)[:, None] + model.bias
            share = np.exp(share - share.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            best = share.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array([model.languages[i] for i in best]), pa.array(share[np.arange(n), best])],
                names=[*rows.schema.names, "lang_pred", "score"],
            )

    if not model.languages:
        return docs.withColumn("lang_pred", F.lit(UNDETERMINED)).withColumn("score", F.lit(0.0))
    known = has_letters(F.col("text"))
    return (
        docs.mapInArrow(score, T.widened(docs.schema, lang_pred="string", score="double"))
        .withColumn("lang_pred", F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED))
        .withColumn("score", F.when(known, F.col("score")).otherwise(0.0))
    )
