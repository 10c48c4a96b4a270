"""Text quality classifier: naive Bayes support vectors.

A text is the set of its character n-grams (case kept) and of the ways its
words repeat.  Each of these indicators is scaled by the log-count ratio of
the two classes, counted over all labelled texts in Spark.  A linear
hinge-loss model is then fitted by dual coordinate descent on a bounded
sample, and a logistic curve fitted on held-back texts of the sample maps
its margin to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldhouse import runtime
from fieldhouse.llm import text as T

BITS = 16
SIZES = (1, 2, 3)
REPEATS = 4


@dataclass(frozen=True)
class QualityModel:
    """``weights``: margin added by each indicator; ``slope`` and ``bias``
    turn the margin into log-odds."""

    weights: np.ndarray
    slope: float
    bias: float


def _indicators(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct buckets that it has."""
    found = []
    owner = np.repeat(np.arange(offsets.size - 1), np.diff(offsets))
    for size in SIZES:
        bucket, place = T.ngrams(data, offsets, size, BITS)
        found.append((bucket, owner[place]))
    # Whether a word equals the one before it, or the one two before it, as
    # symbols whose n-grams tell a stutter from ordinary prose.
    words, at = T.word_hashes(data, offsets)
    same = np.zeros(words.size, np.uint8)
    same[1:] |= words[1:] == words[:-1]
    same[2:] |= (words[2:] == words[:-2]).astype(np.uint8) << 1
    owner = np.repeat(np.arange(at.size - 1), np.diff(at))
    bucket, place = T.ngrams(same + np.uint64(1000), at, REPEATS, BITS)
    found.append((bucket, owner[place]))
    return T.distinct_buckets(found, offsets.size - 1, BITS)


def _log_count_ratio(labelled: DataFrame) -> np.ndarray:
    """Log of each indicator's share among good texts over that among bad."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BITS), np.int64)
        for rows, data, offsets in T.column_blocks(batches):
            for label, has in zip(rows.column("label").to_pylist(), _indicators(data, offsets)):
                total[label, has] += 1
        has = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_pydict({"bucket": has, "bad": total[0, has], "good": total[1, has]})

    rows = labelled.mapInArrow(count, "bucket long, bad long, good long").groupBy("bucket").agg(F.sum("bad"), F.sum("good"))
    total = np.ones((2, 1 << BITS))
    for bucket, bad, good in rows.collect():  # at most one row per bucket
        total[:, bucket] += (bad, good)
    share = total / total.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def _dual_descent(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray, cost: np.ndarray, epochs: int) -> np.ndarray:
    """Weights of the L2-regularised hinge-loss model whose inputs are the
    indicators times ``scale``, each text divided by its length."""
    w, alpha = np.zeros(scale.size), np.zeros(len(rows))
    values = [scale[has] / max(1e-9, np.linalg.norm(scale[has])) for has in rows]
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            has, value = rows[i], values[i]
            slack = signs[i] * (w[has] @ value) - 1
            new = min(max(alpha[i] - slack, 0.0), cost[i])
            if new != alpha[i]:
                w[has] += (new - alpha[i]) * signs[i] * value
                alpha[i] = new
    return w


def _logistic(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and bias under which the labels are likeliest, by Newton steps
    with a small penalty that keeps separable classes finite."""
    x = np.stack([margin, np.ones_like(margin)], axis=1)
    b = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        b = b - np.linalg.solve(hessian, x.T @ (p - good) + 0.01 * (b - (1.0, 0.0)))
    return float(max(b[0], 1e-3)), float(b[1])


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = 100_000) -> DataFrame:
    """``docs`` that ``labels`` (``doc_id``, ``label``) marks, with their label.

    About ``most`` labels are drawn by a hash of the id, or all if there are
    fewer.  So few are sent to every task, and no text is shuffled to find them.
    Labels without a document count for nothing.
    """
    labels = runtime.cut_lineage(labels.select("doc_id", "label"))
    share = min(1.0, most / max(1, labels.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / F.lit(1_000_000)
    drawn = runtime.cut_lineage(labels.where(draw < share).limit(2 * most))
    return docs.join(F.broadcast(drawn), "doc_id")


def fit(labelled: DataFrame, sample_per_class: int = 2500, epochs: int = 10, cost: float = 1.0) -> QualityModel:
    """Fit on ``labelled`` (columns ``text``, ``label`` 0 or 1, and ``key``,
    which only picks the sample).

    The log-count ratios use all rows; the hinge-loss model uses about
    ``sample_per_class`` texts of each class, or all if there are fewer.  A
    null text counts as empty and a null label is left out.  With one class
    only, every score is that class's share.
    """
    labelled = labelled.where("label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return QualityModel(np.zeros(1 << BITS), 1.0, {0: -5.0, 1: 5.0}.get(next(iter(sizes), None), 0.0))
    ratio = _log_count_ratio(labelled.select("text", "label"))
    draw = F.pmod(F.xxhash64("key", "text"), F.lit(1_000_000)) / F.lit(1_000_000)
    share = F.when(F.col("label") == 1, min(1.0, sample_per_class / sizes[1])).otherwise(min(1.0, sample_per_class / sizes[0]))
    sample = labelled.where(draw < share).select("text", "label").limit(4 * sample_per_class).toArrow()
    rows, labels = [], []
    for part, data, offsets in T.column_blocks(iter(sample.to_batches())):
        rows += _indicators(data, offsets)
        labels += part.column("label").to_pylist()
    labels = np.array(labels)
    held = np.arange(len(rows)) % 5 == 4
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        held[:] = False
    # Both classes weigh as much as they do in all rows, not in the sample.
    weight = np.where(labels == 1, sizes[1] / max(1, (labels == 1).sum()), sizes[0] / max(1, (labels == 0).sum()))
    weight = weight / weight.mean()
    train = np.flatnonzero(~held)
    w = ratio * _dual_descent([rows[i] for i in train], 2.0 * labels[train] - 1, ratio, cost * weight[train], epochs)
    judged = np.flatnonzero(held) if held.any() else train
    margin = np.array([_margin(rows[i], w, ratio) for i in judged])
    return QualityModel(np.stack([w, ratio**2]), *_logistic(margin, labels[judged]))


def _margin(has: np.ndarray, w: np.ndarray, ratio: np.ndarray) -> float:
    return float(w[has].sum() / max(1e-9, np.linalg.norm(ratio[has])))


def predict(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality, to every row.

    A null text is scored as an empty one.  Other columns stay, but one
    already named ``score`` is replaced.
    """
    docs = docs.drop("score")
    weights, squares = model.weights if model.weights.ndim == 2 else (model.weights, model.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in T.column_blocks(batches):
            margin = np.array([weights[has].sum() / max(1e-9, squares[has].sum() ** 0.5) for has in _indicators(data, offsets)])
            odds = np.clip(model.slope * margin + model.bias, -30, 30)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(1 / (1 + np.exp(-odds)))], names=[*rows.schema.names, "score"])

    return docs.mapInArrow(score, T.widened(docs.schema, score="double"))
