"""Text quality scores from a regularised quadratic discriminant.

Each document becomes a vector of transformed text statistics.  Both classes get a mean and a
covariance shrunk towards the pooled variances; the score is the logistic of the difference of the
two Mahalanobis log densities, worked out with inverted Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.textblocks import RangeHashes, text_blocks, word_bounds

FEATURES = [
    "words", "word_length", "symbols", "bars", "capitals", "exclamations", "sentence_marks", "digits",
    "distinct_words", "stuttered_words", "distinct_triples",
]
#: Weight of the pooled variances in each class covariance.
SHRINKAGE = 0.1
#: Smallest share that a logarithm tells from zero.
FLOOR = 0.01


def _members(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters.encode())] = True
    return out


_COUNTED = [_members(c) for c in ("#*$%&<>@^~=", "|", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "!", ".,;:?", "0123456789")]


def _distinct(doc: np.ndarray, values: np.ndarray, docs: int) -> np.ndarray:
    """Number of distinct values per document."""
    order = np.sort((values & np.uint64((1 << 44) - 1)) | (doc.astype(np.uint64) << np.uint64(44)))
    fresh = order[np.concatenate([[True], order[1:] != order[:-1]])] if len(order) else order
    return np.bincount((fresh >> np.uint64(44)).astype(np.int64), minlength=docs)


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ``FEATURES`` of every document of a block, one row each; empty texts have defined values."""
    docs = len(offsets) - 1
    starts, ends, bounds = word_bounds(data, offsets)
    n = np.diff(bounds)
    doc = np.repeat(np.arange(docs), n)
    words = np.maximum(n, 1)
    hashes = RangeHashes(data).of(starts, ends)

    def per_doc(mask: np.ndarray, limits: np.ndarray) -> np.ndarray:
        totals = np.concatenate([[0], np.cumsum(mask)])
        return totals[limits[1:]] - totals[limits[:-1]]

    lengths = per_doc(ends - starts, bounds)
    counts = [per_doc(table[data], offsets) for table in _COUNTED]
    same = np.concatenate([hashes[1:] == hashes[:-1], [False]])[: len(hashes)] & ~np.isin(np.arange(len(hashes)), bounds[1:] - 1)
    triples = RangeHashes(hashes).grams(3)
    inside = np.arange(len(triples)) + 3 <= bounds[1:][doc[: len(triples)]]
    shares = [c / np.maximum(lengths if i == 2 else words, 1) for i, c in enumerate(counts)]
    return np.column_stack([
        np.log1p(n),
        np.log1p(lengths / words),
        *(np.log(FLOOR + s) for s in shares),
        _distinct(doc, hashes, docs) / words,
        np.log(FLOOR + per_doc(same, bounds) / words),
        np.log(FLOOR + 1 - _distinct(doc[: len(triples)][inside], triples[inside], docs) / np.maximum(n - 2, 1)),
    ])


@dataclass(frozen=True)
class QualityModel:
    """Means, inverted Cholesky factors and log weights (prior less half the log determinant) of the
    bad and the good class; ``None`` factors stand for a corpus that lacks labels of a class."""

    means: list[np.ndarray]
    whitening: list[np.ndarray] | None
    weights: list[float]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability that each document is good."""
        if self.whitening is None:
            return np.full(len(features), self.weights[1])
        bad, good = (
            w - 0.5 * np.square((features - m) @ white.T).sum(axis=1)
            for m, white, w in zip(self.means, self.whitening, self.weights, strict=True)
        )
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def fit_quality_model(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit the model to all rows of ``docs`` that ``labels`` marks with quality 0 or 1.

    Spark adds up the moments of each class; only these sums, two rows, reach the driver.  Of repeated
    labels the lowest counts.  With fewer than two documents in a class, every score is the share of good
    labels, or 0.5 without labels.
    """
    size = len(FEATURES)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "text"):
            values = text_features(data, offsets)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, values.T)], ["doc_id", *FEATURES])

    marked = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("_quality"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = texts.mapInArrow(measure, ", ".join([f"doc_id {kind}", *(f"{f} double" for f in FEATURES)]))
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = (
        measured.join(marked, "doc_id")
        .groupBy("_quality")
        .agg(
            F.count("*").alias("n"),
            *(F.sum(f).alias(f) for f in FEATURES),
            *(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"p{i}_{j}") for i, j in pairs),
        )
        .collect()
    )
    found = {r["_quality"]: r for r in sums}
    total = sum(r["n"] for r in sums)
    if len(found) < 2 or min(r["n"] for r in sums) < 2:
        return QualityModel([], None, [0.0, found[1]["n"] / total if 1 in found else 0.0] if total else [0.5, 0.5])
    means, scatters = [], []
    for label in (0, 1):
        row = found[label]
        mean = np.array([row[f] for f in FEATURES]) / row["n"]
        second = np.zeros((size, size))
        for i, j in pairs:
            second[i, j] = second[j, i] = row[f"p{i}_{j}"] / row["n"]
        means.append(mean)
        scatters.append(second - np.outer(mean, mean))
    shares = [found[label]["n"] / total for label in (0, 1)]
    centre = shares[0] * means[0] + shares[1] * means[1]
    pooled = sum(s * (np.diag(c) + (m - centre) ** 2) for s, c, m in zip(shares, scatters, means, strict=True)) + 1e-4
    whitening, weights = [], []
    for share, scatter in zip(shares, scatters, strict=True):
        factor = np.linalg.cholesky((1 - shrinkage) * scatter + shrinkage * np.diag(pooled))
        whitening.append(np.linalg.inv(factor))
        weights.append(float(np.log(share) - np.log(np.diag(factor)).sum()))
    return QualityModel(means, whitening, weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add score (0 to 1, higher is better) and predicted (1 from a score of 0.5) to every row of
    ``docs``.  Only the text counts; null and empty texts get the score of a text without words."""
    names = [c for c in docs.columns if c not in ("score", "predicted")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches, "_text"):
            scores = model.scores(text_features(data, offsets))
            columns = [rows.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], [*names, "score", "predicted"]
            )

    texts = docs.select(*names).withColumn("_text", F.coalesce("text", F.lit("")))
    return texts.mapInArrow(score, docs.select(*names).schema.add("score", "double").add("predicted", "integer"))
