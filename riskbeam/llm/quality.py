"""Document quality from text statistics by a kernel ridge model.

Random Fourier features approximate a Gaussian kernel over the standardised
statistics. Each partition sums its share of the normal equations, so the fit
reads any number of labelled rows and only matrices of fixed size meet.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbeam.llm.labels import isotonic, training_labels
from riskbeam.llm.tables import stored

#: Byte classes whose shares are statistics: lower case, upper case, digits, white space, sentence marks, other marks.
CLASSES = [
    range(ord("a"), ord("z") + 1),
    range(ord("A"), ord("Z") + 1),
    range(ord("0"), ord("9") + 1),
    b" \t\n\r\x0b\x0c",
    b".,;:'\"-()?",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
]
FEATURES, WIDTH, RIDGE, BINS = 256, 4.0, 1e-3, 1000


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a whole text's form, whatever its language; null counts as empty."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = data.split(), data.split(b"\n")
    n, m = max(len(data), 1), max(len(words), 1)
    common = Counter(words)
    packed = len(zlib.compress(data, 1)) if data else 0
    return [
        *(float(counts[list(c)].sum()) / n for c in CLASSES),
        float(np.log1p(len(data))),
        float(np.log1p(len(data) / m)),
        len(common) / m,
        max(common.values(), default=0) / m,
        len(set(lines)) / len(lines),
        float(np.log1p(len(data) / len(lines))),
        packed / n,
        sum(w[-1:].isalpha() or w[-1] > 127 or w[-1:] in b".,;:?" for w in common) / max(len(common), 1),
    ]


class QualityModel(NamedTuple):
    """Scaling, random frequencies, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        angles = ((statistics - self.mean) / self.scale) @ self.frequencies + self.phases
        return np.hstack([np.cos(angles) * np.sqrt(2 / len(self.phases)), np.ones((len(statistics), 1))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, *self.curve)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def statistics_column(text: Column | str) -> Column:
    @F.arrow_udf("array<double>")
    def describe(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return describe(text)


def fit_quality(described: DataFrame, labels: DataFrame, seed: int = 0) -> QualityModel | None:
    """Fit on every labelled row outside the held-out fifth.

    Args:
        described: ``doc_id`` and ``statistics``.
        labels: ``doc_id`` and ``quality`` (1 good, 0 bad).

    Returns:
        The model, or None without labelled documents.
    """
    rows = stored(
        described.join(training_labels(labels, "quality"), F.col("doc_id") == F.col("labelled")).select("statistics", "label"),
        "quality-training",
    )

    def summed(work) -> np.ndarray | None:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(work(_matrix(b["statistics"]), b["label"].to_numpy()) for b in batches if len(b))
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["total"])

        parts = rows.mapInArrow(run, "total binary").rdd.map(lambda r: np.frombuffer(r.total))
        return parts.treeReduce(np.add) if rows.head(1) else None

    moments = summed(lambda x, y: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]))
    if moments is None:
        return None
    mean, square = moments[1:].reshape(2, -1) / moments[0]
    scale = np.sqrt(np.maximum(square - mean**2, 0)) + 1e-6
    rng = np.random.default_rng(seed)
    frequencies = rng.standard_normal((len(mean), FEATURES)) / WIDTH
    model = QualityModel(mean, scale, frequencies, rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), ([0.0], [0.0]))

    def normal_equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return (z.T @ np.column_stack([z, y])).ravel()

    equations = summed(normal_equations).reshape(FEATURES + 1, FEATURES + 2)
    ridge = RIDGE * moments[0] * np.diag([1.0] * FEATURES + [0.0])
    model = model._replace(weights=np.linalg.solve(equations[:, :-1] + ridge, equations[:, -1]))

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        score = np.clip(model.features(x) @ model.weights, -0.5, 1.5)
        at = np.minimum(((score + 0.5) / 2 * BINS).astype(int), BINS - 1)
        return np.concatenate([np.bincount(at, w, minlength=BINS) for w in (score, y, np.ones(len(y)))])

    score, positives, counts = summed(histogram).reshape(3, BINS)
    used = counts > 0
    return model._replace(curve=isotonic(score[used] / counts[used], positives[used], counts[used]))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Give each whole document the probability that it is good.

    Args:
        documents: at least ``doc_id`` and ``text``; empty and null texts are scored too.
        labels: ``doc_id`` and ``quality``. Without any, every score is 0.5.

    Returns:
        ``doc_id`` and ``score``, one row for each input row.
    """
    described = stored(documents.select("doc_id", statistics_column("text").alias("statistics")), "statistics")
    model = fit_quality(described, labels)

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(rows)) if len(rows) else [], pa.float64())

    return described.select("doc_id", (score("statistics") if model else F.lit(0.5)).alias("score"))
