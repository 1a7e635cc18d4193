"""Labelled rows for training, and calibration of scores to probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column | str) -> Column:
    """True for the fifth of ids that no model learns from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``labelled`` (an id) and ``label`` (0 or 1) of the rows that models may learn from."""
    known = F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()
    return labels.where(known & ~is_held_out("doc_id")).select(
        F.col("doc_id").alias("labelled"), F.col(label).cast("double").alias("label")
    )


def isotonic(scores: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: a rising curve of probabilities through binned scores.

    Returns the points between which to interpolate: each pool's mean score and
    share of positives. One row, half positive, is spread over all bins first,
    so that no share is exactly 0 or 1 and the curve still never falls.
    """
    prior = 0.5 / max(len(scores), 1)
    pools: list[list[float]] = []
    for score, positive, count in zip(scores, positives, counts):
        weight = count + 2 * prior
        pools.append([score * weight, positive + prior, weight])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    total, positive, weight = np.array(pools).T
    return total / weight, positive / weight
