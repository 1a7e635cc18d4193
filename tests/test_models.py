"""Model operators on small hand-made inputs and planted structure."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from riskbeam.operators import  features


def _matrix(spark, labels):
    rows = [(i + 1, [float(i), float(i % 3)] + [0.0] * 7, lab) for i, lab in enumerate(labels)]
    return spark.createDataFrame(rows, "customer_id bigint, features array<double>, label int")


def test_split_quotas_and_exact_sizes(spark):
    split = features.stratified_split(_matrix(spark, [0] * 16 + [1] * 4)).collect()
    test = [r for r in split if r.split == "test"]
    assert len(test) == 5
    assert sorted(r.label for r in test) == [0, 0, 0, 0, 1]


def test_split_is_repeatable_and_ignores_partitioning(spark):
    matrix = _matrix(spark, [0] * 300 + [1] * 41)
    a = {r.customer_id: r.split for r in features.stratified_split(matrix).collect()}
    b = {r.customer_id: r.split for r in features.stratified_split(matrix.repartition(7)).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(341 / 4)


def test_split_rejects_a_single_member_class(spark):
    with pytest.raises(features.SplitError):
        features.stratified_split(_matrix(spark, [0] * 10 + [1]))


def test_class_quotas_largest_remainder():
    assert features.class_quotas({0: 16, 1: 4}) == {0: 4, 1: 1}
    assert sum(features.class_quotas({0: 7, 1: 5, 2: 2}).values()) == math.ceil(14 / 4)


def test_class_weights_balanced(spark):
    split = spark.createDataFrame(
        [(i, 0, "train") for i in range(12)] + [(100 + i, 1, "train") for i in range(3)] + [(200, 1, "test")],
        "customer_id bigint, label int, split string",
    )
    weights = {r.label: (r.train_rows, r.weight) for r in features.class_weights(split).collect()}
    assert weights == {0: (12, 0.625), 1: (3, 2.5)}


def test_standardize_population_scaling(spark):
    matrix = spark.createDataFrame(
        [(1, [1.0, 7.0] + [0.0] * 7), (2, [3.0, 7.0] + [0.0] * 7)], "customer_id bigint, features array<double>"
    )
    scaled = {r.customer_id: r.scaled[:2] for r in features.standardize(matrix).collect()}
    assert scaled == {1: [-1.0, 0.0], 2: [1.0, 0.0]}


def _points(spark, rows):
    return spark.createDataFrame(rows, "id bigint, segment int, vec array<double>")


def _brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    values = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            values.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        values.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    return float(np.mean(values))
