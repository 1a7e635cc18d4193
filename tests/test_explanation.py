"""Feature contributions against a hand-worked tree and a count over all orders."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import Row
from riskbeam.operators.explanation import (
    base_probability,
    explain_default_probability,
    leaf_contributions,
    shapley_values,
    tree_leaves,
)
from riskbeam.operators.features import FEATURES


def node(number, stats, left=-1, right=-1, feature=-1, threshold=0.0):
    split = Row(featureIndex=feature, leftCategoriesOrThreshold=[threshold])
    return Row(id=number, impurityStats=stats, leftChild=left, rightChild=right, split=split)


def test_one_split_gives_its_feature_all():
    tree = tree_leaves([node(0, [7.0, 3.0], 1, 2, 8, 40.0), node(1, [5.4, 0.6]), node(2, [1.6, 2.4])])
    assert base_probability([tree]) == pytest.approx(0.3)
    values = shapley_values([tree], np.array([[0.0] * 8 + [41.0], [0.0] * 8 + [40.0]]))
    assert values == pytest.approx(np.array([[0.0] * 8 + [0.3], [0.0] * 8 + [-0.2]]))


def test_a_leafs_contributions_are_worked_out_once_per_set_of_its_features():
    tree = tree_leaves([node(0, [7.0, 3.0], 1, 2, 8, 40.0), node(1, [5.4, 0.6]), node(2, [1.6, 2.4])])
    values, first, steps = leaf_contributions(tree)
    assert values.shape == (4, 9) and sorted(first) == [0, 2] and steps[:, 8].tolist() == [1, 1]
    assert sorted(values[:, 8]) == pytest.approx([-0.24, -0.06, 0.04, 0.36])


def expected(nodes, number, row, known):
    at = nodes[number]
    if at.leftChild < 0:
        return at.impurityStats[1] / sum(at.impurityStats)
    if at.split.featureIndex in known:
        left = row[at.split.featureIndex] <= at.split.leftCategoriesOrThreshold[0]
        return expected(nodes, at.leftChild if left else at.rightChild, row, known)
    share = sum(nodes[at.leftChild].impurityStats) / sum(at.impurityStats)
    return share * expected(nodes, at.leftChild, row, known) + (1 - share) * expected(nodes, at.rightChild, row, known)


def test_contributions_equal_the_mean_over_all_orders():
    """A random tree of depth 6 that splits on four features, some of them again further down."""
    rng = np.random.default_rng(4)
    nodes = {i: None for i in range(127)}
    for i in reversed(range(127)):
        if i >= 63:
            nodes[i] = node(i, list(rng.random(2) + 0.01))
        else:
            stats = [a + b for a, b in zip(nodes[2 * i + 1].impurityStats, nodes[2 * i + 2].impurityStats)]
            nodes[i] = node(i, stats, 2 * i + 1, 2 * i + 2, int(rng.integers(4)), float(rng.random()))
    rows = rng.random((20, len(FEATURES)))
    found = shapley_values([tree_leaves(nodes.values())], rows)
    for row, values in zip(rows, found):
        brute = np.zeros(len(FEATURES))
        orders = list(itertools.permutations(range(4)))
        for order in orders:
            for i, feature in enumerate(order):
                gain = expected(nodes, 0, row, order[: i + 1]) - expected(nodes, 0, row, order[:i])
                brute[feature] += gain / len(orders)
        assert values == pytest.approx(brute)
