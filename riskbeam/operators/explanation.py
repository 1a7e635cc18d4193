"""What each feature adds to or takes from a customer's predicted probability of default.

A contribution is the feature's Shapley value in the fitted forest. At a split
on a feature that isn't known yet, both branches count by their share of the
training weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskbeam.operators.classifier import ForestFit, class1_probability
from riskbeam.operators.features import FEATURES, filled_features

ROWS_PER_PARTITION = 5_000
# Exact for polynomials up to degree 9; a path has at most nine features.
POINTS, WEIGHTS = np.polynomial.legendre.leggauss(5)
POINTS, WEIGHTS = (POINTS + 1) / 2, WEIGHTS / 2


class Leaves(NamedTuple):
    """One tree's leaves: the class-1 share in each and, per feature, the values and the weight that lead there."""

    share: np.ndarray
    above: np.ndarray
    upto: np.ndarray
    weight: np.ndarray


def tree_leaves(nodes: Iterable[Row], features: int = len(FEATURES)) -> Leaves:
    """The leaves of one tree given as stored node rows, whose root has id 0."""
    by_id = {node.id: node for node in nodes}
    found, open_nodes = [], [(0, np.full(features, -np.inf), np.full(features, np.inf), np.ones(features))]
    while open_nodes:
        number, above, upto, weight = open_nodes.pop()
        node = by_id[number]
        if node.leftChild < 0:
            found.append((node.impurityStats[1] / sum(node.impurityStats), above, upto, weight))
            continue
        feature, threshold = node.split.featureIndex, node.split.leftCategoriesOrThreshold[0]
        for child, bounds, better in ((node.leftChild, upto, min), (node.rightChild, above, max)):
            narrowed, part = bounds.copy(), weight.copy()
            narrowed[feature] = better(bounds[feature], threshold)
            part[feature] *= sum(by_id[child].impurityStats) / sum(node.impurityStats)
            open_nodes.append((child, above, narrowed, part) if bounds is upto else (child, narrowed, upto, part))
    return Leaves(*map(np.array, zip(*found)))


def forest_leaves(spark: SparkSession, forest: RandomForestClassificationModel, path: str) -> list[Leaves]:
    """Every tree's leaves, read from the forest saved at ``path``; the settings bound their number."""
    forest.write().save(path)
    trees: dict[int, list[Row]] = {}
    for row in spark.read.parquet(f"{path}/data").collect():
        trees.setdefault(row.treeID, []).append(row.nodeData)
    return [tree_leaves(trees[tree]) for tree in sorted(trees)]


def base_probability(forest: list[Leaves]) -> float:
    """The expected probability when no feature is known."""
    return float(np.mean([tree.share @ tree.weight.prod(1) for tree in forest]))


def leaf_contributions(tree: Leaves) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each leaf's contributions for every set of its features whose values lead to it.

    In a leaf, a known feature counts 1 or 0 and an unknown one its weight.
    When the others are known with probability t each, they lead to the leaf
    with a product over features; its mean over all t from 0 to 1 is the mean
    over all orders, and five points give it exactly.

    Returns:
        The contributions, one row per leaf and set; each leaf's first row; and
        per leaf and feature, how many rows further the sets with it are.
    """
    used = np.isfinite(tree.above) | np.isfinite(tree.upto)
    sizes = used.sum(1)
    steps = np.where(used, 1 << (np.cumsum(used, 1) - 1).clip(0), 0)
    ends = np.cumsum(1 << sizes)
    first, values = ends - (1 << sizes), np.zeros((ends[-1], used.shape[1]))
    for size in np.unique(sizes):
        leaves, sets = np.flatnonzero(sizes == size), np.arange(1 << size)
        known = sets[:, None] >> np.arange(size) & 1
        features = np.nonzero(used[leaves])[1].reshape(len(leaves), size)
        weight = np.take_along_axis(tree.weight[leaves], features, 1)[:, None]
        reached = np.zeros((len(leaves), *known.shape))
        for t, part in zip(POINTS, WEIGHTS):
            mixed = t * known + (1 - t) * weight
            reached += part * mixed.prod(2, keepdims=True) / mixed
        rows = first[leaves][:, None] + sets
        values[rows[:, :, None], features[:, None]] = tree.share[leaves][:, None, None] * (known - weight) * reached
    return values, first, steps


def shapley_values(forest: list[Leaves], rows: np.ndarray) -> np.ndarray:
    """Contributions of each row's features, averaged over all orders in which they can become known.

    They are worked out once per leaf and set of features that lead there, and
    looked up for each row.
    """
    total = np.zeros(rows.shape)
    for tree in forest:
        values, first, steps = leaf_contributions(tree)
        places = np.tile(first[:, None], len(rows))
        for feature in np.flatnonzero(steps.any(0)):
            above, upto = tree.above[:, feature], tree.upto[:, feature]
            edges = np.unique([*above, *upto, -np.inf, np.inf])
            leads = (edges[:-1] >= above[:, None]) & (edges[1:] <= upto[:, None])
            places += (leads * steps[:, feature, None]).take(np.searchsorted(edges[1:-1], rows[:, feature]), axis=1)
        for leaf in places:  # one leaf's values are few enough to stay in the processor's cache
            total += values.take(leaf, axis=0)
    return total / len(forest)


def contributions(features: Column, forest: list[Leaves]) -> Column:
    """:func:`shapley_values` of a column of feature arrays."""

    @F.pandas_udf("array<double>")
    def explain(rows: pd.Series) -> pd.Series:
        return pd.Series([*shapley_values(forest, np.stack(rows))] if len(rows) else [], dtype=object)

    return explain(features)


def explain_default_probability(gold: DataFrame, fit: ForestFit, path: str) -> DataFrame:
    """Each customer's probability of default, split into the base and nine contributions in feature order.

    Args:
        path: a new folder for the forest whose stored nodes are read.
    """
    forest = forest_leaves(gold.sparkSession, fit.model.stages[-1], path)
    spread = gold.repartition(max(1, math.ceil(gold.count() / ROWS_PER_PARTITION)))  # small tables lie in few partitions
    return class1_probability(fit.model, spread).select(
        "customer_id",
        F.col("probability").alias("default_probability"),
        F.lit(base_probability(forest)).alias("base_probability"),
        contributions(F.array(*filled_features()), forest).alias("contributions"),
    )
