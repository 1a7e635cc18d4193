"""Model inputs: the nine-feature matrix, population scaling and the split.

Both models read the same nine Gold columns, with missing values as 0. The
classifier holds out an exact, class-stratified quarter of the labelled
customers chosen by a seeded hash, so the split is the same on every run and
every partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The nine model features, in order.
FEATURES = [
    "transaction_count",
    "total_amount",
    "avg_amount",
    "avg_velocity_24h",
    "late_payment_count",
    "avg_balance_ratio",
    "fraud_rate",
    "income",
    "age",
]

SPLIT_SEED = 42
TEST_FRACTION = 0.25
# The split ranks customers by a 64-bit hash; its top bits give this many
# ordered ranges so that no task ranks a whole class.
SPLIT_RANGES = 1024
# Levels by which rows with similar features are brought together (2 to this power).
ORDER_BITS = 4


def filled_features(features: list[str] = FEATURES) -> list[Column]:
    """Feature columns as doubles with nulls replaced by 0."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features]


def feature_matrix(gold: DataFrame) -> DataFrame:
    """customer_id, the nine features as an array (nulls as 0), integer label."""
    return gold.select(
        "customer_id",
        F.array(*filled_features()).alias("features"),
        F.col("default_label").cast("int").alias("label"),
    )


def fit_moments(frame: DataFrame, column: str = "features", size: int = len(FEATURES)) -> tuple[list[float], list[float]]:
    """Population mean and standard deviation of each array position.

    One aggregation over all rows; only the 2 x ``size`` moments reach the
    driver. A deviation of 0 (a constant feature) is stored as 1.
    """
    aggregates = []
    for i in range(size):
        value = F.col(column)[i]
        aggregates += [F.avg(value).alias(f"m{i}"), F.stddev_pop(value).alias(f"s{i}")]
    row = frame.agg(*aggregates).first()
    means = [float(row[f"m{i}"] or 0.0) for i in range(size)]
    stds = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(size)]
    return means, stds


def scale_array(column: str, means: list[float], stds: list[float]) -> Column:
    """(x - mean) / std per position, as literal expressions of a fitted scaler."""
    return F.array(
        *[(F.col(column)[i] - F.lit(m)) / F.lit(s) for i, (m, s) in enumerate(zip(means, stds))]
    )


def in_fixed_order(rows: DataFrame, count: int, per_partition: int, least: int = 1) -> DataFrame:
    """Rows spread by customer over partitions of a set size and sorted there.

    Seeded fits draw by a row's place, so the same customers must lie in the
    same places on every run; a shuffle alone doesn't promise that. ``count``
    sets the number of partitions, at least ``least``.
    """
    partitions = max(least, math.ceil(count / per_partition))
    return rows.repartition(partitions, "customer_id").sortWithinPartitions("customer_id")


def similar_together(rows: DataFrame) -> DataFrame:
    """Rows of each partition reordered so that those with similar features follow each other.

    Each feature's rank in the partition gives ``ORDER_BITS`` bits; rows are
    sorted by the features' first bits, then by their second ones, and so on.
    Rows in a fixed order get a fixed order again. Missing features come as 0.
    """
    filled = rows.withColumns(dict(zip(FEATURES, filled_features())))

    def reorder(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            part = pd.concat(parts, ignore_index=True)
            ranks = part[FEATURES].rank(method="min", na_option="bottom").to_numpy() - 1
            levels = (ranks * 2**ORDER_BITS / len(part)).astype(np.int64)
            key = np.zeros(len(part), np.int64)
            for bit in reversed(range(ORDER_BITS)):
                for level in levels.T:
                    key = key * 2 + (level >> bit & 1)
            yield part.iloc[np.argsort(key, kind="stable")]

    return filled.mapInPandas(reorder, filled.schema)


def standardize(matrix: DataFrame) -> DataFrame:
    """Z-score every feature by population mean and deviation over all rows."""
    means, stds = fit_moments(matrix)
    return matrix.select("customer_id", scale_array("features", means, stds).alias("scaled"))


def split_hash(seed: int = SPLIT_SEED) -> Column:
    return F.xxhash64(F.lit(seed), F.col("customer_id"))


def class_quotas(class_counts: dict[int, int], test_fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Holdout rows per class: ceil(n * fraction) in total, by largest remainder.

    Class c gets floor(n_c * t / n); the classes with the largest remainders
    (ties to the smaller label) get one more until the total t is reached.
    """
    n = sum(class_counts.values())
    total = math.ceil(n * test_fraction - 1e-12)
    base = {c: (n_c * total) // n for c, n_c in class_counts.items()}
    remainder = {c: (n_c * total) % n for c, n_c in class_counts.items()}
    extra = total - sum(base.values())
    for c in sorted(class_counts, key=lambda c: (-remainder[c], c))[:extra]:
        base[c] += 1
    return base


class SplitError(ValueError):
    """The labelled rows cannot be split (a class has fewer than 2 members)."""


def stratified_split(matrix: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """customer_id, label and split ('train' or 'test') for labelled customers.

    Each class's holdout is its ``quota`` customers with the smallest seeded
    hash. The hash's top bits cut each class into ordered ranges; counts per
    range (a small table) give, per class, the ranges wholly inside the
    holdout and the one range where it ends. Only rows of that boundary range
    are ranked, so the ranking is spread over many tasks.
    """
    labelled = matrix.where(F.col("label").isNotNull()).select(
        "customer_id", "label", split_hash(seed).alias("_h")
    )
    labelled = labelled.withColumn("_range", F.shiftright(F.col("_h"), 64 - int(math.log2(SPLIT_RANGES))))
    counts = labelled.groupBy("label", "_range").count().collect()
    per_class: dict[int, int] = {}
    for row in counts:
        per_class[row["label"]] = per_class.get(row["label"], 0) + row["count"]
    small = [c for c, n in per_class.items() if n < 2]
    if small:
        raise SplitError(f"classes with fewer than 2 members: {sorted(small)}")
    quotas = class_quotas(per_class, test_fraction)
    cut_range: dict[int, int] = {}
    cut_rank: dict[int, int] = {}
    ordered = sorted(counts, key=lambda r: (r["label"], r["_range"]))
    for label, quota in quotas.items():
        taken = 0
        cut_range[label], cut_rank[label] = -(2**62), 0
        for row in (r for r in ordered if r["label"] == label):
            if taken + row["count"] >= quota:
                cut_range[label], cut_rank[label] = row["_range"], quota - taken
                break
            taken += row["count"]
    boundary = F.lit(None).cast("bigint")
    remaining = F.lit(None).cast("bigint")
    for label in quotas:
        boundary = F.when(F.col("label") == label, F.lit(cut_range[label])).otherwise(boundary)
        remaining = F.when(F.col("label") == label, F.lit(cut_rank[label])).otherwise(remaining)
    in_range = Window.partitionBy("label", "_range").orderBy("_h", "customer_id")
    rank = F.row_number().over(in_range)
    test = (F.col("_range") < boundary) | ((F.col("_range") == boundary) & (rank <= remaining))
    return labelled.select(
        "customer_id",
        "label",
        F.when(test, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def class_weights(split: DataFrame) -> DataFrame:
    """Balanced weight m / (k * m_c) of each class present in the training rows."""
    train = split.where(F.col("split") == "train").groupBy("label").agg(F.count(F.lit(1)).alias("train_rows"))
    everyone = Window.partitionBy()
    total = F.sum("train_rows").over(everyone)
    classes = F.count(F.lit(1)).over(everyone)
    return train.select(
        "label",
        "train_rows",
        (total.cast("double") / (classes * F.col("train_rows"))).alias("weight"),
    )
