"""Published default probabilities corrected to the default rates observed.

A class-balanced classifier overstates a rare class. The correction is the
rising curve nearest to the outcomes (isotonic regression), one per version.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.functions.expressions import nan_to_null
from riskbeam.operators.running import running_totals
from riskbeam.session import materialize

POOLS = "model_version string, low double, high double, outcomes bigint, defaults bigint"


def rising_pools(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join neighbouring rows, sorted by version and ``low``, until each version's default rates rise."""
    version, pools = None, []
    for batch in batches:
        for label, low, high, outcomes, defaults in batch.itertuples(index=False):
            if label != version:
                yield _frame(version, pools)
                version, pools = label, []
            while pools and pools[-1][3] * outcomes >= defaults * pools[-1][2]:
                low, _, more_outcomes, more_defaults = pools.pop()
                outcomes, defaults = outcomes + more_outcomes, defaults + more_defaults
            pools.append((low, high, outcomes, defaults))
    yield _frame(version, pools)


def _frame(version: str | None, pools: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame([(version, *pool) for pool in pools], columns=["model_version", "low", "high", "outcomes", "defaults"])


def calibration_curves(known: DataFrame) -> DataFrame:
    """Each version's curve in numbered steps: flat from ``low`` to ``high``, then straight to the next step.

    Pooling in ranges of probability first, then the pools that are left,
    gives the same curve as pooling all rows at once. Rates of 0/1 outcomes
    that rise within a range need ever more rows each, so n rows leave on the
    order of n^(2/3) pools to the one task that finishes a version.
    """
    levels = known.groupBy("model_version", F.col("default_probability").alias("low")).agg(
        F.max("default_probability").alias("high"),
        F.count(F.lit(1)).alias("outcomes"),
        F.sum("observed_default").alias("defaults"),
    )
    order = ["model_version", "low"]
    in_ranges = levels.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(rising_pools, POOLS)
    pools = in_ranges.repartition("model_version").sortWithinPartitions(*order).mapInPandas(rising_pools, POOLS)
    steps = Window.partitionBy("model_version").orderBy("low")
    return pools.withColumn("rate", F.col("defaults") / F.col("outcomes")).select(
        "model_version",
        F.row_number().over(steps).cast("bigint").alias("step"),
        "low",
        "high",
        "rate",
        F.lead("low").over(steps).alias("next_low"),
        F.lead("rate").over(steps).alias("next_rate"),
    )


def calibrate_probabilities(effective: DataFrame) -> DataFrame:
    """Every published default probability and its value on the version's curve.

    The value is null for versions without a known outcome. A probability
    finds its step by the number of steps that start up to it, counted over
    the different probabilities of a version in ranges.

    Args:
        effective: one score per customer and version.
    """
    scores = effective.withColumn("default_probability", nan_to_null("default_probability")).where(
        F.col("default_probability").isNotNull()
    )
    curves = materialize(effective.sparkSession, calibration_curves(scores.where(F.col("observed_default").isNotNull())))
    starts = curves.select("model_version", F.col("low").alias("default_probability"), F.lit(1).alias("starts"))
    levels = scores.select("model_version", "default_probability").distinct()
    levels = levels.join(starts, ["model_version", "default_probability"], "left").fillna(0, ["starts"])
    levels = running_totals(levels, "model_version", "default_probability", ["starts"])
    levels = levels.withColumn("step", F.greatest("starts_upto", F.lit(1)))  # below the first step its rate holds
    beyond = (F.col("default_probability") - F.col("high")) / (F.col("next_low") - F.col("high"))
    sloping = (F.col("default_probability") > F.col("high")) & F.col("next_low").isNotNull()
    rate = F.when(sloping, F.col("rate") + beyond * (F.col("next_rate") - F.col("rate"))).otherwise(F.col("rate"))
    values = levels.join(curves, ["model_version", "step"], "left").select(
        "model_version", "default_probability", rate.alias("calibrated_probability")
    )
    return scores.join(values, ["model_version", "default_probability"]).select(
        "customer_id", "model_version", "default_probability", "calibrated_probability"
    )
