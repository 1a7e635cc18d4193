"""How far the distribution of each model feature has moved between two months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.operators.features import FEATURES
from riskbeam.operators.gold import gold_aggregate
from riskbeam.operators.running import running_totals


def month_of(silver: DataFrame, month: str) -> DataFrame:
    """Silver rows whose event lies in a UTC calendar month, given as ``YYYY-MM``."""
    start = F.to_timestamp(F.lit(f"{month}-01 00:00:00"))
    return silver.where((F.col("event_ts") >= start) & (F.col("event_ts") < F.add_months(start, 1).cast("timestamp")))


def _feature_values(gold: DataFrame) -> DataFrame:
    """One row per customer and feature with a value."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES]))
    return gold.select(pairs.alias("_pair")).select("_pair.*").where(F.col("value").isNotNull())


def distribution_gaps(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two sets of (feature, value) rows, one result row per feature that occurs.

    ``ks_distance`` is the largest difference, over all values, between the
    shares of either side's rows up to that value; null when a side has none.
    """
    sides = baseline.select("*", F.lit(1).alias("_b"), F.lit(0).alias("_c")).unionByName(
        current.select("*", F.lit(0).alias("_b"), F.lit(1).alias("_c"))
    )
    counts = sides.groupBy("feature", "value").agg(F.sum("_b").alias("_b"), F.sum("_c").alias("_c"))
    steps = running_totals(counts, "feature", "value", ["_b", "_c"])
    totals = steps.groupBy("feature").agg(
        F.sum("_b").alias("baseline_customers"),
        F.sum("_c").alias("current_customers"),
        F.try_divide(F.sum(F.col("value") * F.col("_b")), F.sum("_b")).alias("baseline_mean"),
        F.try_divide(F.sum(F.col("value") * F.col("_c")), F.sum("_c")).alias("current_mean"),
    )
    gap = F.abs(F.try_divide("_b_upto", "baseline_customers") - F.try_divide("_c_upto", "current_customers"))
    gaps = steps.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(gap).alias("ks_distance"))
    return totals.join(gaps, "feature")


def feature_drift(silver: DataFrame, baseline: str = "2026-01", current: str = "2026-03") -> DataFrame:
    """Distance between two months' distributions of each model feature over customers.

    Gold is computed from each month's transactions alone. Missing values are
    left out; a feature without any in a month has no distance.
    """
    values = [_feature_values(gold_aggregate(month_of(silver, month))) for month in (baseline, current)]
    features = silver.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    number = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return features.join(distribution_gaps(*values), "feature", "left").select(
        "feature", number("baseline_customers"), number("current_customers"), "baseline_mean", "current_mean", "ks_distance"
    )
