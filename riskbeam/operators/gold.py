"""Silver to Gold: one row per customer with features and the risk score.

All aggregates but the income median come from one ``groupBy``, with one
shuffle on customer_id with map-side partial aggregation. That keeps a
customer that holds a large share of all rows (a settlement account) from
overloading one task: each map task sends one partial row per customer.
Exact income medians come from a separate distributed selection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.functions.expressions import clip_lower, clip_upper, round_half_even
from riskbeam.operators.medians import exact_medians

GOLD_COLUMNS = [
    "customer_id",
    "transaction_count",
    "total_amount",
    "avg_amount",
    "avg_velocity_24h",
    "late_payment_count",
    "avg_balance_ratio",
    "fraud_rate",
    "default_label",
    "income",
    "age",
    "risk_score",
]

# The Silver columns that Gold is made from.
GOLD_INPUTS = [
    "transaction_id",
    "customer_id",
    "amount",
    "income",
    "age",
    "velocity_24h",
    "late_payments",
    "balance_ratio",
    "fraud_flag",
    "default_label",
]

# Weights of the customer risk score, in the order the terms are added:
# average balance ratio, fraud rate, late-payment ratio, 24-hour velocity.
RISK_WEIGHTS = (0.34, 0.28, 0.22, 0.16)
# The velocity term saturates at this many transactions per 24 hours.
VELOCITY_CAP = 20.0


def exact_mean(c: str, scale: int) -> tuple[Column, Column]:
    """Exact sum (as decimal of the given scale) and mean over non-null values.

    Summing decimals makes the result independent of row order, which a
    double sum is not.
    """
    total = F.sum(F.col(c).cast(f"decimal(20,{scale})"))
    return total, total.cast("double") / F.count(c)


def risk_score(
    avg_balance_ratio: Column,
    fraud_rate: Column,
    late_payment_count: Column,
    transaction_count: Column,
    avg_velocity_24h: Column,
    weights: tuple[float, float, float, float] = RISK_WEIGHTS,
) -> Column:
    """Weighted customer score on a 0-100 scale, rounded half-even to 2 places.

    A null term makes the score null; the result is not clamped.
    """
    w_balance, w_fraud, w_late, w_velocity = weights
    late_ratio = clip_upper(late_payment_count / clip_lower(transaction_count, 1), 1.0)
    velocity = clip_upper(avg_velocity_24h / F.lit(VELOCITY_CAP), 1.0)
    raw = (
        F.lit(w_balance) * avg_balance_ratio
        + F.lit(w_fraud) * fraud_rate
        + F.lit(w_late) * late_ratio
        + F.lit(w_velocity) * velocity
    )
    return round_half_even(raw * F.lit(100.0), 2)


def gold_aggregate(silver: DataFrame, amount_scale: int = 2, ratio_scale: int = 4) -> DataFrame:
    """Aggregate Silver to one row per customer_id and append the risk score.

    ``amount_scale`` and ``ratio_scale`` are the decimal places of amounts and
    balance ratios in the feed; sums are exact at those scales. The median
    age comes from Spark's exact median, whose buffer holds a customer's
    distinct ages (a small, bounded domain); the median income, whose
    distinct values are unbounded, comes from :func:`exact_medians`, which
    never gathers one customer's values in one task.
    """
    amount_sum, amount_mean = exact_mean("amount", amount_scale)
    _, balance_mean = exact_mean("balance_ratio", ratio_scale)
    customers = silver.where(F.col("customer_id").isNotNull())
    gold = (
        customers.groupBy("customer_id")
        .agg(
            F.count("transaction_id").alias("transaction_count"),
            F.coalesce(amount_sum.cast("double"), F.lit(0.0)).alias("total_amount"),
            amount_mean.alias("avg_amount"),
            (F.sum("velocity_24h").cast("double") / F.count("velocity_24h")).alias("avg_velocity_24h"),
            F.coalesce(F.sum("late_payments"), F.lit(0)).cast("bigint").alias("late_payment_count"),
            balance_mean.alias("avg_balance_ratio"),
            (F.sum("fraud_flag").cast("double") / F.count("fraud_flag")).alias("fraud_rate"),
            F.max("default_label").alias("default_label"),
            F.median("age").cast("double").alias("age"),
        )
        .join(exact_medians(customers, "customer_id", "income", "income"), on="customer_id", how="left")
    )
    score = risk_score(
        F.col("avg_balance_ratio"),
        F.col("fraud_rate"),
        F.col("late_payment_count"),
        F.col("transaction_count"),
        F.col("avg_velocity_24h"),
    )
    return gold.withColumn("risk_score", score).select(*GOLD_COLUMNS)


def gold_ordered(gold: DataFrame) -> DataFrame:
    """Gold sorted by customer_id, for consumers that need a stable order.

    Gold itself is unordered; sorting is a range-partitioned shuffle, so it is
    applied only when asked for.
    """
    return gold.orderBy("customer_id")


def gold_partials(
    silver: DataFrame, amount_scale: int = 2, ratio_scale: int = 4, by: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Mergeable state of the Gold aggregates (all but medians) per customer, or per group ``by``.

    Counts, exact decimal sums and the label maximum combine by sum and max,
    so partials of separate batches merge into exactly the aggregates of
    all their rows.
    """
    return (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy(*by)
        .agg(
            F.count("transaction_id").alias("n_transactions"),
            F.sum(F.col("amount").cast(f"decimal(20,{amount_scale})")).alias("sum_amount"),
            F.count("amount").alias("n_amount"),
            F.sum("velocity_24h").alias("sum_velocity"),
            F.count("velocity_24h").alias("n_velocity"),
            F.sum("late_payments").alias("sum_late"),
            F.sum(F.col("balance_ratio").cast(f"decimal(20,{ratio_scale})")).alias("sum_balance"),
            F.count("balance_ratio").alias("n_balance"),
            F.sum("fraud_flag").alias("sum_fraud"),
            F.count("fraud_flag").alias("n_fraud"),
            F.max("default_label").alias("max_default"),
        )
    )


def merge_partials(partials: DataFrame, by: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Combine partial rows of the same customer or group (sums add, maxima take the max)."""
    sums = [c for c in partials.columns if c not in (*by, "max_default")]
    return partials.groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in sums], F.max("max_default").alias("max_default")
    )


def value_counts(silver: DataFrame, column: str) -> DataFrame:
    """(customer_id, value, n): how often each non-null value occurs per customer."""
    return (
        silver.where(F.col("customer_id").isNotNull() & F.col(column).isNotNull())
        .groupBy("customer_id", F.col(column).cast("double").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def median_from_counts(counts: DataFrame, name: str) -> DataFrame:
    """Exact per-customer median from (customer_id, value, n) rows."""
    return counts.groupBy("customer_id", "value").agg(F.sum("n").alias("n")).groupBy("customer_id").agg(
        F.percentile("value", 0.5, F.col("n")).cast("double").alias(name)
    )


def rates_from_partials(merged: DataFrame, by: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Gold's counts, sums, means and label, one row per merged partial row."""
    return merged.select(
        *by,
        F.col("n_transactions").cast("bigint").alias("transaction_count"),
        F.coalesce(F.col("sum_amount").cast("double"), F.lit(0.0)).alias("total_amount"),
        (F.col("sum_amount").cast("double") / F.col("n_amount")).alias("avg_amount"),
        (F.col("sum_velocity").cast("double") / F.col("n_velocity")).alias("avg_velocity_24h"),
        F.coalesce(F.col("sum_late"), F.lit(0)).cast("bigint").alias("late_payment_count"),
        (F.col("sum_balance").cast("double") / F.col("n_balance")).alias("avg_balance_ratio"),
        (F.col("sum_fraud").cast("double") / F.col("n_fraud")).alias("fraud_rate"),
        F.col("max_default").alias("default_label"),
    )


def gold_from_partials(partials: DataFrame, income_counts: DataFrame, age_counts: DataFrame) -> DataFrame:
    """Gold rows from merged partials and value counts; equal to gold_aggregate."""
    rows = rates_from_partials(merge_partials(partials))
    incomes = exact_medians(income_counts, "customer_id", "value", "income", weight="n")
    rows = rows.join(incomes, on="customer_id", how="left")
    rows = rows.join(median_from_counts(age_counts, "age"), on="customer_id", how="left")
    score = risk_score(
        F.col("avg_balance_ratio"),
        F.col("fraud_rate"),
        F.col("late_payment_count"),
        F.col("transaction_count"),
        F.col("avg_velocity_24h"),
    )
    return rows.withColumn("risk_score", score).select(*GOLD_COLUMNS)


def top_risk_customers(gold: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the highest risk score, ties to the lower id.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: every task keeps
    its best k rows and only those reach the final merge.
    """
    order = [F.col("risk_score").desc(), F.col("customer_id").asc()]
    top = gold.where(F.col("risk_score").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer_id",
        "risk_score",
        "transaction_count",
        "total_amount",
    )


def customer_medians_approx(silver: DataFrame, accuracy: int = 1_000, exact_limit: int = 100) -> DataFrame:
    """Approximate per-customer median income and age in bounded memory.

    ``percentile_approx`` keeps a fixed-size quantile sketch per customer and
    merges sketches map-side, so a customer with millions of rows costs no
    more memory than a small one; its rank error is at most ``1/accuracy`` of
    the customer's count. Customers with at most ``exact_limit`` values get
    the exact median (the middle pair averaged), computed over their rows
    only. That semi-join is skew-safe: adaptive execution splits the
    partition of a hot customer, which never matches anyway.
    """
    rows = silver.where(F.col("customer_id").isNotNull())
    sketch = rows.groupBy("customer_id").agg(
        F.count("income").alias("_n_income"),
        F.count("age").alias("_n_age"),
        F.percentile_approx(F.col("income").cast("double"), 0.5, accuracy).alias("_approx_income"),
        F.percentile_approx(F.col("age").cast("double"), 0.5, accuracy).alias("_approx_age"),
    )
    small = sketch.where(
        (F.col("_n_income") <= exact_limit) | (F.col("_n_age") <= exact_limit)
    ).select("customer_id")
    exact = (
        rows.join(small, on="customer_id", how="left_semi")
        .groupBy("customer_id")
        .agg(
            F.median("income").cast("double").alias("_exact_income"),
            F.median("age").cast("double").alias("_exact_age"),
        )
    )
    joined = sketch.join(exact, on="customer_id", how="left")
    return joined.select(
        "customer_id",
        F.when(F.col("_n_income") <= exact_limit, F.col("_exact_income"))
        .otherwise(F.col("_approx_income"))
        .alias("income_median"),
        F.when(F.col("_n_age") <= exact_limit, F.col("_exact_age"))
        .otherwise(F.col("_approx_age"))
        .alias("age_median"),
    )


def risk_drivers(gold: DataFrame) -> DataFrame:
    """The points that balance, fraud, late payments and velocity add to each customer's risk score."""
    late_ratio = clip_upper(F.col("late_payment_count") / clip_lower("transaction_count", 1), 1.0)
    shares = [F.col("avg_balance_ratio"), F.col("fraud_rate"), late_ratio, clip_upper(F.col("avg_velocity_24h") / VELOCITY_CAP, 1.0)]
    drivers = ["balance", "fraud", "late_payment", "velocity"]
    points = {f"{d}_points": F.lit(100 * weight) * share for d, weight, share in zip(drivers, RISK_WEIGHTS, shares)}
    named = F.array(*[F.struct(F.col(f"{d}_points").alias("points"), F.lit(d).alias("driver")) for d in drivers])
    known = F.filter(named, lambda d: d.points.isNotNull())
    return gold.withColumns(points).select("customer_id", "risk_score", *points, F.array_max(known)["driver"].alias("main_driver"))
