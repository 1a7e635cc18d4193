"""Whole-table quantiles and the two rule-based transaction labels.

The fraud rule flags amounts above the table's 0.97 quantile with a high
24-hour velocity; the default rule flags high balance use or low income
combined with late payments. Both need an exact whole-table quantile, which
``percentile`` computes by merging every distinct value into one task. Here
the exact value is found by distributed selection instead: a few passes of
bucket counts narrow the interval that holds the wanted rank, and only the
few values left in it are ever brought together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbeam.functions.expressions import nan_to_null

# Rule constants: the fraud amount quantile and velocity floor; the default
# rule's balance-ratio limit, late-payment counts and income quantile.
FRAUD_AMOUNT_QUANTILE = 0.97
FRAUD_MIN_VELOCITY = 10
DEFAULT_BALANCE_RATIO = 0.66
DEFAULT_LATE_WITH_BALANCE = 2
DEFAULT_INCOME_QUANTILE = 0.15
DEFAULT_LATE_WITH_INCOME = 3


def exact_quantiles(
    frame: DataFrame,
    column: str,
    levels: list[float],
    exact_limit: int = 100_000,
    buckets: int = 1024,
) -> dict[float, float | None]:
    """Exact linearly interpolated quantiles of a column, null and NaN ignored.

    For sorted values x0..x(n-1) and level q, with h = q(n - 1), the result is
    x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h]). Each pass counts
    the values of every open interval in ``buckets`` equal-width buckets (one
    distributed aggregation) and keeps the bucket holding the wanted rank, so
    an interval always loses values. Infinite values are only counted. Once an interval holds at most ``exact_limit`` values they are sorted in
    one task and the rank is read off.
    """
    values = frame.select(nan_to_null(column).alias("_x")).where(F.col("_x").isNotNull())
    finite = F.abs("_x") < float("inf")
    stats = values.agg(
        F.count("_x").alias("n"),
        F.count(F.when(F.col("_x") == float("-inf"), True)).alias("lowest"),
        F.count(F.when(finite, True)).alias("finite"),
        F.min(F.when(finite, F.col("_x"))).alias("lo"),
        F.max(F.when(finite, F.col("_x"))).alias("hi"),
    ).first()
    n, lowest = int(stats["n"]), int(stats["lowest"])
    if n == 0:
        return {q: None for q in levels}
    ranks: set[int] = set()
    for q in levels:
        low = int(math.floor(q * (n - 1)))
        ranks.update({low, min(low + 1, n - 1)})
    highest = lowest + int(stats["finite"])
    found = {r: float("-inf") if r < lowest else float("inf") for r in ranks if not lowest <= r < highest}
    ranks -= found.keys()
    values = values.where(finite)
    # Per rank: [lo, hi] interval holding it, values below lo, values inside.
    state = {r: [float(stats["lo"]), float(stats["hi"]), lowest, highest - lowest] for r in ranks}
    while True:
        for r in sorted(ranks):
            if r not in found and state[r][0] == state[r][1]:
                found[r] = state[r][0]
        open_ranks = [r for r in sorted(ranks) if r not in found and state[r][3] > exact_limit]
        if not open_ranks:
            break
        histogram = _bucket_counts(values, {r: state[r] for r in open_ranks}, buckets)
        for r in open_ranks:
            lo, hi, below, inside = state[r]
            seen = below
            for bucket, count, b_lo, b_hi in histogram.get(r, []):
                if seen + count > r:
                    state[r] = [b_lo, b_hi, seen, count]
                    break
                seen += count
    for r in sorted(ranks):
        if r not in found and state[r][0] == state[r][1]:
            found[r] = state[r][0]
    pending = [r for r in sorted(ranks) if r not in found]
    if pending:
        found.update(_pick_ranks(values, {r: state[r] for r in pending}))
    result: dict[float, float | None] = {}
    for q in levels:
        h = q * (n - 1)
        low = int(math.floor(h))
        high = min(low + 1, n - 1)
        same = found[low] == found[high] or h == low
        result[q] = found[low] if same else found[low] + (h - low) * (found[high] - found[low])
    return result


def _membership(intervals: dict[int, list]) -> Column:
    """Array of the rank targets whose interval contains the row's value."""
    x = F.col("_x")
    return F.array_compact(
        F.array(*[F.when(x.between(lo, hi), F.lit(r)) for r, (lo, hi, _, _) in intervals.items()])
    )


def _bucket_counts(values: DataFrame, intervals: dict[int, list], buckets: int) -> dict[int, list]:
    x = F.col("_x")
    half = {r: hi / 2 - lo / 2 for r, (lo, hi, _, _) in intervals.items()}  # the whole width may overflow
    rows = values.where(F.size(_membership(intervals)) > 0).select(x, F.explode(_membership(intervals)).alias("_r"))
    bucket = F.lit(0)
    for r, (lo, hi, _, _) in intervals.items():
        index = F.least(F.floor((x / 2 - F.lit(lo / 2)) / F.lit(half[r]) * F.lit(buckets)), F.lit(buckets - 1))
        bucket = F.when(F.col("_r") == r, index).otherwise(bucket)
    counts = (
        rows.withColumn("_b", bucket)
        .groupBy("_r", "_b")
        .agg(F.count("_x").alias("n"), F.min("_x").alias("lo"), F.max("_x").alias("hi"))
        .collect()
    )
    histogram: dict[int, list] = {}
    for row in sorted(counts, key=lambda r: (r["_r"], r["_b"])):
        histogram.setdefault(row["_r"], []).append((row["_b"], row["n"], row["lo"], row["hi"]))
    return histogram


def _pick_ranks(values: DataFrame, intervals: dict[int, list]) -> dict[int, float]:
    picked = (
        values.where(F.size(_membership(intervals)) > 0)
        .select("_x", F.explode(_membership(intervals)).alias("_r"))
        .groupBy("_r")
        .agg(F.sort_array(F.collect_list("_x")).alias("_sorted"))
        .collect()
    )
    return {row["_r"]: float(row["_sorted"][row["_r"] - intervals[row["_r"]][2]]) for row in picked}


QUANTILE_SCHEMA = T.StructType([T.StructField("amount_q97", T.DoubleType()), T.StructField("income_q15", T.DoubleType())])


def global_quantiles(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """One row: the exact 0.97 quantile of amount and 0.15 quantile of income."""
    amount = exact_quantiles(feed, "amount", [FRAUD_AMOUNT_QUANTILE])[FRAUD_AMOUNT_QUANTILE]
    income = exact_quantiles(feed, "income", [DEFAULT_INCOME_QUANTILE])[DEFAULT_INCOME_QUANTILE]
    return spark.createDataFrame([(amount, income)], QUANTILE_SCHEMA)


DEFAULT_APPROX_LEVELS = (0.01, 0.15, 0.5, 0.97, 0.99)


def global_quantiles_approx(
    feed: DataFrame, levels: tuple[float, ...] = DEFAULT_APPROX_LEVELS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate amount and income quantiles from mergeable sketches.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per task
    and merges them, so it never sorts the table; the rank error is at most
    ``n / accuracy``.
    """
    level_array = F.array(*[F.lit(float(q)) for q in levels])
    sketches = feed.agg(
        *[
            F.percentile_approx(nan_to_null(measure), level_array, accuracy).alias(measure)
            for measure in ("amount", "income")
        ]
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(measure).alias("measure"), F.lit(float(q)).alias("level"), F.col(measure)[i].alias("value"))
                for measure in ("amount", "income")
                for i, q in enumerate(levels)
            ]
        )
    )
    return sketches.select(rows.alias("_q")).select("_q.measure", "_q.level", "_q.value")


def fraud_rule(feed: DataFrame, amount_q97: float | None) -> DataFrame:
    """Relabel each feed line: 1 when amount > amount_q97 and velocity >= 10."""
    amount = nan_to_null("amount")
    if amount_q97 is None:
        flagged = F.lit(False)
    else:
        flagged = (amount > F.lit(float(amount_q97))) & (F.col("velocity_24h") >= FRAUD_MIN_VELOCITY)
    return feed.select(
        "file_id", "line_no", "transaction_id", F.coalesce(flagged, F.lit(False)).cast("bigint").alias("fraud_rule")
    )


def default_rule(feed: DataFrame, income_q15: float | None) -> DataFrame:
    """Relabel each feed line by the balance/late and low-income/late rules."""
    balance = nan_to_null("balance_ratio")
    income = nan_to_null("income")
    late = F.col("late_payments")
    by_balance = (balance > F.lit(DEFAULT_BALANCE_RATIO)) & (late >= DEFAULT_LATE_WITH_BALANCE)
    if income_q15 is None:
        by_income = F.lit(False)
    else:
        by_income = (income < F.lit(float(income_q15))) & (late >= DEFAULT_LATE_WITH_INCOME)
    flagged = F.coalesce(by_balance, F.lit(False)) | F.coalesce(by_income, F.lit(False))
    return feed.select("file_id", "line_no", "transaction_id", flagged.cast("bigint").alias("default_rule"))
