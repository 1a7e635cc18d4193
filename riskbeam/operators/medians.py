"""Exact per-key medians whose memory does not grow with a key's values.

Spark's exact ``median`` keeps every distinct value of a group in one
aggregation buffer, so one key with millions of distinct values (a
settlement account's reported incomes, say) must fit in one task's memory.
Here each key's values are first counted per distinct value, spread over
tasks by (key, value). The values of a key with many are cut into buckets at
quantiles from a sketch, so each bucket holds few of them, however unevenly
they are spread. Running counts over a key's buckets locate the one(s) holding
the middle ranks, and only the values of those are ranked. The result equals
``median``: the middle value, or the two middle values weighted one half each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def exact_medians(
    frame: DataFrame, key: str, column: str, name: str, buckets: int = DEFAULT_BUCKETS, weight: str | None = None
) -> DataFrame:
    """(key, name): the exact median of ``column`` per ``key``, nulls ignored.

    Each row counts once, or ``weight`` times when a weight column (a count
    of identical values) is given. Keys without a non-null value are absent.
    """
    return weighted_medians(frame, key, column, {name: F.col(weight) if weight else F.lit(1)}, buckets)


def weighted_medians(
    frame: DataFrame, key: str, column: str, weights: dict[str, Column], buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Several exact medians of ``column`` per ``key`` in one pass over the rows.

    ``weights`` maps the name of each median to how often a row counts in it
    (a whole number, 0 for not at all); a median over no rows is null.
    """
    at = range(len(weights))
    counts = (
        frame.where(F.col(key).isNotNull() & F.col(column).isNotNull())
        .groupBy(key, F.col(column).cast("double").alias("_v"))
        .agg(*[F.sum(w).cast("bigint").alias(f"_n{i}") for i, w in enumerate(weights.values())])
    )
    totals = counts.groupBy(key).agg(F.count(F.lit(1)).alias("_values"), *[F.sum(f"_n{i}").alias(f"_total{i}") for i in at])
    large = totals.where(F.col("_values") > 4 * buckets).select(key)
    cuts = F.percentile_approx("_v", [i / buckets for i in range(1, buckets)], 10 * buckets)
    cuts = counts.join(large, key, "left_semi").groupBy(key).agg(cuts.alias("_cuts"))
    bucket = F.when(F.col("_cuts").isNull(), 0).otherwise(F.size(F.filter("_cuts", lambda cut: cut < F.col("_v"))))
    ranked = counts.join(totals, key).join(cuts, key, "left").withColumn("_b", bucket).drop("_cuts", "_values")
    # 0-based ranks of the two middle values (equal when the count is odd).
    low_ranks = [F.floor((F.col(f"_total{i}") - 1) / 2) for i in at]
    high_ranks = [F.floor(F.col(f"_total{i}") / 2) for i in at]
    per_bucket = ranked.groupBy(key, "_b", *[f"_total{i}" for i in at]).agg(*[F.sum(f"_n{i}").alias(f"_bn{i}") for i in at])
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumns({f"_before{i}": F.coalesce(F.sum(f"_bn{i}").over(earlier), F.lit(0)) for i in at})

    def holds(i: int, rank: Column) -> Column:
        return (F.col(f"_before{i}") <= rank) & (rank < F.col(f"_before{i}") + F.col(f"_bn{i}"))

    holds_any = reduce(Column.__or__, [holds(i, ranks[i]) for i in at for ranks in (low_ranks, high_ranks)])
    wanted = per_bucket.where(holds_any).select(key, "_b", *[f"_before{i}" for i in at])
    upto = Window.partitionBy(key, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = ranked.join(wanted, on=[key, "_b"], how="inner").withColumns(
        {f"_end{i}": F.col(f"_before{i}") + F.sum(f"_n{i}").over(upto) for i in at}
    )

    def value_at(i: int, rank: Column) -> Column:
        return F.max(F.when((F.col(f"_end{i}") - F.col(f"_n{i}") <= rank) & (rank < F.col(f"_end{i}")), F.col("_v")))

    picked = inside.groupBy(key, *[f"_total{i}" for i in at]).agg(
        *[value_at(i, low_ranks[i]).alias(f"_low{i}") for i in at], *[value_at(i, high_ranks[i]).alias(f"_high{i}") for i in at]
    )
    medians = [
        F.when(F.col(f"_total{i}") % 2 == 1, F.col(f"_low{i}")).otherwise(
            F.lit(0.5) * F.col(f"_low{i}") + F.lit(0.5) * F.col(f"_high{i}")
        ).alias(name)
        for i, name in enumerate(weights)
    ]
    return picked.select(key, *medians)
