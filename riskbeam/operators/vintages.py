"""How soon customers default after their first transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DAY = 86_400_000_000  # microseconds


def default_vintages(silver: DataFrame) -> DataFrame:
    """Share of customers still without a default, by starting month and days since the start.

    A customer counts until it defaults or until the latest event of all, so
    recent starters don't look safer than they are (a Kaplan-Meier estimate).
    Only days with a default have a row. After one aggregation by customer, the
    rest works on one row per month and day. Silver is read twice.
    """
    events = silver.where(F.col("event_ts").isNotNull())
    end = events.agg(F.max(F.unix_micros("event_ts"))).first()[0]
    customers = events.groupBy("customer_id").agg(
        F.min("event_ts").alias("start"),
        F.min(F.when(F.col("default_label") == 1, F.col("event_ts"))).alias("default_at"),
    )
    observed = F.coalesce(F.unix_micros("default_at"), F.lit(end).cast("bigint")) - F.unix_micros("start")
    last_days = customers.select(
        F.trunc("start", "month").alias("cohort"),
        F.floor(observed / DAY).cast("int").alias("day"),
        F.col("default_at").isNotNull().cast("bigint").alias("defaulted"),
    )
    days = last_days.groupBy("cohort", "day").agg(F.count(F.lit(1)).alias("customers"), F.sum("defaulted").alias("defaults"))
    at_risk = F.sum("customers").over(Window.partitionBy("cohort").orderBy(F.desc("day")))
    surviving = F.product(1 - F.col("defaults") / F.col("at_risk")).over(Window.partitionBy("cohort").orderBy("day"))
    return (
        days.withColumn("at_risk", at_risk)
        .withColumn("surviving", surviving)
        .where(F.col("defaults") > 0)
        .select("cohort", "day", "at_risk", "defaults", "surviving")
    )
