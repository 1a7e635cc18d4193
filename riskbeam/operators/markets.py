"""Reports by market: where volume and losses come from, and whom default decisions flag wrongly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbeam.functions.expressions import nan_to_null
from riskbeam.operators.evaluation import DEFAULT_THRESHOLD

#: Trimmed from both ends of country and channel codes: ASCII white space and separators, next-line,
#: no-break and other Unicode spaces, line and paragraph separators.
CODE_SPACE = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def code(column: str) -> Column:
    """A delivered code without outer white space; blank is null."""
    return F.nullif(F.btrim(F.col(column), F.lit(CODE_SPACE)), F.lit(""))


def exposure_by_market(silver: DataFrame) -> DataFrame:
    """Silver transactions by country and channel, by each alone, and in total.

    Rows are first added up per customer in each market. The four scopes are
    made from these sums, per customer again, so distinct customers are plain
    counts and a country with most of the rows spreads over many tasks.
    """
    decimal_sum = lambda c: F.sum(F.col(c).cast("decimal(20,2)"))
    sums = ["transactions", "amount", "frauds", "fraud_known", "defaults", "default_known"]
    markets = silver.groupBy(F.upper(code("country")).alias("country"), F.lower(code("channel")).alias("channel"), "customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        decimal_sum("amount").alias("amount"),
        F.sum("fraud_flag").alias("frauds"),
        F.count("fraud_flag").alias("fraud_known"),
        F.sum("default_label").alias("defaults"),
        F.count("default_label").alias("default_known"),
    )
    none = F.lit(None).cast("string")
    scopes = [("country_channel", "country", "channel"), ("country", "country", None), ("channel", None, "channel"), ("total", None, None)]
    scope = F.array(
        *[
            F.struct(F.lit(name).alias("scope"), *[(F.col(c) if c else none).alias(to) for c, to in ((country, "country"), (channel, "channel"))])
            for name, country, channel in scopes
        ]
    )
    by_customer = (
        markets.select(F.explode(scope).alias("_scope"), "customer_id", *sums)
        .groupBy("_scope.scope", "_scope.country", "_scope.channel", "customer_id")
        .agg(*[F.sum(c).alias(c) for c in sums])
    )
    return by_customer.groupBy("scope", "country", "channel").agg(
        F.sum("transactions").alias("transactions"),
        F.count("customer_id").alias("customers"),
        F.sum("amount").cast("double").alias("total_amount"),
        F.try_divide(F.sum("frauds").cast("double"), F.sum("fraud_known")).alias("fraud_rate"),
        F.try_divide(F.sum("defaults").cast("double"), F.sum("default_known")).alias("default_rate"),
    )


def customer_groups(silver: DataFrame) -> DataFrame:
    """Each customer's age band (its median age rounded down to tens) and most frequent country.

    Countries tie to the first in text order; missing ones don't count.
    """
    ages = silver.groupBy("customer_id").agg((F.floor(F.median("age") / 10) * 10).cast("string").alias("age_band"))
    countries = silver.select("customer_id", F.upper(code("country")).alias("country")).where(F.col("country").isNotNull())
    countries = countries.groupBy("customer_id", "country").agg((-F.count(F.lit(1))).alias("_n"))
    usual = countries.groupBy("customer_id").agg(F.min(F.struct("_n", "country"))["country"].alias("country"))
    return ages.join(usual, "customer_id", "left")


def model_bias_report(effective: DataFrame, silver: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Default and error rates of each version's decisions, per age band and per country."""
    probability = nan_to_null("default_probability")
    scores = effective.where(probability.isNotNull() & F.col("observed_default").isNotNull()).select(
        "customer_id", "model_version", (probability >= threshold).cast("int").alias("flagged"), (F.col("observed_default") == 1).alias("defaulted")
    )
    groups = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in ("age_band", "country")]))
    rows = scores.join(customer_groups(silver), "customer_id", "left").select("model_version", "flagged", "defaulted", groups.alias("_group"))
    return rows.groupBy("model_version", "_group.attribute", "_group.group_value").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("defaulted").cast("int")).alias("default_rate"),
        F.avg("flagged").alias("flagged_rate"),
        F.avg(F.when(F.col("defaulted"), F.col("flagged"))).alias("true_positive_rate"),
        F.avg(F.when(~F.col("defaulted"), F.col("flagged"))).alias("false_positive_rate"),
    )
