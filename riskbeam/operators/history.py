"""What was known when: features at scoring time, corrected amounts, and where figures come from.

All three start from Silver rows that still carry the file that delivered
them (see :func:`riskbeam.operators.silver.silver_with_files`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.functions.expressions import clip_lower, nan_to_null
from riskbeam.operators.features import FEATURES
from riskbeam.operators.gold import gold_partials, merge_partials, rates_from_partials
from riskbeam.operators.medians import weighted_medians
from riskbeam.operators.silver import SILVER_COLUMNS
from riskbeam.session import materialize
from riskbeam.streaming.landing import first_deliveries


def point_in_time_training_set(silver: DataFrame, effective: DataFrame) -> DataFrame:
    """Each score with a known outcome and the customer's features as known when it was published.

    A Silver row is known from its file's arrival on. A customer's scores cut
    time into steps; each row is added to the step in which it became known,
    and only these sums are added up over the earlier steps of a score. Rows
    are therefore never copied per score, also not those of an account with a
    large share of them. Medians count, in one pass, the rows known at the
    first, second, ... score of each customer.

    Args:
        silver: Silver rows with ``arrived_at``; null means never known.
        effective: one score per customer and version.
    """
    scores = effective.where(F.col("observed_default").isNotNull())
    times = scores.groupBy("customer_id").agg(F.sort_array(F.collect_set("scored_at")).alias("_times"))
    scores = scores.join(times, "customer_id").withColumn("_score", F.array_position("_times", F.col("scored_at")))
    steps = scores.agg(F.max("_score")).first()[0] or 1
    step = F.size(F.filter("_times", lambda time: time < F.col("arrived_at"))) + 1
    known = silver.where(F.col("arrived_at").isNotNull()).join(times, "customer_id").withColumn("_step", step)
    known = materialize(
        silver.sparkSession, known.where(F.col("_step") <= F.size("_times")).select(*SILVER_COLUMNS, "_step")
    )
    by_score = ["customer_id", "_score"]
    partials = scores.select(*by_score).distinct().join(gold_partials(known, by=["customer_id", "_step"]), "customer_id")
    sums = merge_partials(partials.where(F.col("_step") <= F.col("_score")).drop("_step"), by_score)
    rows = scores.join(rates_from_partials(sums, by_score), by_score, "left")
    for measure in ("income", "age"):
        names = [f"_{measure}{i}" for i in range(1, steps + 1)]
        counted = {name: (F.col("_step") <= i).cast("int") for i, name in enumerate(names, start=1)}
        medians = weighted_medians(known, "customer_id", measure, counted)
        medians = medians.select("customer_id", F.array(*names).alias(f"_{measure}s"))
        rows = rows.join(medians, "customer_id", "left").withColumn(measure, F.get(f"_{measure}s", F.col("_score") - 1))
    return rows.select(
        "customer_id",
        "model_version",
        "scored_at",
        F.col("observed_default").alias("label"),
        *[F.coalesce(F.col(f), F.lit(0)).alias(f) for f in FEATURES],
    )


def restate_corrections(feed: DataFrame, feed_files: DataFrame, silver: DataFrame) -> DataFrame:
    """Customers whose total changes when each transaction's last valid amount replaces the first.

    A later copy corrects a transaction when its amount is a number. Copies in
    replayed or unknown files don't count, so a replay undoes no correction.
    """
    landed = feed.join(first_deliveries(feed_files), "file_id").where(
        F.col("transaction_id").isNotNull() & nan_to_null("amount").isNotNull()
    )
    latest = Window.partitionBy("transaction_id").orderBy(F.desc("arrived_at"), F.desc("file_id"), F.desc("line_no"))
    last = landed.withColumn("_last", F.row_number().over(latest)).where(F.col("_last") == 1)
    last = last.select("transaction_id", clip_lower("amount", 0.0).alias("_corrected"))
    corrected = F.coalesce("_corrected", "amount")
    exact_sum = lambda c: F.sum(c.cast("decimal(20,2)")).cast("double")
    totals = silver.join(last, "transaction_id", "left").groupBy("customer_id").agg(
        F.count_if(corrected != F.col("amount")).alias("corrected_transactions"),
        exact_sum(F.col("amount")).alias("first_seen_total"),
        exact_sum(corrected).alias("restated_total"),
    )
    return totals.where(F.col("corrected_transactions") > 0)


def score_lineage(silver: DataFrame, feed_files: DataFrame) -> DataFrame:
    """The delivered files behind each customer's Gold row, with the rows and amount each gave."""
    parts = silver.groupBy("customer_id", "file_id").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.sum(F.col("amount").cast("decimal(20,2)")).cast("double").alias("amount"),
    )
    files = feed_files.select("file_id", "source_system", "file_name", "arrived_at")
    return parts.join(files, "file_id", "left").select(
        "customer_id", "file_id", "source_system", "file_name", "arrived_at", "silver_rows", "amount"
    )
