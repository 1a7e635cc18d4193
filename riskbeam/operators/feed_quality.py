"""Checks on the raw feed and its manifest, and per-layer quality figures.

Every check is a grouped aggregation with map-side combining, so each
reports on the whole feed without pulling a group's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.functions.expressions import parse_event_time

# Columns compared between copies of one transaction, in alphabetical order
# so that the reported field lists come out sorted.
COMPARED_COLUMNS = sorted(
    [
        "customer_id",
        "amount",
        "income",
        "age",
        "channel",
        "country",
        "velocity_24h",
        "late_payments",
        "balance_ratio",
        "fraud_flag",
        "default_label",
        "event_ts",
    ]
)

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_MINUTE = 60_000_000.0


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours, as a double with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_HOUR)


def minutes_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(MICROS_PER_MINUTE)


def duplicate_conflicts(feed: DataFrame) -> DataFrame:
    """Transaction ids whose delivered copies disagree, and on which fields.

    First the copies are collapsed to distinct versions (null equals null and
    NaN equals NaN in Spark grouping), then each id's versions are compared
    with min/max and null counts, all partial aggregates.
    """
    versions = (
        feed.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id", *COMPARED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )

    def differs(c: str) -> Column:
        values = F.col(c)
        mixed_nulls = (F.count(values) > 0) & (F.count(values) < F.count(F.lit(1)))
        return (F.min(values) != F.max(values)) | mixed_nulls

    per_id = versions.groupBy("transaction_id").agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        *[differs(c).alias(f"_d_{c}") for c in COMPARED_COLUMNS],
    )
    fields = F.array_compact(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in COMPARED_COLUMNS])
    )
    return per_id.where(F.col("versions") >= 2).select(
        "transaction_id", "copies", "versions", fields.alias("fields")
    )


def feed_reconciliation(feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Declared versus received line counts for every delivered file."""
    received = feed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("received_rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
    )
    manifest = feed_files.select("file_id", "source_system", "file_name", "declared_rows").withColumn(
        "_listed", F.lit(True)
    )
    joined = manifest.join(received, on="file_id", how="full_outer")
    received_rows = F.coalesce("received_rows", F.lit(0)).cast("bigint")
    distinct_lines = F.coalesce("distinct_lines", F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_listed").isNull(), F.lit("unknown_file"))
        .when(received_rows == 0, F.lit("missing"))
        .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when((distinct_lines == F.col("declared_rows")) & (received_rows == distinct_lines), F.lit("match"))
        .when(distinct_lines == F.col("declared_rows"), F.lit("repeated_lines"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "file_id",
        "source_system",
        "file_name",
        "declared_rows",
        received_rows.alias("received_rows"),
        distinct_lines.alias("distinct_lines"),
        status.alias("status"),
    )


def replayed_files(feed_files: DataFrame) -> DataFrame:
    """File names delivered more than once, with the spread of arrivals."""
    first = F.struct(F.col("arrived_at"), F.col("file_id"))
    return (
        feed_files.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min(first).getField("file_id").alias("first_file_id"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("deliveries") >= 2)
        .withColumn("replay_hours", hours_between(F.col("first_arrived_at"), F.col("last_arrived_at")))
    )


def late_arrivals(feed: DataFrame, feed_files: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per source and UTC event day: rows, rows later than the limit, largest lag."""
    rows = (
        feed.select("file_id", parse_event_time("event_ts").alias("event_time"))
        .where(F.col("event_time").isNotNull())
        .join(feed_files.select("file_id", "source_system", "arrived_at"), on="file_id", how="inner")
        .withColumn("_lag", hours_between(F.col("event_time"), F.col("arrived_at")))
    )
    return rows.groupBy("source_system", F.to_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_lag") > F.lit(float(late_after_hours))).alias("late_rows"),
        F.max("_lag").alias("max_lag_hours"),
    )


def customer_count_approx(feed: DataFrame, feed_files: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per source and overall.

    One pass with ``rollup``: each source's sketch and the overall sketch are
    built together and merged map-side; memory per group is fixed by
    ``relative_error``, not by the number of customers.
    """
    rows = feed.where(F.col("customer_id").isNotNull()).join(
        feed_files.select("file_id", "source_system"), on="file_id", how="left"
    )
    counted = rows.rollup("source_system").agg(
        F.grouping("source_system").alias("_total"),
        F.approx_count_distinct("customer_id", relative_error).alias("customers"),
    )
    return counted.select(
        F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("source_system")).alias("source_system"),
        F.col("customers").cast("bigint").alias("customers"),
    )


def label_prevalence(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """How rare fraud and default labels are per transaction and per customer."""

    def summary(frame: DataFrame, level: str, labels: dict[str, Column]) -> DataFrame:
        aggregates = [F.count(F.lit(1)).alias("_total")]
        for name, value in labels.items():
            aggregates += [
                F.count_if(value == 1).alias(f"_pos_{name}"),
                F.count_if(value.isNull()).alias(f"_unk_{name}"),
            ]
        counts = frame.agg(*aggregates)
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("label"),
                        F.col(f"_pos_{name}").alias("positives"),
                        F.col(f"_unk_{name}").alias("unknown"),
                    )
                    for name in labels
                ]
            )
        )
        return counts.select(F.col("_total").alias("total"), stacked.alias("_l")).select(
            F.lit(level).alias("level"),
            F.col("_l.label").alias("label"),
            "total",
            F.col("_l.positives").alias("positives"),
            F.col("_l.unknown").alias("unknown"),
        )

    fraud_customer = F.when(F.col("fraud_rate").isNull(), F.lit(None)).otherwise(
        (F.col("fraud_rate") > 0).cast("int")
    )
    both = summary(
        silver, "transaction", {"fraud_flag": F.col("fraud_flag"), "default_label": F.col("default_label")}
    ).unionByName(summary(gold, "customer", {"fraud_flag": fraud_customer, "default_label": F.col("default_label")}))
    known = F.col("total") - F.col("unknown")
    return both.withColumn("rate", F.try_divide(F.col("positives").cast("double"), F.nullif(known, F.lit(0))))


def layer_quality(bronze: DataFrame, silver: DataFrame, gold: DataFrame, as_of: str) -> DataFrame:
    """Rows, Silver retention and event freshness of one run of the layers.

    ``as_of`` is the instant freshness is measured at (UTC text). The Gold
    layer's latest event is that of the Silver rows it aggregates.
    """
    bronze_stats = bronze.agg(
        F.count(F.lit(1)).alias("rows"), F.max(parse_event_time("event_ts")).alias("latest_event")
    ).withColumn("layer", F.lit("bronze"))
    silver_stats = silver.agg(F.count(F.lit(1)).alias("rows"), F.max("event_ts").alias("latest_event")).withColumn(
        "layer", F.lit("silver")
    )
    gold_event = silver.where(F.col("customer_id").isNotNull()).agg(F.max("event_ts")).scalar()
    gold_stats = gold.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", gold_event.alias("latest_event"), F.lit("gold").alias("layer")
    )
    layers = bronze_stats.unionByName(silver_stats).unionByName(gold_stats)
    bronze_rows = Window.partitionBy()
    base = F.max(F.when(F.col("layer") == "bronze", F.col("rows"))).over(bronze_rows)
    as_of_ts = F.lit(as_of).cast("timestamp")
    return layers.select(
        "layer",
        "rows",
        F.try_divide(F.col("rows").cast("double"), F.nullif(base, F.lit(0))).alias("retention"),
        "latest_event",
        minutes_between(F.col("latest_event"), as_of_ts).alias("freshness_minutes"),
    )



DAY_MICROS = 86_400_000_000


def velocity_recheck(silver: DataFrame) -> DataFrame:
    """Recompute each transaction's 24-hour velocity from Silver event times.

    recomputed_velocity counts the customer's other Silver transactions with
    an event time in the 24 hours before this one (equal times excluded); it
    is set beside the delivered velocity_24h. Rows without a readable event
    time or customer are left out.

    A window per customer would put a customer holding a large share of all
    rows into one task. Instead the window runs per (customer, UTC event
    day): every row is a query in its own day and a reference in its own
    day and the next, so a day's partition holds at most two days of one
    customer's rows and the 24-hour look-back never leaves it.
    """
    timed = silver.where(F.col("event_ts").isNotNull() & F.col("customer_id").isNotNull()).select(
        "transaction_id",
        "customer_id",
        "event_ts",
        F.col("velocity_24h").alias("reported_velocity"),
        F.unix_micros("event_ts").alias("_t"),
        F.floor(F.unix_micros("event_ts") / F.lit(DAY_MICROS)).alias("_day"),
    )
    queries = timed.withColumn("_query", F.lit(True))
    references = timed.select(
        "transaction_id", "customer_id", "event_ts", "reported_velocity", "_t",
        (F.col("_day") + 1).alias("_day"),
    ).withColumn("_query", F.lit(False))
    both = queries.unionByName(timed.withColumn("_query", F.lit(False))).unionByName(references)
    look_back = (
        Window.partitionBy("customer_id", "_day").orderBy("_t").rangeBetween(-DAY_MICROS, -1)
    )
    counted = both.withColumn("_prior", F.count_if(~F.col("_query")).over(look_back))
    return counted.where(F.col("_query")).select(
        "transaction_id",
        "customer_id",
        "event_ts",
        "reported_velocity",
        F.col("_prior").alias("recomputed_velocity"),
        (F.col("reported_velocity") - F.col("_prior")).alias("difference"),
    )


def memo_by_schema_version(feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Lines with a memo, and memo lengths in characters, per source system and schema version."""
    files = feed_files.select("file_id", "source_system", "schema_version")
    return feed.select("file_id", F.length("memo").cast("bigint").alias("_chars")).join(files, "file_id", "left").groupBy(
        "source_system", "schema_version"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("_chars").alias("memo_lines"),
        F.avg("_chars").alias("avg_chars"),
        F.max("_chars").alias("max_chars"),
    )
