"""Bronze to Silver: delivery order, first-seen deduplication and cleaning.

Silver keeps the first delivered copy of each transaction, then drops rows
without a customer or an amount, parses the event time and derives two
features. The order matters: a first copy that is incomplete is dropped and
is *not* replaced by a later, complete copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.functions.expressions import (
    arrival_order,
    clip_lower,
    clip_upper,
    nan_to_null,
    parse_event_time,
)
from riskbeam.sources.tables import FEED_COLUMNS, TRANSACTION_COLUMNS

SILVER_COLUMNS = TRANSACTION_COLUMNS + ["amount_to_income", "risk_velocity_interaction"]
DOUBLE_COLUMNS = ["amount", "income", "balance_ratio"]


def with_arrival(feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Attach each line's file arrival time; lines of unknown files get null.

    The manifest has one row per file, far fewer than feed lines, so the
    planner broadcasts it when its size statistics allow and shuffles
    otherwise.
    """
    manifest = feed_files.select("file_id", "arrived_at")
    return feed.join(manifest, on="file_id", how="left")


def dedup_first_seen(feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Keep the first delivered row of each transaction_id, columns unchanged.

    Rows with a null transaction_id form one id. ``row_number() == 1`` lets
    Spark insert a partial group limit before the shuffle, so even a very
    large group (such as the null id) sends at most one row per map task.
    """
    first = Window.partitionBy("transaction_id").orderBy(*arrival_order())
    return (
        with_arrival(feed, feed_files)
        .withColumn("_first", F.row_number().over(first))
        .where(F.col("_first") == 1)
        .select(*FEED_COLUMNS)
    )


def clean_first_copies(first_rows: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Silver cleaning of rows that already won deduplication; ``also`` names further columns to keep."""
    rows = first_rows.withColumns({c: nan_to_null(c) for c in DOUBLE_COLUMNS})
    rows = rows.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull())
    amount = clip_lower("amount", 0.0)
    velocity = clip_lower("velocity_24h", 0)
    income_floor = clip_lower("income", 1.0)
    return rows.withColumns(
        {
            "event_ts": parse_event_time("event_ts"),
            "amount": amount,
            "velocity_24h": velocity,
            "amount_to_income": clip_upper(amount / income_floor, 10.0),
            "risk_velocity_interaction": velocity * (F.lit(1.0) + F.col("balance_ratio")),
        }
    ).select(*SILVER_COLUMNS, *also)


def silver_clean(feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Clean the raw feed into Silver, one row per surviving first copy."""
    return clean_first_copies(dedup_first_seen(feed, feed_files))


def silver_with_files(feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Silver rows with the ``file_id`` that delivered them and its ``arrived_at``, null for unknown files."""
    return with_arrival(clean_first_copies(dedup_first_seen(feed, feed_files), also=["file_id"]), feed_files)


def quarantine_rejects(feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Every raw row that Silver drops, with the reason.

    'duplicate' when an earlier row has the same transaction_id, else
    'missing_customer', else 'missing_amount'. Silver rows plus these rows
    account for every delivered row. Duplicates are found as a multiset
    difference of all rows and first copies, which is a hash aggregation, so
    no single task has to hold one transaction's copies.
    """
    keys = ["file_id", "line_no", "transaction_id", "customer_id"]
    first = dedup_first_seen(feed, feed_files)
    duplicates = (
        feed.select(*keys).exceptAll(first.select(*keys)).withColumn("reason", F.lit("duplicate"))
    )
    incomplete = first.select(
        *keys,
        F.when(F.col("customer_id").isNull(), F.lit("missing_customer"))
        .when(nan_to_null("amount").isNull(), F.lit("missing_amount"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    return duplicates.unionByName(incomplete)


def bronze_preview(feed: DataFrame, feed_files: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` delivered lines with their 1-based position.

    The sort is a top-k (each task keeps its best rows), not a full sort.
    """
    head = with_arrival(feed, feed_files).orderBy(*arrival_order()).limit(rows)
    position = Window.orderBy(*arrival_order())
    return head.select(F.row_number().over(position).alias("position"), *FEED_COLUMNS)


def append_batch(feed: DataFrame, feed_files: DataFrame, cutoff: str = "2026-02-15 00:00:00") -> DataFrame:
    """Union of an earlier and a later delivery batch with a global sequence.

    Batch 1 holds lines of files that arrived before ``cutoff``; batch 2 the
    rest, including lines of unknown files. ``seq`` numbers lines over the
    union in delivery order: the line's rank inside its file plus the lines
    of all earlier files. That file offset is a two-level running sum: files
    are grouped into ranges by batch and arrival hour, each range gets the
    lines of all earlier ranges (a running sum over one row per range), and
    each file the lines of earlier files in its range (a running sum within
    the range). No step orders all files or all lines in one task.
    """
    rows = with_arrival(feed, feed_files).withColumn(
        "batch",
        F.when(F.col("arrived_at") < F.lit(cutoff).cast("timestamp"), F.lit(1)).otherwise(F.lit(2)),
    )
    # Lines of unknown files have no arrival time; their range sorts last.
    hour = F.coalesce(F.date_trunc("hour", F.col("arrived_at")), F.lit("9999-12-31 00:00:00").cast("timestamp"))
    files = (
        rows.groupBy("batch", "arrived_at", "file_id")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .withColumn("_hour", hour)
    )
    range_order = [F.col("batch").asc(), F.col("_hour").asc()]
    ranges = files.groupBy("batch", "_hour").agg(F.sum("_lines").alias("_range_lines"))
    ranges = ranges.withColumn(
        "_range_offset",
        F.coalesce(
            F.sum("_range_lines").over(Window.orderBy(*range_order).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_range_lines")
    in_range = (
        Window.partitionBy("batch", "_hour")
        .orderBy(F.col("arrived_at").asc_nulls_last(), F.col("file_id").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    files = files.withColumn("_file_offset", F.coalesce(F.sum("_lines").over(in_range), F.lit(0)))
    offsets = files.join(ranges, on=["batch", "_hour"], how="inner").select(
        "file_id", (F.col("_range_offset") + F.col("_file_offset")).alias("_offset")
    )
    in_file = Window.partitionBy("file_id").orderBy("line_no")
    return (
        rows.withColumn("_rank", F.row_number().over(in_file))
        .join(offsets, on="file_id")
        .select(
            "batch",
            (F.col("_offset") + F.col("_rank")).cast("bigint").alias("seq"),
            *FEED_COLUMNS,
        )
    )
