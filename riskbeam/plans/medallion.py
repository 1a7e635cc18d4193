"""Bronze, Silver and Gold as written tables, and versioned score publication.

Each layer is written and the next layer reads what was just written, so a
layer's table is the exact input of the next and a failure part-way leaves
earlier layers readable. Reading the written layer also cuts the lineage:
Gold does not recompute Silver from the raw feed.

Nothing here deletes earlier output. A layer is one table at a fixed location,
and writing it again adds a snapshot that replaces the last one for readers
(see :mod:`riskbeam.sources.snapshots`). Score versions are an append-only log
in which the newest publication of a version is the current one.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskbeam.functions.expressions import parse_event_time
from riskbeam.operators import gold, serving, silver
from riskbeam.session import job_dir
from riskbeam.sources import jdbc
from riskbeam.sources.snapshots import Replaced, replace_table
from riskbeam.sources.tables import FEED_SCHEMA


def write_layer(frame: DataFrame, path: str) -> DataFrame:
    """Write one layer as Parquet to a new location and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def gold_of(silver_rows: DataFrame) -> DataFrame:
    """Gold of Silver rows that aren't stored yet.

    Gold reads its input more than once, so the columns it needs are written
    to the shared folder first. The others, event times among them, are
    neither shuffled nor parsed.
    """
    return gold.gold_aggregate(write_layer(silver_rows.select(*gold.GOLD_INPUTS), job_dir(silver_rows.sparkSession, "gold_inputs")))


def medallion_run(spark: SparkSession, feed: DataFrame, feed_files: DataFrame, out_dir: str) -> DataFrame:
    """Write Bronze, Silver and Gold under ``out_dir``, replacing the layers there; one row per layer.

    Returns (layer, path, rows): where the layer's rows are stored and how
    many there are. Running again on the same feed gives the same rows.
    """
    layers = write_layers(feed, feed_files, out_dir)
    counts = [(layer, table.path, table.count) for layer, table in layers.items()]
    return spark.createDataFrame(counts, "layer string, path string, rows bigint")


def write_layers(
    feed: DataFrame, feed_files: DataFrame, out_dir: str, withdrawn: DataFrame | None = None
) -> dict[str, Replaced]:
    """Replace the tables ``bronze``, ``silver`` and ``gold``; each is made from the one just written.

    Lines of the files in ``withdrawn`` (``file_id``) stay in Bronze only.
    """
    bronze = replace_table(feed.select(*[f.name for f in FEED_SCHEMA.fields]), os.path.join(out_dir, "bronze"))
    lines = bronze.rows if withdrawn is None else bronze.rows.join(withdrawn, "file_id", "left_anti")
    silver_rows = replace_table(silver.silver_clean(lines, feed_files), os.path.join(out_dir, "silver"))
    gold_rows = replace_table(gold.gold_aggregate(silver_rows.rows), os.path.join(out_dir, "gold"))
    return {"bronze": bronze, "silver": silver_rows, "gold": gold_rows}


def retention_purge(spark: SparkSession, feed: DataFrame, feed_files: DataFrame, cutoff: str, out_dir: str) -> DataFrame:
    """Write the layers without transactions from before ``cutoff`` (UTC); one row per layer.

    A line expires with its own event time or with that of any other copy of
    its transaction. Lines without a readable time stay unless a copy has
    expired. Snapshots written before the purge may still hold expired rows;
    removing them is up to the operator.

    Returns (layer, rows_before, rows_after, earliest_event).
    """
    expired = F.coalesce(parse_event_time("event_ts") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    gone = feed.where(expired & F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    kept = feed.where(~expired).join(gone, "transaction_id", "left_anti")
    layers = write_layers(kept, feed_files, out_dir)
    silver_before = silver.silver_clean(feed, feed_files).agg(F.count(F.lit(1)), F.count_distinct("customer_id")).first()
    before = {"bronze": feed.count(), "silver": silver_before[0], "gold": silver_before[1]}
    earliest = {
        "bronze": layers["bronze"].rows.agg(F.min(parse_event_time("event_ts")).alias("earliest_event")),
        "silver": layers["silver"].rows.agg(F.min("event_ts").alias("earliest_event")),
    }
    earliest["gold"] = earliest["silver"]  # Gold's customers are those of Silver, all of whose rows have one
    reports = [
        earliest[layer].select(
            F.lit(layer).alias("layer"),
            F.lit(before[layer]).cast("bigint").alias("rows_before"),
            F.lit(table.count).cast("bigint").alias("rows_after"),
            "earliest_event",
        )
        for layer, table in layers.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def withdraw_files(feed: DataFrame, feed_files: DataFrame, withdrawn: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild Silver and Gold under ``out_dir`` without some files; one row per customer whose Gold row changes.

    Bronze keeps every line. Where a withdrawn file held the first copy of a
    transaction, the next copy counts instead. Withdrawing fewer files later
    puts the others back, as each run starts from the whole feed.

    Args:
        withdrawn: ``file_id`` of the files to leave out.

    Returns:
        ``change`` ('removed', 'added' or 'changed') and transactions, amount
        and risk score before and after, null on the side without the customer.
    """
    after = write_layers(feed, feed_files, out_dir, withdrawn)["gold"].rows
    before = gold_of(silver.silver_clean(feed, feed_files))
    figures = [c for c in before.columns if c != "customer_id"]
    both = before.withColumn("_there", F.lit(True)).alias("before").join(
        after.withColumn("_there", F.lit(True)).alias("after"), "customer_id", "full_outer"
    )
    return both.select(
        "customer_id",
        F.when(F.col("after._there").isNull(), "removed")
        .when(F.col("before._there").isNull(), "added")
        .when(reduce(Column.__or__, [_differs(f"before.{c}", f"after.{c}") for c in figures]), "changed")
        .alias("change"),
        *[
            F.col(f"{side}.{column}").alias(f"{name}_{side}")
            for name, column in [("transactions", "transaction_count"), ("amount", "total_amount"), ("risk_score", "risk_score")]
            for side in ("before", "after")
        ],
    ).where(F.col("change").isNotNull())


def _differs(before: str, after: str) -> Column:
    """True unless both are null or equal but for rounding in the last digits."""
    a, b = F.col(before).cast("double"), F.col(after).cast("double")
    close = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b), F.lit(1.0))
    return ~(a.eqNullSafe(b) | F.coalesce(close, F.lit(False)))


def publish_scores(
    spark: SparkSession,
    gold_rows: DataFrame,
    segments: DataFrame,
    model_version: str,
    scored_at: str,
    out_dir: str,
    serving_url: str | None = None,
    serving_properties: dict[str, str] | None = None,
) -> DataFrame:
    """Publish one version of scores; returns the published rows of that version.

    The versioned table under ``out_dir`` is partitioned by model_version and
    only ever appended to. Every publication is recorded in a small table of
    its own once its rows are written, and a version reads as its newest
    publication, so publishing a version again replaces only that version for
    readers, also when all its rows are rejected.
    Rows breaking the serving rules go to a rejects table with their reasons.
    When a JDBC URL is given, the version is also loaded into the serving
    table by truncate-and-insert, which keeps the table definition.
    """
    rows = serving.serving_input(gold_rows, model_version, scored_at, segments)
    published, rejects = serving.split_publishable(rows)
    publication = uuid.uuid4().hex
    rejects.select("*", F.lit(model_version).alias("model_version"), *_stamp(publication)).write.mode("append").partitionBy(
        "model_version"
    ).parquet(os.path.join(out_dir, "score_rejects"))
    publish_version(published, model_version, out_dir, publication)
    stored = current_versions(spark, out_dir, published.schema).where(F.col("model_version") == model_version)
    if serving_url:
        jdbc.write_table(stored, serving_url, properties=serving_properties, keep_definition=True)
    return stored


def _stamp(publication: str) -> list[Column]:
    return [F.lit(publication).alias("publication"), F.current_timestamp().alias("published_at")]


def publish_version(rows: DataFrame, model_version: str, out_dir: str, publication: str) -> None:
    """Add one version's rows to the versioned table, then the record that makes them current.

    Until the record is written, readers see the version's earlier rows.
    """
    versions_path = os.path.join(out_dir, "score_versions")
    rows.select("*", *_stamp(publication)).write.mode("append").partitionBy("model_version").parquet(versions_path)
    record = rows.sparkSession.range(1).select(F.lit(model_version).alias("model_version"), *_stamp(publication))
    record.write.mode("append").parquet(os.path.join(out_dir, "publications"))


def current_versions(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """Each published version's rows from its newest publication.

    The declared schema keeps version labels text, also those that look like numbers.
    """
    log = spark.read.schema(StructType([*schema.fields, StructField("publication", StringType())])).parquet(
        os.path.join(out_dir, "score_versions")
    )
    publications = spark.read.parquet(os.path.join(out_dir, "publications"))
    newest = publications.groupBy("model_version").agg(F.max_by("publication", "published_at").alias("publication"))
    return log.join(newest, on=["model_version", "publication"], how="left_semi").select(*schema.names)
