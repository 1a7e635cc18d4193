"""Declared schemas and readers for the input tables.

The raw feed is always read with its declared schema, never an inferred one,
so a malformed or evolving file cannot silently change column types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw transaction feed as delivered, one row per delivered line.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("age", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("velocity_24h", T.LongType()),
        T.StructField("late_payments", T.LongType()),
        T.StructField("balance_ratio", T.DoubleType()),
        T.StructField("fraud_flag", T.LongType()),
        T.StructField("default_label", T.LongType()),
        T.StructField("event_ts", T.StringType()),
        T.StructField("memo", T.StringType()),
    ]
)

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Transaction columns carried into Silver, in order.
TRANSACTION_COLUMNS = [
    "transaction_id",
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

# Manifest of delivered files, one row per delivery.
FEED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("schema_version", T.IntegerType()),
    ]
)

# Log of every publication of a customer's scores.
SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("default_probability", T.DoubleType()),
        T.StructField("segment_id", T.IntegerType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("observed_default", T.LongType()),
    ]
)

# Stored k-means models, one row per (model_version, segment_id, feature).
SEGMENT_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("segment_id", T.IntegerType()),
        T.StructField("feature_position", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("center", T.DoubleType()),
        T.StructField("feature_mean", T.DoubleType()),
        T.StructField("feature_std", T.DoubleType()),
        T.StructField("fitted_at", T.TimestampType()),
    ]
)

APPROVAL_THRESHOLDS_SCHEMA = T.StructType(
    [
        T.StructField("model_family", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("effective_from", T.DateType()),
    ]
)

COLUMN_CONTRACT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
        T.StructField("precision", T.IntegerType()),
        T.StructField("scale", T.IntegerType()),
        T.StructField("max_length", T.IntegerType()),
    ]
)

SCHEMAS = {
    "txn_feed": FEED_SCHEMA,
    "feed_files": FEED_FILES_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
    "segment_models": SEGMENT_MODELS_SCHEMA,
    "approval_thresholds": APPROVAL_THRESHOLDS_SCHEMA,
    "column_contract": COLUMN_CONTRACT_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; known tables use their declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw transaction feed with its declared 16-column schema."""
    return read_table(spark, tables_dir, "txn_feed")


def read_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of delivered feed files."""
    return read_table(spark, tables_dir, "feed_files")


def read_score_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every publication of customer scores."""
    return read_table(spark, tables_dir, "score_log")
