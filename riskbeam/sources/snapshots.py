"""Tables that can be replaced at their location without deleting anything.

A table is a folder of numbered snapshots. A snapshot counts once Spark has
marked it complete, and the newest complete one is the table, so readers see
the old rows or the new ones and never a part. Writing the rows that the table
already has keeps its newest snapshot, so a repeated job names the same files.
Superseded snapshots stay until an operator removes them.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _numbers(spark: SparkSession, table_root: str, part: str = "snapshots", complete: bool = False) -> list[int]:
    """Numbers of the folders in a part of the table, of all or only of those written completely."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(table_root, part, "*", *["_SUCCESS"] * complete))
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [int((f.getPath().getParent() if complete else f.getPath()).getName()) for f in found]


def newest_snapshot(spark: SparkSession, table_root: str) -> int:
    """Number of the newest complete snapshot, 0 before the first."""
    return max(_numbers(spark, table_root, complete=True), default=0)


def snapshot_path(table_root: str, number: int) -> str:
    return os.path.join(table_root, "snapshots", f"{number:012d}")


def read_snapshot(spark: SparkSession, table_root: str, schema: StructType | None = None) -> DataFrame | None:
    """Rows of the table, or None before it was first written."""
    newest = newest_snapshot(spark, table_root)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(snapshot_path(table_root, newest)) if newest else None


class Replaced(NamedTuple):
    """The table's rows as read back, where they are stored, and how many there are."""

    rows: DataFrame
    path: str
    count: int


def replace_table(frame: DataFrame, table_root: str) -> Replaced:
    """Make ``frame`` the table's rows.

    What was written is read back once, to count it and add up row hashes. If both
    agree with the table's present rows, the copy just written is removed again.
    An unfinished snapshot of an interrupted run is passed over. ``frame`` may
    read the table itself.
    """
    spark = frame.sparkSession
    newest, number = newest_snapshot(spark, table_root), max(_numbers(spark, table_root), default=0) + 1
    path = snapshot_path(table_root, number)
    content_of = lambda number: os.path.join(table_root, "contents", str(number))
    frame.write.mode("error").parquet(path)
    rows = spark.read.schema(frame.schema).parquet(path)
    hashes = F.sum(F.xxhash64(*frame.columns).cast("decimal(38,0)")).cast("string")
    content = *rows.agg(F.count(F.lit(1)), F.coalesce(hashes, F.lit("0"))).first(), frame.schema.simpleString()
    if newest in _numbers(spark, table_root, "contents", complete=True):
        if tuple(spark.read.parquet(content_of(newest)).first()) == content:
            written = spark._jvm.org.apache.hadoop.fs.Path(path)
            written.getFileSystem(spark._jsc.hadoopConfiguration()).delete(written, True)
            path = snapshot_path(table_root, newest)
            return Replaced(spark.read.schema(frame.schema).parquet(path), path, content[0])
    record = spark.createDataFrame([content], "count long, hashes string, columns string")
    record.coalesce(1).write.mode("error").parquet(content_of(number))
    return Replaced(rows, path, content[0])
