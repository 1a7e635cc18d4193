"""Stored intermediate tables and gapless numbering, shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.session import job_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet below the shared checkpoint folder and read it back.

    Later reads start from these files, so work done before is never repeated,
    also when an executor is lost.
    """
    spark = frame.sparkSession
    path = job_dir(spark, name)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def numbered(
    frame: DataFrame, order: Sequence[Column], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``name``: each row's gapless position from 0 in ``order``, per ``within`` group.

    Rows are sorted in ranges, so a group of any size spreads over many tasks;
    only row counts per range and group are added up, never rows.
    """
    ordered = stored(
        frame.orderBy(*within, *order).withColumn("_at", F.monotonically_increasing_id()), "numbered"
    ).withColumns({"_range": F.shiftright("_at", 33), "_row": F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))})
    groups = [F.col(c).alias(f"_in_{i}") for i, c in enumerate(within)]
    keys = [f"_in_{i}" for i in range(len(within))]
    counts = ordered.groupBy(F.col("_range").alias("_of"), *groups).agg(
        F.count("*").alias("_rows"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy(*keys).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.withColumn("_shift", F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first"))
    match = F.col("_range") == F.col("_of")
    for column, key in zip(within, keys):
        match = match & F.col(column).eqNullSafe(F.col(key))
    return (
        ordered.join(shifts, match)
        .withColumn(name, F.col("_row") + F.col("_shift"))
        .select(*frame.columns, name)
    )
