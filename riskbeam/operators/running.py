"""Running totals over any number of rows without ordering them all in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.session import materialize


def running_totals(frame: DataFrame, group: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_upto``: its total over the group's rows up to this one in ``order``.

    Spark cuts the rows into ranges of about equal size by sampling, so uneven
    values don't crowd one task. Each range adds up its own rows, and a small
    table of totals per range gives what comes before. ``group`` is never
    null, and each value of ``order`` occurs once per group.
    """
    ranges = frame.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id())
    ranges = materialize(frame.sparkSession, ranges)  # a row's range must not change when read again
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy(group, "_range").agg(*[F.sum(c).alias(c) for c in columns])
    before = totals.select(group, "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in columns])
    within = Window.partitionBy(group, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = {f"{c}_upto": F.col(f"_before_{c}") + F.sum(c).over(within) for c in columns}
    return ranges.join(before, [group, "_range"]).withColumns(upto).select(*frame.columns, *upto)
