"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.llm.tables import stored


def _towards_lowest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Re-link each node's neighbours to the lowest node it knows.

    With ``both_ways`` only higher neighbours move (a large star), else a node
    and its lower neighbours do (a small star); neither changes components.
    """
    if both_ways:
        links = links.select("node", "other").union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    lowest = links.groupBy("node").agg(F.min("other").alias("low")).select(
        F.col("node").alias("centre"), F.least("node", "low").alias("low")
    )
    joined = links.join(lowest, F.col("node") == F.col("centre"))
    if both_ways:
        moved = joined.where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    else:
        moved = joined.select(F.col("other").alias("node"), F.col("low").alias("other")).union(
            lowest.select(F.col("centre").alias("node"), F.col("low").alias("other"))
        )
    return moved.where("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node the lowest node of its component.

    Args:
        links: two orderable columns of the same type, one row per link; nulls,
            repeats and links of a node to itself are ignored.

    Returns:
        ``node`` and ``component``, one row per node other than the lowest of
        its component. Rounds of star contraction run as joins until nothing
        moves; each round's links are stored, never held on the driver.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "components"
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == state or not now[0]:
            return links.select("node", F.col("other").alias("component"))
        state = now
        links = stored(_towards_lowest(_towards_lowest(links, True), False), "components")
