"""Mix document sources to target weights by repeating and thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbeam.llm.tables import stored


def word_count(text: Column | str) -> Column:
    """Words of a text, separated by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, most_repeats: float = 3.0) -> DataFrame:
    """Share the sum of all sizes out over the sources by weight.

    Args:
        sources: ``source``, ``source_size`` and ``weight``, one row per source.
        most_repeats: a target never exceeds this many times its source's size;
            what is above goes to the other sources by weight.

    Returns:
        The rows with ``target`` added. Only totals reach the driver: each round
        fixes the sources that are full and raises the level of the others.
    """
    full = F.col("source_size") * F.lit(most_repeats)
    level, before = 0.0, None
    while True:
        is_full = F.lit(level) * F.col("weight") >= full
        n, fixed, weight, total = sources.agg(
            F.count(F.when(is_full, True)),
            F.coalesce(F.sum(F.when(is_full, full)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight").cast("double"))), F.lit(0.0)),
            F.coalesce(F.sum("source_size"), F.lit(0)),
        ).first()
        if n == before or not weight:
            return sources.withColumn("target", F.least(F.lit(level) * F.col("weight"), full))
        before, level = n, (total - fixed) / weight


def _draw(row: Column, seed: Column) -> Column:
    """A number from 0 to below 1, from a hash of the row's own hash and the seed."""
    return F.shiftrightunsigned(F.xxhash64(seed, row), 11) / F.lit(2.0**53)


def mix_sources(documents: DataFrame, weights: DataFrame, most_repeats: float = 3.0, seeds: int = 32) -> DataFrame:
    """Say how often the mix takes each document so that sources meet their targets.

    A source's repetition rate is its target over its size in words. Each of its
    documents is taken floor(rate) times, and once more with a probability of
    the rest, drawn from a hash of its id, its text and a seed. Of ``seeds``
    seeds, each source gets the one whose draws bring it nearest to its target.
    Reruns agree, and equal rows are drawn alike.

    Args:
        documents: at least ``doc_id``, ``text`` and ``source``; a null source
            is a source of its own, a null text has no words.
        weights: ``source`` and ``weight``, one row per source. Sources without
            a row weigh nothing and are not taken.

    Returns:
        The documents with ``size``, ``source_size``, ``target`` and ``copies``
        added, replacing columns of these names.
    """
    row = F.xxhash64("doc_id", "text")
    sizes = stored(documents.select(F.col("source").alias("from"), word_count("text").alias("words"), row.alias("row")), "sizes")
    totals = sizes.groupBy("from").agg(F.sum("words").alias("source_size"))
    weights = weights.select(F.col("source").alias("of"), "weight")
    sources = stored(
        totals.join(weights, F.col("from").eqNullSafe(F.col("of")), "left").select(
            "from", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")
        ),
        "source-sizes",
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = source_targets(sources, most_repeats).select(
        F.col("from").alias("of"), "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part")
    )
    errors = [
        F.abs(F.sum(F.col("words") * ((_draw(F.col("row"), F.lit(i)) < F.col("part")).cast("double") - F.col("part"))))
        for i in range(seeds)
    ]
    nearest = F.array_min(F.array(*(F.struct(e.alias("error"), F.lit(i).alias("seed")) for i, e in enumerate(errors))))
    mixes = (
        sizes.join(rates, F.col("from").eqNullSafe(F.col("of")))
        .groupBy("of", "source_size", "target", "whole", "part")
        .agg(nearest["seed"].alias("seed"))
        .select(F.col("of").alias("_of"), F.struct("source_size", "target", "whole", "part", "seed").alias("_mix"))
    )
    mixes = stored(mixes, "source-mixes")  # of known size, so few sources are broadcast and no text is shuffled
    extra = (_draw(row, F.col("_mix.seed")) < F.col("_mix.part")).cast("long")
    return (
        documents.join(mixes, F.col("source").eqNullSafe(F.col("_of")))
        .withColumns({"size": word_count("text"), "copies": F.col("_mix.whole") + extra})
        .withColumns({"source_size": F.col("_mix.source_size"), "target": F.col("_mix.target")})
        .drop("_of", "_mix")
    )


def repeated(documents: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row as many times as ``copies`` says, without that column."""
    return documents.withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.col(copies).cast("int")))).drop(copies)
