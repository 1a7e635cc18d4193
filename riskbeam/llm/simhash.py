"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Fingerprints at most ``distance`` bits apart agree on at least two of
``distance + 2`` blocks of bits, so only fingerprints that share such a pair of
blocks meet. Among those, the Hamming distances to a fixed set of reference
fingerprints (pivots) are computed once per fingerprint: two fingerprints whose
distances to any pivot differ by more than ``distance`` cannot be near, by the
triangle inequality, and only the others are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskbeam.llm.components import connected_components
from riskbeam.llm.tables import stored

#: Fingerprints compared at once; larger groups are split into parts of this size that meet in pairs.
PART = 4096
PIVOTS = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
#: The bits of every byte value, lowest first.
BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


def fingerprint(text: str | None, words: int = 3) -> int:
    """The 64-bit SimHash of a text's shingles of ``words`` words.

    A bit is set if it is set in over half of the shingles' hashes. A shorter
    text is one shingle; a text without words, or null, gives 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size))))
    n = len(tokens) - size + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    values = hashes.astype("<u8").view(np.uint8).reshape(n, 8) + 256 * np.arange(8)
    ones = np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ BITS
    return int.from_bytes(np.packbits(2 * ones > n, axis=1, bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column | str, words: int = 3) -> Column:
    """Each text's fingerprint as a signed long."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return signed(text)


def near_links(fingerprints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints connected by steps of at most ``distance`` bits.

    Each link starts at the first fingerprint of its connected set, so a set of
    n gives n - 1 links rather than its pairs.
    """
    links = []
    left, table = fingerprints, np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    while len(left) > 1:
        root, queue = left[0], [(left[0], table[0])]
        left, table = left[1:], table[1:]
        while queue and len(left):
            value, to_pivots = queue.pop()
            near = np.flatnonzero(np.abs(table - to_pivots).max(axis=1) <= distance)
            near = near[np.bitwise_count(left[near] ^ value) <= distance]
            if len(near):
                links += [(root, x) for x in left[near]]
                queue += zip(left[near], table[near])
                keep = np.ones(len(left), bool)
                keep[near] = False
                left, table = left[keep], table[keep]
    return links


def _links_of_groups(distance: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [
                pair
                for group in batch.column(0)
                for pair in near_links(group.values.to_numpy(zero_copy_only=False).view(np.uint64), distance)
            ]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return link


def fingerprint_links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints within ``distance`` bits.

    Args:
        fingerprints: one long column, each value once.
    """
    fingerprints = fingerprints.toDF("fingerprint")
    edges = np.linspace(0, 64, distance + 3).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]
    keyed = fingerprints.select(
        "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("blocks", "bits"),
    )
    shared = keyed.groupBy("blocks", "bits").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART).cast("int")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    groups = (
        keyed.join(shared, ["blocks", "bits"])
        .withColumn("parts", parts)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("blocks", "bits", F.least("part", "other"), F.greatest("part", "other"))
        .agg(F.collect_list("fingerprint").alias("group"))
        .select("group")
    )
    return groups.mapInArrow(_links_of_groups(distance), "a long, b long")


def near_duplicate_groups(documents: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Args:
        documents: at least ``doc_id`` and ``text``. A null or empty text has
            fingerprint 0; null ids are grouped but never name a group.

    Returns:
        ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the
        smallest id of the group, one row for each input row.
    """
    printed = stored(documents.select("doc_id", fingerprint_column("text", words).alias("fingerprint")), "fingerprints")
    return printed.join(_groups(printed, distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def _groups(printed: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint's group and the smallest ``doc_id`` in it."""
    classes = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    nodes = connected_components(fingerprint_links(classes.select("fingerprint"), distance))
    placed = classes.join(nodes, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return placed.join(smallest, "component").select("fingerprint", "component", "component_id")


def one_of_each_group(documents: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Keep one row of each group of near duplicates: the smallest ``doc_id``'s.

    Among rows with the same id, or a group without ids, the row read first
    stays. All columns are returned as they were.
    """
    rows = stored(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct("*").alias("document"),
            fingerprint_column("text", words).alias("fingerprint"),
        ),
        "fingerprinted-documents",
    )
    printed = rows.select("row", F.col("document.doc_id").alias("doc_id"), "fingerprint")
    kept = (
        printed.join(_groups(printed, distance), "fingerprint")
        .groupBy("component")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("best"))
        .select(F.col("best.row").alias("row"))
    )
    return rows.join(kept, "row", "left_semi").select("document.*")
