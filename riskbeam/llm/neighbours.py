"""Approximate nearest neighbours by NN-descent and greedy graph search.

The neighbour graph starts from nodes that share a random half-space cell or a
group drawn by hash, and improves in rounds: each node, its neighbours and those
that list it are compared with each other, so neighbours of neighbours meet. A query then walks
the graph from its own node, always expanding the best nodes found so far.
All comparisons use the original vectors in double precision, so that the order
among near copies is right as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbeam.llm.tables import stored

CELL, CELL_ROUNDS = 400, 6
LISTS = "node long, near array<long>, nearness array<double>"


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # else squares could overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Rounded to 14 places, so that noise of the arithmetic does not decide between equals."""
    return np.round(a @ b.T, 14)


def _best(ids: np.ndarray, nearness: np.ndarray, most: int) -> np.ndarray:
    """Where the nearest different ids are, nearest first."""
    order = np.lexsort((ids, -nearness))
    return order[np.sort(np.unique(ids[order], return_index=True)[1])[:most]]


def _lists(rows: list[tuple]) -> pa.RecordBatch:
    node, near, nearness = zip(*rows) if rows else ([], [], [])
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((node, near, nearness), types)], ["node", "near", "nearness"])


def _compare(most: int) -> Callable:
    """Within each group of nodes, list each node's nearest others that are no farther than its ``worst``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for group in batch["members"]:
                nodes, vectors, worst = (group.values.field(i) for i in range(3))
                by_id = np.argsort(nodes.to_numpy())  # a stable sort then puts the smaller id first among equals
                nodes, worst, unit = nodes.to_numpy()[by_id], worst.to_numpy()[by_id], _unit(vectors)[by_id]
                nearness = _cosines(unit, unit)
                np.fill_diagonal(nearness, -3.0)
                order = np.argsort(-nearness, axis=1, kind="stable")[:, :most]
                nearness = np.take_along_axis(nearness, order, axis=1)
                for node, near, row, kept in zip(nodes, nodes[order], nearness, (nearness >= worst[:, None]).sum(axis=1)):
                    if kept:
                        rows.append((node, near[:kept], row[:kept]))
            yield _lists(rows)

    return run


def _merge(lists: DataFrame, most: int) -> DataFrame:
    """Each node's ``most`` nearest of all its lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for node, near, nearness in zip(*(batch[c] for c in ("node", "near", "nearness"))):
                ids, scores = near.values.to_numpy(), nearness.values.to_numpy()
                kept = _best(ids, scores, most)
                rows.append((node.as_py(), ids[kept], scores[kept]))
            yield _lists(rows)

    joined = [F.flatten(F.collect_list(c)).alias(c) for c in ("near", "nearness")]
    return lists.groupBy("node").agg(*joined).mapInArrow(run, LISTS)


def _cells(vectors: Column | str, bits: int, seed: list[int]) -> Column:
    """The side of ``bits`` random planes on which each vector lies, ``CELL_ROUNDS`` times."""

    @F.arrow_udf("array<long>")
    def cells(vectors: pa.Array) -> pa.Array:
        unit = _unit(vectors)
        planes = np.random.default_rng(seed).standard_normal((CELL_ROUNDS, unit.shape[1], max(bits, 1)))
        found = np.stack([(unit @ p > 0)[:, :bits] @ (1 << np.arange(bits)) for p in planes], axis=1)
        return pa.array(list(found.astype(np.int64)), pa.list_(pa.int64()))

    return cells(vectors)


def _first_groups(nodes: DataFrame, seed: int) -> DataFrame:
    """``node`` and ``group``: each node's groups of about ``CELL`` nodes to start from.

    Cells suit the places where most nodes lie, and nodes elsewhere may be alone
    in theirs. Those are placed again among themselves, in fewer cells, until
    all have met others. One more group, drawn by hash, connects all regions.
    """
    total = nodes.count()
    drawn = F.pmod(F.xxhash64("node"), F.lit(max(1, total // CELL)))
    groups = nodes.select("node", F.struct(F.lit(-1).alias("level"), F.lit(0).alias("round"), drawn.alias("cell"), F.lit(0).cast("long").alias("part")).alias("group"))
    level, left, size = 0, nodes, total
    while size:
        bits = max(0, round(np.log2(max(1, size / CELL))))
        placed = left.select("node", F.posexplode(_cells("vector", bits, [seed, level])).alias("round", "cell"))
        sizes = placed.groupBy("round", "cell").agg(F.count("*").alias("size"))
        placed = stored(placed.join(sizes, ["round", "cell"]), "vector-cells")
        part = F.pmod(F.xxhash64("node", "round"), F.ceil(F.col("size") / (2 * CELL)))
        groups = groups.union(placed.select("node", F.struct(F.lit(level).alias("level"), "round", "cell", part.alias("part")).alias("group")))
        if not bits:
            break
        alone = placed.groupBy("node").agg(F.sum("size").alias("met")).where(F.col("met") < CELL)
        left = stored(nodes.join(alone.select("node"), "node"), "vectors-left")
        level, size = level + 1, left.count()
    return groups


def neighbour_graph(nodes: DataFrame, neighbours: int = 24, rounds: int = 3, seed: int = 0) -> DataFrame:
    """Build each node's list of near nodes by NN-descent.

    Args:
        nodes: ``node`` (unique) and ``vector``.
        neighbours: length of the lists; a node takes part in the comparisons
            around at most 4 times as many others in a round, drawn by hash.
    """
    first = (
        _first_groups(nodes, seed)
        .join(nodes, "node")
        .groupBy("group")
        .agg(F.collect_list(F.struct("node", "vector", F.lit(-2.0).alias("worst"))).alias("members"))
        .select("members")
        .mapInArrow(_compare(neighbours), LISTS)
    )
    graph = stored(_merge(first, neighbours), "neighbour-graph")
    for turn in range(rounds):
        drawn = F.row_number().over(Window.partitionBy("near").orderBy(F.xxhash64(F.lit(turn), "node"), "node"))
        links = graph.select("node", F.explode("near").alias("near")).withColumn("drawn", drawn).where(F.col("drawn") <= 4 * neighbours)
        around = (
            links.select(F.col("node").alias("centre"), F.col("near").alias("node"))
            .union(links.where(F.col("drawn") <= neighbours).select(F.col("near").alias("centre"), "node"))
            .union(nodes.select(F.col("node").alias("centre"), "node"))  # so that those that list it get into its own list
        )
        full = F.when(F.size("near") >= neighbours, F.array_min("nearness")).otherwise(F.lit(-2.0))
        known = nodes.join(graph.select("node", full.alias("worst")), "node").select("node", F.struct("node", "vector", "worst").alias("member"))
        compared = (
            around.distinct()
            .join(known, "node")
            .groupBy("centre")
            .agg(F.collect_list("member").alias("members"))
            .select("members")
            .mapInArrow(_compare(6), LISTS)
        )
        graph = stored(_merge(graph.union(compared), neighbours), "neighbour-graph")
    return graph


def search_graph(graph: DataFrame, nodes: DataFrame, starts: DataFrame, beam: int = 200) -> DataFrame:
    """Walk the graph from each start node until its ``beam`` nearest nodes are all expanded.

    Returns:
        ``node``, ``near``, the found nodes, nearest first, and their ``nearness`` for each start.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                near, nearness, found = (batch[c][row] for c in ("near", "nearness", "found"))
                old, ids = near.values.to_numpy(), found.values.field(0).to_numpy()
                scores = _cosines(_unit(found.values.field(1)), _unit(batch["vector"].slice(row, 1)))[:, 0]
                ids, scores = np.concatenate([old, ids]), np.concatenate([nearness.values.to_numpy(), scores])
                kept = _best(ids, scores, beam)
                rows.append((ids[kept], scores[kept], ids[kept[kept >= len(old)]]))
            near, nearness, fresh = zip(*rows) if rows else ([], [], [])
            arrays = [batch["node"], batch["vector"], pa.array(near, pa.list_(pa.int64())), pa.array(nearness, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(fresh, pa.list_(pa.int64())), batch["seen"]], names)

    names = ["node", "vector", "near", "nearness", "fresh", "seen"]
    vector = nodes.schema["vector"].dataType.simpleString()
    schema = f"node long, vector {vector}, near array<long>, nearness array<double>, fresh array<long>, seen array<long>"
    state = stored(
        starts.join(nodes, "node").join(graph, "node").select(
            "node", "vector", "near", "nearness", F.col("near").alias("fresh"), F.concat("near", F.array("node")).alias("seen")
        ),
        "graph-search",
    )
    done = None
    hops = graph.select(F.col("node").alias("at"), F.col("near").alias("next"))
    vectors = nodes.select(F.col("node").alias("at"), "vector")
    while True:
        open_nodes = state.select("node", F.explode("fresh").alias("at"))
        met = open_nodes.join(hops, "at").select("node", F.explode("next").alias("at")).groupBy("node").agg(F.collect_set("at").alias("met"))
        walked = state.join(met, "node").select("node", "vector", "near", "nearness", F.array_except("met", "seen").alias("new"), "seen")
        found = (
            walked.select("node", F.explode("new").alias("at"))
            .join(vectors, "at")
            .groupBy("node")
            .agg(F.collect_list(F.struct("at", "vector")).alias("found"))
        )
        moved = walked.join(found, "node", "left").select(
            "node", "vector", "near", "nearness", "found", F.concat("seen", "new").alias("seen")
        )
        ended = moved.where("found is null").select("node", "near", "nearness")
        going = stored(moved.where("found is not null").mapInArrow(step, schema), "graph-search")
        finished = going.where(F.size("fresh") == 0).select("node", "near", "nearness").union(ended)
        finished = stored(finished, "graph-search-results")
        done = finished if done is None else done.union(finished)
        state = going.where(F.size("fresh") > 0)
        if not state.head(1):
            return done


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, neighbours: int = 24, rounds: int = 3, beam: int = 200
) -> DataFrame:
    """Each query's ``k`` nearest other rows by cosine.

    Vectors of equal direction are one node of the graph, which stands for the
    smallest ``k + 1`` of their ids, so copies are found exactly and cost nothing.

    Args:
        vectors: ``vec_id`` (unique) and ``embedding``. Rows whose vector is
            null, zero, or holds null or non-finite numbers take no part.
        is_query: which rows are queries.

    Returns:
        ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest first,
        ties to the smaller id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usable = usable.withColumn("largest", F.array_max(F.transform("embedding", F.abs)).cast("double"))
    direction = F.transform("embedding", lambda x: x.cast("double") / F.col("largest"))
    usable = usable.select("vec_id", "embedding", direction.alias("direction"), is_query.alias("asks"))
    rank = F.row_number().over(Window.partitionBy("direction").orderBy("vec_id"))
    copies = usable.drop("asks").withColumn("copy", rank).where(F.col("copy") <= k + 1)
    classes = stored(
        copies.groupBy("direction").agg(
            F.min("vec_id").alias("node"), F.min_by("embedding", "vec_id").alias("vector"), F.array_sort(F.collect_list("vec_id")).alias("ids")
        ),
        "vectors",
    )
    nodes = classes.select("node", "vector")
    asking = usable.where("asks").select(F.col("vec_id").alias("query_id"), "direction")
    asking = stored(asking.join(classes.select("direction", "node"), "direction").select("query_id", "node"), "vector-queries")
    starts = asking.select("node").distinct()
    walks = search_graph(neighbour_graph(nodes, neighbours, rounds), nodes, starts, beam)
    itself = starts.select("node", F.col("node").alias("at"), F.lit(1.0).alias("score"))
    nearest_nodes = F.arrays_zip(F.slice("near", 1, k).alias("at"), F.slice("nearness", 1, k).alias("score"))
    found = itself.union(walks.select("node", F.inline(nearest_nodes)))
    scored = found.join(classes.select(F.col("node").alias("at"), "ids"), "at")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asking.join(scored, "node")
        .select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
