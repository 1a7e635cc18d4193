"""Lloyd's k-means over vectors cut into blocks of columns.

Wide vectors and many centroids need not fit in one task: each task compares
one block of columns with the same columns of the centroids. Squared distances
of the blocks add up to the whole distance, so every vector still gets its
exact nearest centroid. Each block then moves its own part of the centroids.
Components are integers, so results don't depend on the order of additions.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from riskbeam.llm.tables import stored

#: Vectors whose distances are added up together, and the columns of a block.
ROWS, WIDTH = 2048, 16
#: Larger components count as this one, so that sums and squared distances fit in 64 bits.
LARGEST = 2**27
SLAB = "chunk long, block int, width int, ids array<long>, slab binary"
CENTRE = "block int, centre binary"


class Clustering(NamedTuple):
    """``members``: vec_id, cluster and squared distance; ``centroids``: cluster and components."""

    members: DataFrame
    centroids: DataFrame


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``x``, the floor of each component times ``scale``.

    Vectors that are null, have another length or hold null, NaN or infinite
    components are left out.
    """
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = lambda c: F.floor(F.greatest(F.least(c * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.where((F.size("embedding") == dimensions) & usable).select("vec_id", F.transform("embedding", whole).alias("x"))


def cut_columns(vectors: DataFrame, dimensions: int, width: int = WIDTH) -> DataFrame:
    """Chunks of vectors as one slab of integers per block of columns; the first also holds their ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                x = rows["x"].flatten().to_numpy().reshape(-1, dimensions)
                parts = [x[:, at : at + width] for at in range(0, dimensions, width)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "chunk": pa.array([chunk] * len(parts), pa.int64()),
                        "block": pa.array(range(len(parts)), pa.int32()),
                        "width": pa.array([p.shape[1] for p in parts], pa.int32()),
                        "ids": pa.array([rows["vec_id"].to_pylist()] + [None] * (len(parts) - 1), pa.list_(pa.int64())),
                        "slab": pa.array([p.astype(np.int32).tobytes() for p in parts], pa.binary()),
                    }
                )
                chunk += 1

    return vectors.mapInArrow(cut, SLAB)


def _matrix(data: bytes, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(data, kind).reshape(-1, width).astype(np.int64)


def _partial_distances(row: Row) -> tuple[int, np.ndarray]:
    x, centre = _matrix(row.slab, np.int32, row.width), _matrix(row.centre, np.int64, row.width)
    return row.chunk, (x * x).sum(1)[:, None] - 2 * (x @ centre.T) + (centre * centre).sum(1)


def _nearest(distances: np.ndarray) -> tuple[bytes, bytes]:
    return distances.argmin(1).astype(np.int32).tobytes(), distances.min(1).tobytes()


def assign(slabs: DataFrame, centres: DataFrame) -> DataFrame:
    """Each chunk's nearest centroids (ties to the smaller number) and squared distances."""
    found = (
        slabs.select("chunk", "block", "width", "slab").join(centres, "block").rdd.map(_partial_distances)
        .reduceByKey(operator.add)
        .map(lambda chunk: (chunk[0], *_nearest(chunk[1])))
    )
    return stored(slabs.sparkSession.createDataFrame(found, "chunk long, nearest binary, distances binary"), "nearest-centroids")


def _members_added(row: Row) -> tuple[int, np.ndarray]:
    """A block's sums and, in the last column, numbers of vectors per centroid."""
    x, nearest = _matrix(row.slab, np.int32, row.width), np.frombuffer(row.nearest, np.int32)
    sums = np.zeros((len(row.centre) // (8 * row.width), row.width + 1), np.int64)
    np.add.at(sums, nearest, np.column_stack([x, np.ones(len(x), np.int64)]))
    return row.block, sums


def _moved(centre: bytes, sums: np.ndarray) -> bytes:
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), _matrix(centre, np.int64, sums.shape[1] - 1)).tobytes()


def move(slabs: DataFrame, centres: DataFrame, found: DataFrame) -> DataFrame:
    """Each block's centroids moved to the floor of their members' mean; those without members stay."""
    sums = slabs.drop("ids").join(found, "chunk").join(centres, "block").rdd.map(_members_added).reduceByKey(operator.add)
    moved = centres.rdd.map(tuple).join(sums).map(lambda block: (block[0], _moved(*block[1])))
    return stored(slabs.sparkSession.createDataFrame(moved, CENTRE), "centroids")


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, nearest, distances in zip(*(batch[c].to_pylist() for c in ("ids", "nearest", "distances"))):
            columns = [pa.array(ids, pa.int64()), pa.array(np.frombuffer(nearest, np.int32)), pa.array(np.frombuffer(distances, np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, dimensions: int, k: int, rounds: int, scale: int = 64, seed: int = 1) -> Clustering:
    """Cluster the vectors that have ``dimensions`` finite components.

    The k vectors with the smallest sha256 of ``seed:vec_id`` start as
    centroids; with fewer vectors there are fewer centroids, and none give an
    empty result. Repeated rows and ids are clustered one by one, also rows
    without an id. Other columns are ignored.

    Args:
        vectors: at least ``vec_id`` and ``embedding``.
        rounds: how often all vectors are assigned and the centroids moved,
            before the last assignment.
        scale: components are multiplied by it and rounded down.
    """
    spark = vectors.sparkSession
    rows = integer_vectors(vectors, dimensions, scale)
    slabs = stored(cut_columns(rows, dimensions), "column-blocks")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    start = np.array([r.x for r in rows.orderBy(drawn, "vec_id", "x").limit(k).collect()], np.int64).reshape(-1, dimensions)
    blocks = [(i, start[:, at : at + WIDTH].tobytes()) for i, at in enumerate(range(0, dimensions, WIDTH))]
    centres = stored(spark.createDataFrame(blocks, CENTRE), "centroids")
    if not len(start):
        return Clustering(spark.createDataFrame([], "vec_id long, cluster int, distance long"), spark.createDataFrame([], "cluster int, components array<long>"))
    for _ in range(rounds):
        centres = move(slabs, centres, assign(slabs, centres))
    found = assign(slabs, centres)
    members = slabs.where("block = 0").select("chunk", "ids").join(found, "chunk").mapInArrow(_members, "vec_id long, cluster int, distance long")
    return Clustering(members, centroid_table(centres, dimensions))


def centroid_table(centres: DataFrame, dimensions: int) -> DataFrame:
    """Whole centroids, put together from their blocks."""

    def parts(row: Row) -> Iterator[tuple[int, int, list[int]]]:
        width = min(WIDTH, dimensions - row.block * WIDTH)
        for cluster, part in enumerate(_matrix(row.centre, np.int64, width).tolist()):
            yield cluster, row.block, part

    cut = centres.sparkSession.createDataFrame(centres.rdd.flatMap(parts), "cluster int, block int, part array<long>")
    ordered = F.sort_array(F.collect_list(F.struct("block", "part")))
    return cut.groupBy("cluster").agg(F.flatten(F.transform(ordered, lambda p: p.part)).alias("components"))


def with_inertia(clustering: Clustering) -> DataFrame:
    """Members with their cluster's and the whole inertia: sums of squared distances, null beyond 64 bits."""
    every = Window.partitionBy()  # over one row for each cluster
    sums = clustering.members.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    whole = F.count_if(F.col("cluster_inertia").isNull()).over(every) == 0
    sums = sums.withColumn("inertia", F.when(whole, F.try_sum("cluster_inertia").over(every)))
    return clustering.members.join(sums, "cluster")
