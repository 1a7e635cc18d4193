"""Best-fit-decreasing packing of token pieces into sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbeam.llm.tables import stored
from riskbeam.llm.tokens import encoder

#: Pieces packed together in one task; each such group leaves at most a few sequences unfilled.
GROUP = 8192
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


class OpenBins:
    """Segment tree over remaining capacities: which bins are open, and the tightest that fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, room: int) -> None:
        self.bins[room].append(bin_id)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += change
            node //= 2

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (bin, room) of an open bin with the least room that holds ``length``."""
        node = self.leaves + length
        while not self.open[node]:
            while node % 2:  # a right child: nothing larger below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.bins[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's bin and its offset there; no piece may be longer than ``capacity``."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    still_open, used = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = still_open.take_tightest(length)
        if found is None:
            found, used = (used, capacity), used + 1
        bins[i], offsets[i] = found[0], capacity - found[1]
        if found[1] > length:
            still_open.add(found[0], found[1] - length)
    return bins, offsets


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = 4096, with_ids: bool = True) -> DataFrame:
    """Encode whole texts, close each with the end id, and cut those above ``capacity`` tokens.

    Args:
        documents: at least ``doc_id`` and ``text``; a null text is empty, and
            every row gives at least one piece.
        with_ids: also return the ids (little-endian unsigned 32-bit), else null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            rows = [
                (doc_id, i, at, len(ids[at : at + capacity]), zlib.crc32(ids[at : at + capacity]), ids[at : at + capacity].tobytes() if with_ids else None)
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode.documents(batch["text"]))
                for i, at in enumerate(range(0, len(ids), capacity))
            ]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Place pieces into as few sequences of ``capacity`` tokens as best fit finds.

    Pieces are spread at random over groups of about ``GROUP``, so each group
    has the whole table's mix of lengths and no task grows with the table.

    Args:
        pieces: at least ``length``, from 1 to ``capacity``.

    Returns:
        The rows with ``sequence_id`` and ``offset`` added.
    """
    rows = stored(pieces.select(F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("row")), "pieces")
    groups = max(1, round(rows.count() / GROUP))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit_decreasing(group["length"].to_numpy(), capacity)
        return pd.DataFrame({"at": group["row"], "sequence_id": group["group"] * 2**32 + bins, "offset": offsets})

    placed = (
        rows.select("row", F.col("piece.length").alias("length"), F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
        .groupBy("group")
        .applyInPandas(place, "at long, sequence_id long, offset long")
    )
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return rows.join(placed, F.col("row") == F.col("at")).select(*(f"piece.`{c}`" for c in kept), "sequence_id", "offset")


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = 4096, with_ids: bool = True) -> DataFrame:
    """Cut and pack whole documents: one row per piece with its place in a sequence."""
    return pack(token_pieces(documents, vocabulary, capacity, with_ids), capacity)
