"""Find lines that many documents repeat, in an index that documents can join and leave.

The index keeps one exact reference per line and document, so the count of a
line and the last document that holds it are right after any insertions and
deletions. Lines repeated often enough also stand in cuckoo filters, one per
shard of keys. A filter takes keys in and out in place, and tells a scan of
documents which few lines are worth looking up in the exact table.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskbeam.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHARDS, SLOTS, MOST_MOVES = 256, 4, 200
#: Filters are sent to every task up to this size in bytes; beyond it every line is looked up.
LARGEST_FILTERS = 64 * 2**20
KEY = ["a", "b"]
NO_ID = -(2**63)


class LineIndex(NamedTuple):
    """``references``: a line key and a document holding it; ``repeated``: keys found in enough
    documents and the largest id among those; ``filters``: the cuckoo filter of each shard of them."""

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame


def _places(keys: np.ndarray, masks: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key's mark (never 0) and the two buckets that may hold it."""
    keys = keys.astype(np.uint64)
    marks = np.maximum(keys >> np.uint64(48), np.uint64(1)).astype(np.int64)
    first = (keys >> np.uint64(8)).astype(np.int64) & masks
    return marks, first, _other(first, marks, masks)


def _other(bucket, mark, mask):
    """A mark's other bucket; the other one of that is the first again."""
    return bucket ^ ((mark * 0x5BD1E995 >> 7) & mask)


class CuckooFilter:
    """Marks of keys in buckets of four; a key added can be taken out again."""

    def __init__(self, keys: int = 0, slots: np.ndarray | None = None):
        buckets = 1 << max(2, int(keys * 1.2 / SLOTS).bit_length())
        self.slots = np.zeros((buckets, SLOTS), np.uint16) if slots is None else slots

    def add(self, keys: np.ndarray) -> bool:
        """Add keys; False when one found no place, and the filter is then of no use."""
        mask = len(self.slots) - 1
        for mark, first, second in zip(*(p.tolist() for p in _places(keys, mask))):
            bucket = first if not self.slots[first].all() else second
            for move in range(MOST_MOVES):
                free = np.flatnonzero(self.slots[bucket] == 0)
                if len(free):
                    self.slots[bucket, free[0]] = mark
                    break
                moved = int(self.slots[bucket, move % SLOTS])
                self.slots[bucket, move % SLOTS] = mark
                mark, bucket = moved, _other(bucket, moved, mask)
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were added."""
        for mark, *buckets in zip(*(p.tolist() for p in _places(keys, len(self.slots) - 1))):
            bucket, slot = next((b, s) for b in buckets for s in np.flatnonzero(self.slots[b] == mark))
            self.slots[bucket, slot] = 0


class ShardedFilters:
    """The filters of all shards side by side, asked for many keys at once."""

    def __init__(self, filters: dict[int, bytes]):
        tables = [np.frombuffer(filters.get(i, bytes(2 * SLOTS)), np.uint16).reshape(-1, SLOTS) for i in range(SHARDS)]
        sizes = np.array([len(t) for t in tables])
        self.slots, self.masks, self.starts = np.concatenate(tables), sizes - 1, np.cumsum(sizes) - sizes

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """True for every key that was added, and for about one in 8,000 others."""
        shards = keys.astype(np.uint64).astype(np.int64) & (SHARDS - 1)
        marks, *buckets = _places(keys, self.masks[shards])
        return np.logical_or(*((self.slots[self.starts[shards] + b] == marks[:, None]).any(1) for b in buckets))


def line_keys(text: Column | str, shortest: int) -> Column:
    """Two hashes (``a``, ``b``) of each line without outer white space and with A-Z in lower case.

    Lines of fewer than ``shortest`` code points have a null. A null or empty text is one empty line.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    lines = F.transform(F.split(lower, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    key = lambda line: F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))
    return F.transform(lines, lambda line: F.when(F.length(line) >= shortest, key(line)))


def empty_index(spark: SparkSession) -> LineIndex:
    schemas = "a long, b long, doc_id long", "a long, b long, last long", "shard int, slots binary"
    return LineIndex(*(spark.createDataFrame([], schema) for schema in schemas))


def _refit(old: pa.Table, keys: pa.Table) -> pa.Table:
    """One shard's filter with keys that became repeated added and the others taken out."""
    a, now, before = (keys[c].to_numpy() for c in ("a", "now", "before"))
    if old.num_rows:
        filters = CuckooFilter(slots=np.frombuffer(old["slots"][0].as_py(), np.uint16).reshape(-1, SLOTS).copy())
        filters.remove(a[before & ~now])
        fits = filters.add(a[now & ~before])
    else:
        fits = False
    room = np.count_nonzero(now)
    while not fits:
        filters = CuckooFilter(room)
        fits, room = filters.add(a[now]), 2 * room
    shard = (keys if keys.num_rows else old)["shard"][0].as_py()
    return pa.table({"shard": pa.array([shard], pa.int32()), "slots": pa.array([filters.slots.tobytes()], pa.binary())})


def _updated(index: LineIndex, references: DataFrame, touched: DataFrame | None, least: int) -> LineIndex:
    """Count the touched keys again (None: all) and bring the filters up to date."""
    counted = references if touched is None else references.join(touched, KEY, "left_semi")
    repeated = counted.groupBy(*KEY).agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= least).drop("n")
    if touched is not None:
        repeated = repeated.unionByName(index.repeated.join(touched, KEY, "left_anti"))
    repeated = stored(repeated, "repeated-lines")
    state = lambda of, name: of.select(*KEY, F.lit(True).alias(name))
    keys = state(repeated, "now").join(state(index.repeated, "before"), KEY, "full").na.fill(False)
    keys = keys.withColumn("shard", F.col("a").bitwiseAND(F.lit(SHARDS - 1)).cast("int"))
    filters = index.filters.groupBy("shard").cogroup(keys.groupBy("shard")).applyInArrow(_refit, "shard int, slots binary")
    return LineIndex(references, repeated, stored(filters, "line-filters"))


def insert_documents(index: LineIndex, documents: DataFrame, least: int = 3, shortest: int = 20) -> LineIndex:
    """The index with more documents: ``doc_id`` and ``text``; other columns are ignored.

    Each row counts as one document, also a repeated one.
    """
    keys = F.explode(F.array_distinct(F.array_compact(line_keys("text", shortest))))
    added = stored(documents.select(F.col("doc_id").cast("long"), keys.alias("key")).select("key.*", "doc_id"), "line-references")
    if index.references.isEmpty():
        return _updated(index, added, None, least)
    return _updated(index, index.references.unionByName(added), added.select(*KEY).distinct(), least)


def delete_documents(index: LineIndex, ids: DataFrame, least: int = 3) -> LineIndex:
    """The index as if the documents in ``ids`` (``doc_id``) had never been inserted."""
    ids = ids.select(F.col("doc_id").cast("long").alias("gone")).distinct()
    is_gone = F.col("doc_id").eqNullSafe(F.col("gone"))
    touched = stored(index.references.join(ids, is_gone, "left_semi").select(*KEY).distinct(), "touched-lines")
    return _updated(index, stored(index.references.join(ids, is_gone, "left_anti"), "line-references"), touched, least)


def _may_repeat(filters: DataFrame):
    """A function of an array of keys: positions of those worth looking up."""
    size = filters.agg(F.coalesce(F.sum(F.octet_length("slots")), F.lit(0))).first()[0]
    if size > LARGEST_FILTERS:
        return lambda keys: F.filter(F.transform(keys, lambda k, i: F.when(k.isNotNull(), i)), lambda i: i.isNotNull())
    slots = {r.shard: bytes(r.slots) for r in filters.collect()}
    shared = filters.sparkSession.sparkContext.broadcast(slots)
    opened: list[ShardedFilters] = []

    @F.arrow_udf("array<int>")
    def positions(keys: pa.Array) -> pa.Array:
        if not opened:
            opened.append(ShardedFilters(shared.value))
        values = keys.flatten()
        held = opened[0].may_hold(values.fill_null(0).to_numpy()) & values.is_valid().to_numpy(zero_copy_only=False)
        lengths = np.diff(keys.offsets.to_numpy())
        place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        counts = np.bincount(np.repeat(np.arange(len(keys)), lengths)[held], minlength=len(keys))
        return pa.ListArray.from_arrays(pa.array(np.append(0, counts.cumsum()), pa.int32()), pa.array(place[held], pa.int32()))

    return positions


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    def kept(text: str, places: set[int]) -> str:
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in places)

    pairs = zip(texts.to_pylist(), dropped.to_pylist())
    return pa.array([None if text is None else kept(text, set(places)) for text, places in pairs], pa.string())


def drop_repeated_lines(documents: DataFrame, index: LineIndex, shortest: int = 20) -> DataFrame:
    """Texts without the lines that the index calls repeated, except in the last document holding them.

    Args:
        documents: at least ``doc_id`` and ``text``; a null text is an empty one.
        index: holds these documents; see :func:`insert_documents`.

    Returns:
        ``doc_id``, the remaining ``text``, ``n_lines`` before and ``n_dropped``, one row per document.
    """
    rows = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumns({"id": F.coalesce("doc_id", F.lit(NO_ID)), "hash": F.xxhash64("text")})
    keyed = rows.select("id", "hash", "doc_id", line_keys("text", shortest).alias("keys"))
    keyed = keyed.withColumn("at", _may_repeat(index.filters)(F.transform("keys", lambda k: k.a))).where(F.size("at") > 0)
    asked = keyed.select("id", "hash", "doc_id", F.explode(F.transform("at", lambda i: F.struct(i.alias("line"), F.get("keys", i).alias("key")))).alias("of"))
    dropped = (
        asked.select("id", "hash", "doc_id", "of.line", "of.key.*")
        .join(index.repeated, KEY)
        .where(~F.col("last").eqNullSafe(F.col("doc_id")))
        .groupBy("id", "hash")
        .agg(F.collect_set("line").alias("dropped"))
    )
    found = F.col("dropped").isNotNull()
    # The lines to drop grow with the documents, so they are merged and never broadcast.
    return rows.join(dropped.hint("merge"), ["id", "hash"], "left").select(
        "doc_id",
        F.coalesce(_without_lines(F.when(found, F.col("text")), F.coalesce("dropped", F.array().cast("array<int>"))), "text").alias("text"),
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
