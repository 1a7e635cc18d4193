"""Rank documents for a set of text items, with the terms divided among owners.

Scores are added up stage by stage. A bundle holds some items' scores so far
for a chunk of documents, as a sparse list. It passes from one term owner to
the next, and each adds what its own terms contribute. Owners come in order of
how many documents their terms are in, so bundles stay sparse for long; the
last owner keeps only the best documents. All scores are integers and exact.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from riskbeam.llm.tables import stored

OWNERS = 4
#: Documents of a chunk, items of a bundle, and items that go through the documents together.
ROWS, BUNDLE, BLOCK = 2048, 256, 20_000
#: Stands for a null id, which sorts first.
NO_ID = -(2**63)
#: Bytes of terms, A-Z in lower case; others become spaces. All of a non-ASCII character belongs to a term.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

COUNTED = "chunk long, documents long, all_terms long, ids binary, lengths binary, terms array<int>, docs binary, tfs binary"
POSTINGS = "chunk long, bundle int, owner int, ids binary, terms binary, docs binary, points binary"
SCORES = "chunk long, bundle int, places binary, scores binary"
FOUND = "item int, doc_id long, score long"


class Terms(NamedTuple):
    """What tasks know of the items' terms, by term number."""

    weights: np.ndarray
    owners: np.ndarray
    items: list[dict[int, np.ndarray]]  # for each bundle, the items (numbered within it) that have a term


def terms_of(text: bytes | None) -> list[bytes]:
    """All terms of a UTF-8 text, with repeats; null has none."""
    return text.translate(TERM_BYTES).split() if text else []


def _count_terms(vocabulary: Any) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Chunks of documents in id order, with lengths and the occurrences of the items' terms, sorted by term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, chunk = vocabulary.value, TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                ids = batch["doc_id"].slice(start, ROWS).fill_null(NO_ID).to_numpy()
                order = np.argsort(ids, kind="stable")
                lengths, held, terms, tfs = array("q"), array("q"), array("i"), array("q")
                for text in batch["text"].slice(start, ROWS).take(pa.array(order)):
                    words = terms_of(text.as_py())
                    found = Counter(filter(numbers.__contains__, words))
                    lengths.append(len(words))
                    held.append(len(found))
                    terms.extend(map(numbers.__getitem__, found))
                    tfs.extend(found.values())
                terms, lengths = np.array(terms, np.int32), np.array(lengths, np.int64)
                by_term = np.argsort(terms, kind="stable")
                docs = np.repeat(np.arange(len(ids), dtype=np.int32), held)[by_term]
                row = (chunk, np.count_nonzero(lengths), lengths.sum(), ids[order].tobytes(), lengths.tobytes(), terms[by_term])
                yield _batch(COUNTED, [(*row, docs.tobytes(), np.array(tfs, np.int64)[by_term].tobytes())])
                chunk += 1

    return count


def _batch(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}
    names, types = zip(*(column.split() for column in schema.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(list(c), kinds[t]) for c, t in zip(columns, types)], names)


def _divide(shared: Any, documents: int, all_terms: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give each owner the occurrences of its terms, and what each is worth before the term's weight."""

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, owners, bundles = shared.value
        used = [np.isin(np.arange(len(owners)), list(items)) for items in bundles]
        for batch in batches:
            for row in (Row(**r) for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                terms, docs = np.array(row.terms, np.int32), np.frombuffer(row.docs, np.int32)
                tfs, lengths = np.frombuffer(row.tfs, np.int64), np.frombuffer(row.lengths, np.int64)
                damping = 50 + 50 * lengths * documents // max(all_terms, 1)
                points = 1_000_000_000 * tfs // (1000 * tfs + 20 * damping[docs])
                for bundle, of_items in enumerate(used):
                    for owner in range(OWNERS):
                        own = np.flatnonzero((owners[terms] == owner) & of_items[terms])
                        parts = (part[own].tobytes() for part in (terms, docs, points))
                        yield _batch(POSTINGS, [(row.chunk, bundle, owner, row.ids if owner == OWNERS - 1 else None, *parts)])

    return divide


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores above 0, ties to the earlier place."""
    places = np.flatnonzero(scores > 0)
    if len(places) > k:
        places = places[scores[places] >= np.partition(scores[places], -k)[-k]]
    return places[np.argsort(-scores[places], kind="stable")][:k]


def _add_terms(shared: Any, k: int | None) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Add one owner's terms to a bundle; with ``k``, return each item's k best documents of the chunk."""

    def add(key: tuple, bundles: pa.Table, postings: pa.Table) -> pa.Table:
        chunk, bundle = (part.as_py() for part in key)
        weights, items = shared.value.weights, shared.value.items[bundle]
        scores = np.zeros((BUNDLE, ROWS), np.int64)
        for row in bundles.to_pylist():
            scores.ravel()[np.frombuffer(row["places"], np.int32)] = np.frombuffer(row["scores"], np.int64)
        ids = np.zeros(0, np.int64)
        for row in postings.to_pylist():
            terms, docs, points = (np.frombuffer(row[c], t) for c, t in (("terms", np.int32), ("docs", np.int32), ("points", np.int64)))
            ids = np.frombuffer(row["ids"] or b"", np.int64)
            starts = np.flatnonzero(np.diff(terms, prepend=-1)).tolist()
            for start, end in zip(starts, [*starts[1:], len(terms)]):
                term = int(terms[start])
                scores[items[term][:, None], docs[start:end]] += weights[term] * points[start:end]
        if k is None:
            places = np.flatnonzero(scores)
            return pa.Table.from_batches([_batch(SCORES, [(chunk, bundle, places.astype(np.int32).tobytes(), scores.ravel()[places].tobytes())])])
        best = [(bundle * BUNDLE + i, _best(of_item, k)) for i, of_item in enumerate(scores)]
        columns = (
            np.repeat([i for i, _ in best], [len(p) for _, p in best]).astype(np.int32),
            np.concatenate([ids[p] for _, p in best]),
            np.concatenate([scores[i % BUNDLE][p] for i, p in best]),
        )
        return pa.table(list(map(pa.array, columns)), ["item", "doc_id", "score"])

    return add


def _known_terms(frequencies: dict[int, int], documents: int, terms: int, items: list[set[int]]) -> Terms:
    """Weights by document frequency; owners hold about equally many occurrences, rare terms first."""
    counts = np.array([frequencies.get(t, 0) for t in range(terms)], np.int64)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in counts.tolist()], np.int64)
    order = np.argsort(counts, kind="stable")
    owners = np.empty(terms, np.int64)
    owners[order] = (np.cumsum(counts[order]) - counts[order]) * OWNERS // max(counts.sum(), 1)
    bundles = []
    for start in range(0, len(items), BUNDLE):
        having = defaultdict(list)
        for i, of_item in enumerate(items[start : start + BUNDLE]):
            for term in of_item:
                having[term].append(i)
        bundles.append({term: np.array(of_term) for term, of_term in having.items()})
    return Terms(weights, np.minimum(owners, OWNERS - 1), bundles)


def _search_block(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = documents.sparkSession
    texts = defaultdict(set)
    for row in items.collect():
        texts[row.item_id].update(terms_of(bytes(row.text or b"")))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*texts.values())))}
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    counted = stored(rows.mapInArrow(_count_terms(spark.sparkContext.broadcast(vocabulary)), COUNTED), "term-counts")
    n, total = counted.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("all_terms"), F.lit(0))).first()
    frequencies = dict(map(tuple, counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
    known = _known_terms(frequencies, n, len(vocabulary), [{vocabulary[t] for t in terms} for terms in texts.values()])
    shared = spark.sparkContext.broadcast(known)
    postings = stored(counted.mapInArrow(_divide(shared, n, total), POSTINGS), "term-owners")
    scores = spark.createDataFrame([], SCORES)
    for owner in range(OWNERS):
        last = owner == OWNERS - 1
        of_owner = postings.where(F.col("owner") == owner).groupBy("chunk", "bundle")
        scores = scores.groupBy("chunk", "bundle").cogroup(of_owner).applyInArrow(_add_terms(shared, k if last else None), FOUND if last else SCORES)
    names = spark.createDataFrame(list(enumerate(texts)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(names, "item").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """Each item's k highest-scoring documents with a score above 0: item_id, rank from 1, doc_id, score.

    Rare terms count more, and repeats and long documents less, as in BM25.
    Equal scores go by ascending doc_id, null first.

    Args:
        documents: at least ``doc_id`` and ``text``; repeated rows are ranked one by one.
        items: at least ``item_id`` and ``text``. Rows with equal ids, null
            included, are one item with the terms of all. Null and empty texts
            find nothing. Items are read in blocks of about ``BLOCK``, and each
            block goes through all documents once.
    """
    items = items.select("item_id", F.col("text").cast("binary"))
    blocks = items.select("item_id").distinct().count() // BLOCK + 1
    of_block = lambda i: items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i)
    return reduce(DataFrame.unionByName, (_search_block(documents, of_block(i), k) for i in range(blocks)))
