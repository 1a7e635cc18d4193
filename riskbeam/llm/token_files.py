"""Token files: the ids of all documents in id order, range-coded and readable in parallel.

A file set is a Parquet folder whose rows are segments. A segment holds whole
documents, one frequency table shared by its blocks, and the blocks themselves,
each coded on its own. Its checkpoints give every block's first token and
checksum, so a reader can start at any block and notices damage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbeam.llm import range_coding
from riskbeam.llm.tokens import encoder

SEGMENT_TOKENS, BLOCK_TOKENS = 4 << 20, 1 << 20
SEGMENT = (
    "part int, segment int, doc_ids array<long>, lengths array<long>, n_tokens long, frequencies binary, "
    "checkpoints array<struct<token: long, crc32: long>>, blocks array<binary>"
)
DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(documents: DataFrame, path: str, vocabulary: str) -> None:
    """Encode whole texts, close each with the end id, and write them by ascending ``doc_id``.

    Rows without an id come first, equal ids by their text; a null text is empty.

    Args:
        documents: at least ``doc_id`` and ``text``.
        path: a new folder on storage that all executors share.
        vocabulary: a tokenizer file that the executors can read.
    """

    def segment(part: int, number: int, doc_ids: list, documents: list[np.ndarray]) -> pa.RecordBatch:
        ids = np.concatenate(documents)
        table = range_coding.frequencies(ids)
        starts = range(0, len(ids), BLOCK_TOKENS)
        blocks = [ids[i : i + BLOCK_TOKENS] for i in starts]
        row = {
            "part": part,
            "segment": number,
            "doc_ids": doc_ids,
            "lengths": [len(d) for d in documents],
            "n_tokens": len(ids),
            "frequencies": range_coding.pack_table(table),
            "checkpoints": [{"token": i, "crc32": zlib.crc32(b.astype("<u4"))} for i, b in zip(starts, blocks)],
            "blocks": [range_coding.encode(b, table) for b in blocks],
        }
        return pa.RecordBatch.from_pylist([row], schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoder(vocabulary), TaskContext.get().partitionId(), 0
        doc_ids, found, size = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode.documents(batch["text"])):
                doc_ids.append(doc_id)
                found.append(ids)
                size += len(ids)
                if size >= SEGMENT_TOKENS:
                    yield segment(part, number, doc_ids, found)
                    doc_ids, found, size, number = [], [], 0, number + 1
        if found:
            yield segment(part, number, doc_ids, found)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(SEGMENT))
    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, SEGMENT)
        .write.option("compression", "none")
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a file set.

    Returns:
        ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
        ``ids`` (little-endian unsigned 32-bit), one row per document. A block
        whose checksum doesn't match fails the read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                table = range_coding.unpack_table(row["frequencies"])
                ends = [c["token"] for c in row["checkpoints"]][1:] + [row["n_tokens"]]
                blocks = []
                for checkpoint, end, block in zip(row["checkpoints"], ends, row["blocks"]):
                    ids = range_coding.decode(block, end - checkpoint["token"], table).astype("<u4")
                    if zlib.crc32(ids) != checkpoint["crc32"]:
                        raise ValueError(f"part {row['part']}, segment {row['segment']}: damaged block")
                    blocks.append(ids)
                lengths = np.array(row["lengths"], np.int64)
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(lengths), [None, pa.py_buffer(4 * offsets), pa.py_buffer(np.concatenate(blocks))]
                )
                doc_ids = pa.array(row["doc_ids"], pa.int64())
                columns = [doc_ids, pa.array(offsets[:-1] + row["before"]), pa.array(lengths), data.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    segments = spark.read.schema(SEGMENT).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = (Window.unboundedPreceding, -1)
    before_part = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0))
    in_part = Window.partitionBy("part").orderBy("segment").rowsBetween(*earlier)
    starts = (
        segments.select("part", "segment", "n_tokens")
        .join(parts.select("part", before_part.alias("before_part")), "part")
        .select(
            "part",
            "segment",
            (F.col("before_part") + F.coalesce(F.sum("n_tokens").over(in_part), F.lit(0))).alias("before"),
        )
    )
    return segments.join(starts, ["part", "segment"]).mapInArrow(read, DOCUMENT)
