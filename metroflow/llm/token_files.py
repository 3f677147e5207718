"""Token ids as Parquet list columns, in document order, readable in parts.

Ids repeat heavily, so the writer keeps a dictionary per row group and falls
back to delta encoding; row groups and pages are small and carry page indexes.
A reader that needs some documents, or only lengths, touches only their pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.llm.common import in_ranges, text_or_empty
from metroflow.llm.tokenizing import word_encoder

LAYOUT = {
    "parquet.enable.dictionary": "true",
    "parquet.writer.version": "PARQUET_2_0",  # integers that outgrow the dictionary are delta encoded
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}
BATCH_BYTES = 8 << 20
DOCUMENTS_PER_TASK = 50_000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every text whole, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Columns: ``doc_id``, ``part`` (number of the file in document order),
    ``part_start`` (ids before the document in its file), ``n_tokens`` and
    ``tokens``.  Null texts count as empty and hold the end id alone; null ids
    come first; rows repeating an id stay separate, ordered by text.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    schema = pa.schema(
        [("doc_id", pa.int64()), ("part", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()), ("tokens", pa.list_(pa.int32()))]
    )
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(definition.value), TaskContext.get().partitionId(), 0
        rows: list[tuple[int, bytes]] = []
        size = 0

        def flushed() -> pa.RecordBatch:
            nonlocal before
            counts = np.array([len(ids) // 4 for _, ids in rows], dtype=np.int64)
            ends = np.cumsum(counts)
            ids = pa.array(np.frombuffer(b"".join([ids for _, ids in rows]), dtype="<i4"))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), ids)
            columns = [
                pa.array([doc_id for doc_id, _ in rows], pa.int64()),
                pa.array(np.full(len(rows), part, dtype=np.int32)),
                pa.array(before + ends - counts),
                pa.array(counts),
                lists,
            ]
            before += int(ends[-1])
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0), encoder.encode_all(texts)):
                rows.append((doc_id.as_py(), ids + end))
                size += len(rows[-1][1])
                if size >= BATCH_BYTES:
                    yield flushed()
                    rows, size = [], 0
        if rows:
            yield flushed()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    ordered = in_ranges(texts, DOCUMENTS_PER_TASK, "doc_id").sortWithinPartitions("doc_id", "text")
    types = "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"
    ordered.mapInArrow(encode, types).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids in all documents before each."""
    stored = spark.read.parquet(path)
    before, starts = 0, []
    for part, size in sorted(stored.groupBy("part").agg(F.sum("n_tokens")).collect()):  # one row per file
        starts.append((part, before))
        before += size
    offsets = spark.createDataFrame(starts, "part int, before long")
    return stored.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)).cast("B")
            ends = lists.offsets.to_numpy().astype(np.int64) * 4
            sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    columns = tokens.select("doc_id", "start", "n_tokens", "tokens")
    return columns.mapInArrow(checked, "doc_id long, start long, n_tokens long, ids_crc32 long")
