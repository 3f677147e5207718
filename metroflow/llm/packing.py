"""Packing of tokenized documents into training sequences, certified against lower bounds.

Every partition packs its pieces by best-fit decreasing and proves with
dual-feasible functions how many sequences they need at least.  Partitions
that meet their bound are done but for their emptiest sequence; the others
exchange their pieces and pack again, until nothing is gained.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.llm.common import text_or_empty
from metroflow.llm.tokenizing import word_encoder
from metroflow.session import staged

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECE}, sequence_id long, offset long, part int, used int, bound int, emptiest boolean"
BATCH_ROWS = 20_000


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and cut only those longer than ``capacity``.

    One row per piece; ``keep_ids`` adds the ids themselves as little-endian
    unsigned 32-bit integers.  Null texts count as empty and hold the end id.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    end, step = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        for batch in batches:
            rows = []
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0), encoder.encode_all(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part), part)[: len(names)])
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode, PIECE + ", ids binary" * keep_ids)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of every length, and the number of sequences.

    ``room`` has a bit for every amount of free space that some sequence has,
    so the tightest fit is the lowest set bit at or above a length.
    """
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    room = used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = room >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            target = free[space].pop()
            if not free[space]:
                room &= ~(1 << space)
        else:
            space, target, used = capacity, used, used + 1
        sequence[i], offset[i] = target, capacity - space
        free[space - length].append(target)
        room |= 1 << (space - length)
    return sequence, offset, used


def sequences_needed(lengths: np.ndarray, capacity: int) -> int:
    """The best lower bound that two families of dual-feasible functions prove.

    One drops lengths under a threshold and counts those that leave less than
    it as whole sequences; the other rounds lengths down to multiples of
    ``capacity / (k + 1)`` unless they are such multiples.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    many = np.concatenate(([0], np.cumsum(counts)))
    tokens = np.concatenate(([0], np.cumsum(counts * np.arange(capacity + 1))))
    threshold = np.arange(1, capacity // 2 + 1)
    whole = many[-1] - many[capacity - threshold + 1]
    between = tokens[capacity - threshold + 1] - tokens[threshold]
    bounds = [-(-int(tokens[-1]) // capacity), int((whole + -(-between // capacity)).max(initial=0))]
    sizes = np.arange(capacity + 1)
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        # in units of 1 / (k * capacity)
        value = np.where(scaled % capacity == 0, k * sizes, (scaled // capacity) * capacity)
        bounds.append(-(-int((counts * value).sum()) // (k * capacity)))
    return max(bounds)


def _pack(pieces: DataFrame, capacity: int, tasks: int, turn: int) -> DataFrame:
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = list(batches)
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        if rows.empty:
            return
        lengths, part = rows["length"].to_numpy(), TaskContext.get().partitionId()
        sequence, rows["offset"], used = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, weights=lengths, minlength=used)
        rows["sequence_id"] = (((turn << 22) + part) << 32) + sequence
        rows["part"], rows["used"], rows["bound"] = part, used, sequences_needed(lengths, capacity)
        rows["emptiest"] = sequence == int(filled.argmin())
        columns = [c.split()[0] for c in PACKED.split(", ")]
        for at in range(0, len(rows), BATCH_ROWS):
            yield rows[at : at + BATCH_ROWS][columns]

    return staged(pieces.repartition(tasks).mapInPandas(packed, PACKED), "packed-pieces")


def pack_sequences(pieces: DataFrame, capacity: int = 2048, per_task: int = 200_000, turns: int = 8) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens, using as few as it can.

    Returns the columns of ``pieces`` with ``sequence_id`` and ``offset``;
    offsets are gapless from 0 within a sequence.  ``per_task`` bounds the
    pieces (five numbers each) that one task packs at a time, ``turns`` how
    often uncertified pieces are exchanged.  An empty table gives an empty
    result.
    """
    pieces = staged(pieces.select(*[c.split()[0] for c in PIECE.split(", ")]), "pieces")
    count, needed, done = pieces.count(), None, []
    for turn in range(turns):
        tasks = max(1, -(-count // per_task))
        packed = _pack(pieces, capacity, tasks, turn)
        parts = packed.select("part", "used", "bound").distinct().collect()  # one row per task
        used = sum(p["used"] for p in parts)
        gap = [p["part"] for p in parts if p["used"] > p["bound"]]
        if tasks == 1 or turn == turns - 1 or (needed is not None and used >= needed):
            done.append(packed)
            break
        again = F.col("part").isin(gap) | F.col("emptiest")
        done.append(packed.where(~again))
        pieces = packed.where(again)
        needed = sum(p["used"] if p["part"] in set(gap) else 1 for p in parts)
        count = pieces.count()
    columns = [c.split()[0] for c in PACKED.split(", ")][:7]
    result = done[0].select(columns)
    for more in done[1:]:
        result = result.unionByName(more.select(columns))
    return result
