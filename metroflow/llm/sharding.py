"""Contiguous shards of nearly equal size, with equal texts kept together.

Texts are ordered by hash and grouped into a fixed number of atoms, so equal
texts always share an atom.  The sizes of the atoms, in order, are a list of
bounded length whatever the corpus holds: a binary search finds the smallest
capacity at which a greedy pass needs no more than the wanted number of
shards, and the atoms are cut there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.llm.common import in_ranges, text_or_empty
from metroflow.session import staged

ROW_OVERHEAD = 16
ROWS_PER_TASK = 5_000_000  # without their texts
ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def reach(ends: np.ndarray, start: int, capacity: int) -> int:
    """Index after the last atom that fits when a shard begins at atom ``start``."""
    before = ends[start - 1] if start else 0
    return int(np.searchsorted(ends, before + capacity, side="right"))


def fits(ends: np.ndarray, shards: int, capacity: int) -> bool:
    start = 0
    for _ in range(shards):
        start = reach(ends, start, capacity)
        if start == len(ends):
            return True
    return False


def cut(sizes: list[int], shards: int) -> list[int]:
    """Starts of ``shards`` contiguous runs of ``sizes`` whose largest sum is as small as can be.

    Among the cuts that keep that smallest largest sum, each is placed as near
    as possible to an even share of what remains, so the last run is not left
    short.  Runs may be empty when there are fewer atoms than shards.
    """
    ends = np.cumsum(np.asarray(sizes, dtype=np.int64))
    if not len(ends):
        return [0] * shards
    low, high = int(max(max(sizes), -(-ends[-1] // shards))), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(ends, shards, middle) else (middle + 1, high)
    # earliest[k]: the first atom from which everything to the end fits into k shards
    earliest = [len(ends)]
    for _ in range(shards):
        stop = earliest[-1]
        total = ends[stop - 1] if stop else 0
        earliest.append(int(np.searchsorted(np.concatenate(([0], ends)), total - low, side="left")))
    starts = [0]
    for left in range(shards - 1, 0, -1):
        start = starts[-1]
        before = int(ends[start - 1]) if start else 0
        ideal = before + (int(ends[-1]) - before) / (left + 1)
        near = int(np.searchsorted(ends, ideal))
        if near < len(ends) and ends[near] - ideal < ideal - (ends[near - 1] if near else 0):
            near += 1
        starts.append(min(max(near, earliest[left], start), reach(ends, start, low)))
    return starts


def assign_shards(docs: DataFrame, shards: int = 40, atoms: int = 65536, carry: tuple[str, ...] = ()) -> DataFrame:
    """Give every row a shard and a gapless slot within it; shard sizes in bytes are nearly equal.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus a fixed row
    overhead), ``text_crc32``, ``shard``, ``slot`` and the columns named in
    ``carry``.  A null text counts as empty; rows with null or repeated
    ``doc_id`` each get a slot of their own; an empty table gives an empty
    result.  ``atoms`` bounds what the Spark driver sees: one size per atom.
    """
    spark = docs.sparkSession
    text = text_or_empty()
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(atoms)).cast("int").alias("atom"),
        *carry,
    )
    # The order (atom, doc_id) also splits an atom that holds a large share of the rows.
    ordered = staged(
        in_ranges(rows, ROWS_PER_TASK, "atom", "doc_id", "text_crc32")
        .sortWithinPartitions("atom", "doc_id", "text_crc32")
        .withColumn("position", F.monotonically_increasing_id()),
        "shard-order",
    )
    found = sorted(ordered.groupBy("atom").agg(F.sum("size"), F.count("*")).collect())
    starts = cut([size for _, size, _ in found], shards)
    first_rows = np.concatenate(([0], np.cumsum([n for _, _, n in found]))).astype(int).tolist()
    shard_of = np.searchsorted(starts, np.arange(len(found)), side="right") - 1
    places = spark.createDataFrame(
        [(atom, int(s), first_rows[starts[s]]) for (atom, _, _), s in zip(found, shard_of)],
        "atom int, shard int, shard_first long",
    )
    part = F.shiftright("position", ROW_BITS)
    counts = sorted(ordered.groupBy(part.alias("part")).count().collect())
    before = np.concatenate(([0], np.cumsum([n for _, n in counts]))).astype(int).tolist()
    offsets = spark.createDataFrame([(p, b) for (p, _), b in zip(counts, before)], "part long, part_first long")
    row = F.col("part_first") + F.col("position").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (
        ordered.withColumn("part", part)
        .join(F.broadcast(places), "atom")  # at most one row per atom
        .join(F.broadcast(offsets), "part")  # one row per written partition
        .select("doc_id", "size", "text_crc32", "shard", (row - F.col("shard_first")).alias("slot"), *carry)
    )


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write the documents as one folder per shard (``shard=N``), each row with its slot."""
    placed = assign_shards(docs, shards, carry=("text",))
    placed.drop("size", "text_crc32").write.partitionBy("shard").parquet(path)
