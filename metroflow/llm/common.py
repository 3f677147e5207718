"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = re.compile(rb"[ \t-\r]")
SLOTS_PER_KEY = 16
MOST_SLOTS = 1 << 29  # one bit each: 64 MiB
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, LOWER)


def document_key() -> list[Column]:
    """Columns telling rows apart without relying on a unique or non-null ``doc_id``.

    Rows that agree in both columns have the same id and text, so whatever an
    operator decides for one of them holds for the other.
    """
    return [F.col("doc_id"), F.xxhash64(text_or_empty(), F.col("text").isNull()).alias("text_hash")]


def split_by_key(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose document key may be among ``keys`` (a struct ``doc``), and all other rows.

    Only the first part has to move for a join with ``keys``.  These are noted
    in a bit set of bounded size, so a few rows without a match are there too.
    """
    size = min(MOST_SLOTS, max(64, 1 << (SLOTS_PER_KEY * keys.count()).bit_length()))
    slot = lambda *key: F.pmod(F.xxhash64(*key), F.lit(size))
    noted = keys.select(slot("doc.doc_id", "doc.text_hash").alias("slot")).select(
        F.expr("shiftright(slot, 6)").alias("number"), F.expr("shiftleft(1L, cast(slot % 64 as int))").alias("bits")
    )
    numbers = noted.groupBy("number").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[numbers["number"].to_numpy()] = numbers["bits"].to_numpy()
    known = F.broadcast(docs.sparkSession.createDataFrame(pa.table({"_bits": pa.array([bits], pa.list_(pa.int64()))})))
    place = slot(*document_key())
    number = F.get("_bits", F.shiftright(place, 6).cast("int"))
    found = F.getbit(number, (place % 64).cast("int")) == 1
    return tuple(docs.join(known, part).select(*docs.columns) for part in (found, ~found))


def in_ranges(rows: DataFrame, rows_per_task: int, *columns: str) -> DataFrame:
    """Rows in ordered partitions: as many as the session sets, or more where a task would get over ``rows_per_task`` rows."""
    tasks = -(-rows.count() // rows_per_task)
    more = [tasks] if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return rows.repartitionByRange(*more, *columns)


def word_blocks(data: bytes, overlap: int, size: int = 16 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """The white-space separated words of a text in blocks, so a very long text never becomes one list.

    Yields the index of each block's first word and its words; a block repeats
    the last ``overlap`` words of the one before, so no short run of words is
    lost at a border.
    """
    first, at, carried = 0, 0, []
    while at < len(data) or not at:
        border = SPACE.search(data, at + size) if len(data) - at > size else None
        end = border.start() if border else len(data)
        words = carried + data[at:end].split()
        yield first, words
        carried = words[max(0, len(words) - overlap) :]
        first, at = first + len(words) - len(carried), end + 1
