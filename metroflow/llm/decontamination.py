"""Removal of benchmark passages from training documents.

Every run of 13 words of a benchmark item is a window.  One pass over the
documents tests all their word windows against a hash set of bounded size that
each task holds.  The few that may be benchmark text are then compared with
the windows themselves in a join, so the size of the benchmark changes neither
the number of passes nor the result.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from metroflow.llm.common import document_key, text_or_empty, word_blocks
from metroflow.session import staged

WINDOW = 13
BLOCK_BYTES = 4 << 20  # of one text whose words are held in memory at a time
SLOTS_PER_WINDOW = 64
MOST_SLOTS = 1 << 29  # one bit each: 64 MiB in every task
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, with its bits well spread
PROBES = [np.uint64(pow(int(FACTOR), n, 1 << 64)) for n in range(2, 6)]
SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80))
NORMAL = bytes(0x20 if b in SEPARATORS else b for b in bytes(range(256)).lower())
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LIST_OF_WINDOWS = pa.list_(pa.struct([("words", pa.binary()), ("length", pa.int32()), ("starts", pa.list_(pa.int64()))]))


def normalised(text: bytes) -> bytes:
    """A-Z in lower case, everything but letters, digits and non-ASCII characters turned into spaces."""
    return text.translate(NORMAL)


def window_hashes(words: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """For every length up to that of a window, the hashes of all runs of so many words."""
    single = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(len(words) + 1, np.uint64)
    for length in range(1, min(WINDOW, len(words)) + 1):
        runs = runs[:-1] * FACTOR + single[length - 1 :]
        yield length, runs


def item_windows(text: bytes) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
    """Length, words and hashes of the windows of one benchmark item; an item of fewer words is one window."""
    total = 0
    for first, words in word_blocks(normalised(text), WINDOW - 1, BLOCK_BYTES):
        total = first + len(words)
        if len(words) >= WINDOW:
            *_, (_, hashes) = window_hashes(words)
            yield WINDOW, [b" ".join(words[at : at + WINDOW]) for at in range(len(hashes))], hashes
    if 0 < total < WINDOW:
        *_, (length, hashes) = window_hashes(words)
        yield length, [b" ".join(words)], hashes


class WindowSet:
    """A hash set of windows: true for all of them and for very few other runs of words."""

    def __init__(self, bits: np.ndarray, lengths: set[int]):
        self.bits, self.lengths = bits, lengths

    @staticmethod
    def slots(hashes: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where each hash is noted among ``count`` bits (a power of two): index of the 64-bit number, and bit in it."""
        for probe in PROBES:
            slot = (hashes * probe) >> np.uint64(65 - count.bit_length())
            yield slot >> np.uint64(6), slot & np.uint64(63)

    def may_hold(self, hashes: np.ndarray) -> list[int]:
        """Indexes of the hashes that are in the set."""
        found = np.ones(len(hashes), bool)
        for number, bit in self.slots(hashes, 64 * len(self.bits)):
            found &= (self.bits[number] >> bit & np.uint64(1)).astype(bool)
        return np.flatnonzero(found).tolist()

    def scan(self, text: bytes) -> tuple[int, list[dict]]:
        """Number of words, and each run of words that may be a window with the places where it begins."""
        places: dict[tuple[int, bytes], list[int]] = defaultdict(list)
        n_words = 0
        for first, words in word_blocks(normalised(text), WINDOW - 1, BLOCK_BYTES):
            n_words = first + len(words)
            for length, hashes in window_hashes(words):
                if length in self.lengths:
                    for at in self.may_hold(hashes):
                        places[length, b" ".join(words[at : at + length])].append(first + at)
        return n_words, [{"words": words, "length": length, "starts": starts} for (length, words), starts in places.items()]


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Every distinct window with its hash and the items it comes from."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*batch.columns):
                for length, words, hashes in item_windows(text.as_py()):
                    columns = [[item.as_py()] * len(words), words, np.full(len(words), length, np.int32), hashes.view(np.int64)]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["item", "words", "length", "hash"])

    items = benchmark.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text")
    )
    found = items.mapInArrow(windows, "item string, words binary, length int, hash long")
    return staged(found.groupBy("words", "length", "hash").agg(F.collect_set("item").alias("items")), "benchmark-windows")


def _window_set(windows: DataFrame) -> WindowSet:
    """The hash set of all ``windows``, of at most ``MOST_SLOTS`` bits; a fuller set only leaves more to compare."""
    lengths = {length: n for length, n in windows.groupBy("length").count().collect()}  # at most one row per length
    count = min(MOST_SLOTS, max(64, 1 << (SLOTS_PER_WINDOW * sum(lengths.values())).bit_length()))

    def noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, bit in WindowSet.slots(batch.column(0).to_numpy().view(np.uint64), count):
                yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in (number, np.uint64(1) << bit)], ["number", "bits"])

    numbers = windows.select("hash").mapInArrow(noted, "number long, bits long").groupBy("number").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(count // 64, np.uint64)
    bits[numbers["number"].to_numpy()] = numbers["bits"].to_numpy().view(np.uint64)
    return WindowSet(bits, set(lengths))


def _scanned(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """For every row of ``docs`` its key, number of words, and runs of words that may be benchmark windows."""
    known = docs.sparkSession.sparkContext.broadcast(_window_set(windows))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.value.scan(text.as_py()) for text in batch.column(2)]
            columns = [pa.array([n for n, _ in found], pa.int64()), pa.array([runs for _, runs in found], LIST_OF_WINDOWS)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["doc_id", "text_hash", "n_words", "windows"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {doc_id}, text_hash long, n_words long, windows array<struct<words: binary, length: int, starts: array<long>>>"
    return staged(docs.select(*document_key(), text_or_empty().cast("binary")).mapInArrow(scan, columns), "benchmark-scan")


def _covered(ranges: Column) -> Column:
    """Number of words inside at least one range."""
    step = lambda seen, r: F.struct(
        F.greatest(seen["upto"], r["end"]).alias("upto"),
        (seen["words"] + F.greatest(F.lit(0), r["end"] - F.greatest(seen["upto"], r["start"]))).alias("words"),
    )
    begin = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(ranges, begin, step, lambda seen: seen["words"])


def _verified(scanned: DataFrame, windows: DataFrame) -> DataFrame:
    """One row for each document key with benchmark text: ``_hit_key``, ``ranges`` and ``items``."""
    runs = scanned.select(F.struct("doc_id", "text_hash").alias("_hit_key"), F.explode("windows").alias("run")).select("_hit_key", "run.*")
    ranges = F.transform("starts", lambda start: F.struct(start.alias("start"), (start + F.col("length")).alias("end")))
    hits = runs.join(windows.select("words", "items"), "words").select("_hit_key", ranges.alias("ranges"), "items")
    together = hits.groupBy("_hit_key").agg(F.collect_set("ranges").alias("ranges"), F.collect_set("items").alias("items"))
    return staged(
        together.select(
            "_hit_key",
            F.array_sort(F.array_distinct(F.flatten("ranges"))).alias("ranges"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        ),
        "benchmark-hits",
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every row of ``docs``, the benchmark passages its text holds.

    Returns ``doc_id``, ``text_hash`` and the struct ``contamination``:
    ``n_words``, ``n_hit`` (words inside a window of 13 words that some item has
    too; an item with fewer words is one window), ``ranges`` (start and end,
    exclusive, of every window found, in words), the ``items`` found and
    ``contaminated``: a twentieth of the words or more are hit.  Null texts have
    no words; null and wordless items match nothing; repeated rows each have
    their row; an empty table gives an empty result.
    """
    windows = _benchmark_windows(benchmark)
    scanned = _scanned(docs, windows)
    hits = _verified(scanned, windows)
    found = scanned.join(hits, F.struct("doc_id", "text_hash") == F.col("_hit_key"), "left")
    or_empty = lambda name: F.coalesce(name, F.array().cast(hits.schema[name].dataType))
    n_hit = F.coalesce(_covered(F.col("ranges")), F.lit(0).cast("long"))
    result = F.struct(
        "n_words",
        n_hit.alias("n_hit"),
        or_empty("ranges").alias("ranges"),
        or_empty("items").alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
    return found.select("doc_id", "text_hash", result.alias("contamination"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Only the documents that are not contaminated, with their own columns."""
    found = find_contamination(docs, benchmark).where("contamination.contaminated")
    gone = staged(found.select(F.struct("doc_id", "text_hash").alias("_gone")), "contaminated")
    return docs.join(gone, F.struct(*document_key()) == F.col("_gone"), "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with every passage found in the benchmark removed from the text."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series([_without(text, spans) for text, spans in zip(texts, ranges)], dtype=object)

    windows = _benchmark_windows(benchmark)
    hits = _verified(_scanned(docs, windows), windows).select("_hit_key", F.to_json("ranges").alias("_hit_ranges"))
    found = docs.withColumn("_hit_in", F.struct(*document_key())).join(hits, F.col("_hit_in") == F.col("_hit_key"), "left")
    shorter = cut(F.when(F.col("_hit_ranges").isNotNull(), F.col("text")), F.col("_hit_ranges"))
    return found.withColumn("text", F.when(F.col("_hit_ranges").isNotNull(), shorter).otherwise(F.col("text"))).select(*docs.columns)


def _without(text: str | None, ranges: str | None) -> str | None:
    if text is None or ranges is None:
        return text
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for span in json.loads(ranges):  # in order of their starts
        kept.append(text[at : max(at, words[span["start"]][0])])
        at = max(at, words[span["end"] - 1][1])
    return "".join(kept) + text[at:]
