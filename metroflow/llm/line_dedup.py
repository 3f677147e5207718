"""Removal of repeated runs of words, wherever in a line they begin or end.

A run of ``least`` words or more that occurs twice is a union of windows of
exactly ``least`` words that occur twice, so only those are looked for.  Word
hashes are joined by doubling: those of ``n`` words, paired with those of the
next ``n``, give the hashes of ``2n``.

Windows are not compared one by one.  Each has an anchor, the first of the
short runs in it with the smallest hash, and equal windows have equal anchors.
Neighbours with the same anchor form a stretch.  Equal stretches are copies as
a whole; only where different stretches have equal anchors, as at the ends of a
passage, are the windows of one copy of each compared.

Everything but the ranges to delete is removed before the texts are cut.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from metroflow.llm.common import document_key, split_by_key, word_blocks
from metroflow.session import scratch_tables, staged

BATCH_ROWS = 200_000
WORD = re.compile(r"[^ \t-\r]+")
FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def joined(values: np.ndarray, size: int, join: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For every place with ``size`` values from there on, these values joined; the halves may overlap."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = join(values[:-step], values[step:])
        reach += step
    return values


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a = a * FACTORS[0]
    return (a ^ (a >> np.uint64(32))) * FACTORS[1] + b


def word_hashes(words: list[bytes]) -> np.ndarray:
    """128 bits for each word, in two columns."""
    return np.frombuffer(b"".join(map(xxh3_128_digest, words)), "<u8").reshape(-1, 2)


def stretches(words: list[bytes], least: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor and hash of every stretch; a stretch is told by the last two together."""
    hashes, short = word_hashes(words), max(1, least // 3)
    runs = joined(hashes[:, 0], short, mixed)
    smallest = joined(np.arange(len(runs)), least - short + 1, lambda a, b: np.where(runs[b] < runs[a], b, a))
    starts = np.flatnonzero(np.diff(smallest, prepend=-1))
    n = np.diff(starts, append=len(smallest))
    windows = joined(hashes[:, 1], least, mixed)
    # The first and the last window overlap, so they and their distance tell the whole stretch.
    whole = mixed(mixed(windows[starts], windows[starts + n - 1]), n.astype(np.uint64))
    return starts, n, runs[smallest[starts]], whole


def marked_windows(words: list[bytes], least: int, first: int, marks: pa.Scalar) -> tuple[np.ndarray, ...]:
    """Place and hash (high, low) of the windows in some stretches; ``first`` is the place of the first word."""
    windows = joined(word_hashes(words), least, mixed)
    starts, n = (marks.values.field(name).to_numpy() for name in ("at", "n"))
    at = np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum()) - first
    at = at[(at >= 0) & (at < len(windows))]
    return at, windows[at, 0], windows[at, 1]


def _by_text(texts: DataFrame, names: list[str], find: Callable[..., tuple[np.ndarray, ...]], least: int) -> DataFrame:
    """Rows that ``find`` makes of the words of every text, with the text's key; the first column is a place in the text."""
    names = ["doc_id", "text_hash", *names]

    def batch_of(keys: pa.RecordBatch, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        rows, *columns = (np.concatenate(c) for c in zip(*found))
        return pa.RecordBatch.from_arrays([*keys.take(pa.array(rows)).columns, *(pa.array(c.view(np.int64)) for c in columns)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, found, size = batch.select(["doc_id", "text_hash"]), [], 0
            marks = batch.column("marks") if "marks" in batch.schema.names else None
            for row, text in enumerate(batch.column("text")):
                for first, words in word_blocks(text.as_py(), least - 1):
                    if len(words) < least:
                        continue
                    at, *columns = find(words, least) if marks is None else find(words, least, first, marks[row])
                    found.append((np.full(len(at), row), first + at, *columns))
                    size += len(at)
                    if size >= BATCH_ROWS:
                        yield batch_of(keys, found)
                        found, size = [], 0
            if found:
                yield batch_of(keys, found)

    return texts.mapInArrow(run, ", ".join(f"{name} long" for name in names))


def later_copies(rows: DataFrame, groups: DataFrame, same: list[str], least: int) -> DataFrame:
    """Words (first, after the last) of the stretches that agree in ``same`` with an earlier one.

    ``groups`` is stored, so that adaptive execution can split the join where one passage has very many copies.
    """
    later = rows.join(groups.where("copies > 1"), same).where(F.struct("doc", "at") != F.struct("first.doc", "first.at"))
    # A copy that overlaps the first one in its own document loses only what lies beyond it.
    within = F.when(F.col("first.doc") == F.col("doc"), F.col("first.at") + least).otherwise(0)
    return later.select("doc", F.greatest("at", within).alias("start"), (F.col("at") + F.col("n") + (least - 1)).alias("end"))


def grouped(rows: DataFrame, same: list[str]) -> DataFrame:
    """The first of the stretches that agree in ``same``, and how many there are; copies are combined before they move."""
    return rows.groupBy(*same).agg(F.min(F.struct("doc", "at", "n")).alias("first"), F.count("*").alias("copies"))


def merged(spans: DataFrame) -> DataFrame:
    """One row per document with its spans as ``ranges`` in order that neither overlap nor touch."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for spans in batch.column("spans"):
                start, end = (spans.values.field(name).to_numpy() for name in ("start", "end"))
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.concatenate([[True], start[1:] > end[:-1]]))
                starts.append(start[new])
                ends.append(end[np.append(new[1:], len(end)) - 1])
            lists = [pa.array(c, pa.list_(pa.int64())) for c in (starts, ends)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *lists], ["doc_id", "text_hash", "starts", "ends"])

    grouped = spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans")).select("doc.*", "spans")
    return grouped.mapInArrow(merge, "doc_id long, text_hash long, starts array<long>, ends array<long>")


def repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """For every document with later copies of passages, the ranges of words to delete.

    Returns ``doc`` (id and text hash), ``starts`` and ``ends`` (exclusive).
    """
    doc, whole = F.struct("doc_id", "text_hash").alias("doc"), ["anchor", "whole"]
    binary = lambda docs: docs.where("text is not null").select(*document_key(), F.col("text").cast("binary"))
    with scratch_tables(docs.sparkSession, "passages") as stage:
        found = stage(_by_text(binary(docs), ["at", "n", *whole], stretches, least), "stretches")
        repeated = stage(found.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor"), "repeated-anchors")
        found = stage(found.join(repeated, "anchor").select(doc, "at", "n", *whole), "repeated-stretches")
        groups = stage(grouped(found, whole), "different-stretches")

        # Only where different stretches have the same anchor are single windows compared, those of one copy of each.
        shared = stage(groups.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor"), "shared-anchors")
        marks = groups.join(shared, "anchor").select("first.*").groupBy("doc").agg(F.collect_list(F.struct("at", "n")).alias("marks"))
        marks = stage(marks, "marks")
        texts = binary(split_by_key(docs, marks)[0])
        marked = texts.withColumn("doc", doc).join(marks, "doc").select("doc_id", "text_hash", "text", "marks")
        windows = stage(_by_text(marked, ["at", "high", "low"], marked_windows, least), "windows")
        windows = windows.select(doc, "at", F.lit(1).cast("long").alias("n"), "high", "low")
        same_windows = stage(grouped(windows, ["high", "low"]).where("copies > 1"), "repeated-windows")

        spans = later_copies(found, groups, whole, least).unionByName(later_copies(windows, same_windows, ["high", "low"], least))
        return staged(merged(spans.where("start < end")).select(doc, "starts", "ends"), "repeated-passages")


def without_words(text: str, starts: list[int], ends: list[int]) -> str:
    """The text without some ranges of words; of the space around a gap, the side with more line breaks stays."""
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in zip(starts, ends):
        after = text[words[end - 1][1] : words[end][0]] if end < len(words) else ""
        if start:
            kept.append(text[at : words[start - 1][1]])
            if after:
                kept.append(max(text[words[start - 1][1] : words[start][0]], after, key=lambda space: space.count("\n")))
        at = words[end][0] if after else len(text)
    return "".join(kept) + text[at:]


def drop_repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """All documents, with later copies of passages of ``least`` words or more removed from their texts.

    A passage is a run of words between white space, whatever that space is.
    Its first copy, by ``doc_id`` and then place, stays; ids order nulls first.
    Documents keep their other columns, and stay with an empty text when
    nothing else was in them.  Null and empty texts are returned as they are.
    Rows that repeat both id and text count as one document.
    """

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without_words(t, a, b) for t, a, b in zip(texts, starts, ends)], dtype=object)

    cuts = repeated_passages(docs, least)
    touched, whole = split_by_key(docs, cuts)
    cuts = cuts.withColumnsRenamed({"doc": "_doc", "starts": "_starts", "ends": "_ends"})
    found = touched.withColumn("_key", F.struct(*document_key())).join(cuts, F.col("_key") == F.col("_doc"), "left")
    cut = F.col("_starts").isNotNull()
    text = F.when(cut, shortened(F.when(cut, F.col("text")), F.col("_starts"), F.col("_ends"))).otherwise(F.col("text"))
    return whole.unionByName(found.withColumn("text", text).select(*docs.columns))
