"""Alignment of two tokenizers over whole texts, and corpus-wide counts of the ids that end together.

Both tokenizers cover the same bytes.  Offsets where a token of each ends cut
them into groups, and the two ids that end there are linked.  How often a pair
of ids is linked in the whole corpus needs a count outside memory: every batch
of documents becomes one run of its pairs, sorted with the second tokenizer's id
first and stored with zstd.  The runs are partitioned by that id and merged in
the same order by Spark's external sort, so each pair's count and the highest
count of each second id come out in one pass and stream back to the batches.

Runs hold a pair once for each batch, not once for each document, so that even a
pair that a third of all links share is spread evenly.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from metroflow.llm.common import text_or_empty
from metroflow.llm.tokenizing import UNEVEN, WORD_START, slices
from metroflow.session import staged

BATCH_LINKS = 4_000_000
ROWS_OUT = 2_000
ALIGNED = (
    "batch long, doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, links binary, "
    "run array<struct<b: int, a: int, times: long>>"
)
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


def spaced_words(text: str) -> list[str]:
    """Cut a text that begins with a space before every single space between two other characters, and drop these spaces."""
    if text[1:2] == " " or text[-1:] == " " or any(space in text for space in UNEVEN):
        return [part[1:] for part in WORD_START.split(text)]
    return text[1:].split(" ")


class PairEncoder:
    """Aligns both tokenizers' ids of a text, remembering the words it met.

    Neither vocabulary joins text across the single space before a word, so both
    have a token ending there and words can be aligned one by one.
    """

    def __init__(self, definition: str, model: bytes, remember: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        self.second = SentencePieceProcessor(model_proto=model)
        alphabet = byte_level_alphabet()
        vocabulary = self.first.get_vocab(with_added_tokens=False)
        self.first_size = {i: len(token) for token, i in vocabulary.items() if all(c in alphabet for c in token)}
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))
        ]
        self.remember = remember
        self.known: dict[str, tuple[bytes, bytes, int, int] | None] = {}

    def align(self, text: str) -> tuple[bytes, bytes, int, int] | None:
        """Groups as text, linked pairs as 64-bit integers, and both token counts; None if the bytes differ."""
        found = []
        for part in slices(" " + text):
            words = spaced_words(part)
            aligned = list(map(self.known.get, words, [()] * len(words)))
            if () in aligned:
                learned = self._learn([word for word, known in zip(words, aligned) if known == ()])
                aligned = [learned[word] if known == () else known for word, known in zip(words, aligned)]
                if len(self.known) < self.remember:
                    self.known.update(learned)
            if None in aligned:
                return None
            found += aligned
        groups, links, n_a, n_b = zip(*found)
        return b";".join(groups), b"".join(links), sum(n_a), sum(n_b)

    def _learn(self, words: list[str]) -> dict[str, tuple[bytes, bytes, int, int] | None]:
        """Alignments of new words with the space before them, which the second tokenizer adds itself."""
        words = list(dict.fromkeys(words))
        firsts = self.first.encode_batch_fast([f" {word}" for word in words], add_special_tokens=False)
        seconds = self.second.encode(words, num_threads=1)
        return {word: self._align(word, a.ids, b) for word, a, b in zip(words, firsts, seconds)}

    def _align(self, word: str, a: list[int], b: list[int]) -> tuple[bytes, bytes, int, int] | None:
        pieces = [self.second_bytes[i] for i in b]
        if b"".join(pieces) != f" {word}".encode():
            return None
        a_names, b_names = list(map(str, a)), list(map(str, b))
        a_ends = dict(zip(accumulate([self.first_size[i] for i in a]), range(1, len(a) + 1)))
        groups, links, a_from, b_from = [], array("q"), 0, 0
        for b_to, end in enumerate(accumulate(map(len, pieces)), 1):
            if a_to := a_ends.get(end):
                groups.append(",".join(a_names[a_from:a_to]) + "|" + ",".join(b_names[b_from:b_to]))
                links.append(b[b_to - 1] << 32 | a[a_to - 1])
                a_from, b_from = a_to, b_to
        return ";".join(groups).encode(), links.tobytes(), len(a), len(b)


@lru_cache(maxsize=1)
def pair_encoder(definition: str, model: bytes) -> PairEncoder:
    """One encoder per Python worker, so later tasks profit from what earlier ones learned."""
    return PairEncoder(definition, model)


def _align_batches(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Every document with its links as places in its batch's run; the run is on a row of its own, without ``groups_sha256``."""
    context = docs.sparkSession.sparkContext
    files = context.broadcast((Path(first).read_text(encoding="utf-8"), Path(second).read_bytes()))
    names = [c.split()[0] for c in ALIGNED.split(", ")[:7]] + ["run"]
    run_type = pa.list_(pa.struct([("b", pa.int32()), ("a", pa.int32()), ("times", pa.int64())]))
    types = [*[pa.int64()] * 5, pa.string(), pa.binary(), run_type]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def closed(batch: int, rows: list[tuple], links: list[bytes]) -> Iterator[pa.RecordBatch]:
        places, pairs = pd.factorize(np.frombuffer(b"".join(links), "<i8"), sort=True)
        times = np.bincount(places, minlength=len(pairs))
        places, at = places.astype("<u4"), 0
        for start in range(0, len(rows), ROWS_OUT):
            out = []
            for row in rows[start : start + ROWS_OUT]:
                out.append((batch, *row, places[at : at + row[3]].tobytes(), None))
                at += row[3]
            yield table(out)
        columns = [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(times)]
        run = pa.ListArray.from_arrays([0, len(pairs)], pa.StructArray.from_arrays(columns, fields=list(run_type.value_type)))
        empty = [pa.array([batch])] + [pa.nulls(1, t) for t in types[1:7]]
        yield pa.RecordBatch.from_arrays([*empty, run], names)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(*files.value)
        batch, rows, links, size = TaskContext.get().partitionId() << 32, [], [], 0
        for doc_id, text in ((i.as_py(), t.as_py()) for part in batches for i, t in zip(*part.columns)):
            groups, linked, n_a, n_b = (text and encoder.align(text)) or (b"", b"", 0, 0)
            rows.append((doc_id, n_a, n_b, len(linked) // 8, sha256(groups).hexdigest() if groups else ""))
            links.append(linked)
            size += len(linked) // 8
            if size >= BATCH_LINKS:
                yield from closed(batch, rows, links)
                batch, rows, links, size = batch + 1, [], [], 0
        if rows:
            yield from closed(batch, rows, links)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")).mapInArrow(aligned, ALIGNED)


def _count_pairs(aligned: DataFrame) -> DataFrame:
    """For every pair of every run: its links in the whole corpus, and whether no other pair of its second id has more."""
    runs = aligned.where("run is not null").select("batch", F.posexplode("run").alias("place", "pair"))
    pairs = runs.select("batch", "place", "pair.*").repartition("b")
    counted = pairs.withColumn("links", F.sum("times").over(Window.partitionBy("b", "a")))
    return counted.select("batch", "place", "links", (F.col("links") == F.max("links").over(Window.partitionBy("b"))).alias("best"))


def align_tokenizers(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Token counts, groups and links of every document under two tokenizers, with their corpus-wide counts.

    ``first`` is the file of a byte-level vocabulary, which encodes a space and
    the text; ``second`` a SentencePiece model, which adds the space itself.
    ``n_best`` counts the links whose pair is the most frequent of its second id,
    ties included; ``count_sum`` adds up the counts of all links.  Null and empty
    texts, and texts that the second tokenizer changes, have no tokens: zeros and
    an empty ``groups_sha256``.  Repeated rows and ids stay separate and count
    separately; other columns are not used.
    """
    aligned = staged(_align_batches(docs, first, second), "aligned-documents", compression="zstd")
    documents, counts = aligned.where("groups_sha256 is not null").drop("run"), _count_pairs(aligned)
    names = [c.split()[0] for c in RESULT.split(", ")]

    def contributed(rows: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["place"].to_numpy())
        links = counts["links"].to_numpy()[order]
        best = counts["best"].to_numpy()[order].astype(np.int64)
        places = [np.frombuffer(linked, "<u4") for linked in rows["links"].to_pylist()]
        n_best = pa.array([int(best[p].sum()) if len(p) else 0 for p in places], pa.int64())
        count_sum = pa.array([int(links[p].sum()) if len(p) else 0 for p in places], pa.int64())
        columns = [rows["doc_id"], rows["n_a"], rows["n_b"], rows["n_links"], rows["n_links"], n_best, count_sum, rows["groups_sha256"]]
        return pa.table(columns, names=names)

    return documents.groupBy("batch").cogroup(counts.groupBy("batch")).applyInArrow(contributed, RESULT)
