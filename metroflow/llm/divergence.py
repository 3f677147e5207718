"""Quality rules: plain counts of a text, and how far its characters and words are from its language's.

A document's histograms, one of character classes and one of its language's
common words, are compared with those of the language by the Jensen-Shannon
distance.  A short text strays by chance alone, so the limits widen with the
inverse square root of its words, and texts below a minimum length are judged
by the plain counts only.

The languages' references come from the documents themselves.  A word is common
when it makes up at least ``COMMON`` of its language's words; all others are
counted together.  Every language has a reference.  Those of languages with at
least ``LANGUAGE`` of all words are few and go to every task; documents in rarer
languages are joined with theirs, so any number of languages will do.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflow.llm.common import text_or_empty
from metroflow.session import staged

COMMON, LANGUAGE, SLACK = 0.002, 0.01, 0.1
MINIMUM_WORDS = 50
BLOCK_WORDS = 1_000_000
SEPARATORS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
PLAIN_WORDS = bytes(
    byte + 32 if chr(byte) in string.ascii_uppercase else 32 if byte < 32 or chr(byte) in string.punctuation else byte
    for byte in range(256)
)
CHARACTER_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    SEPARATORS,
    b".,;:?!'\"()-",
    bytes(range(0xC2, 0xE0)),  # first bytes of characters of two bytes: accented letters, Greek, Cyrillic, ...
    bytes(range(0xE0, 0xF5)),  # and of three or four
]
CONTINUATION = bytes(range(0x80, 0xC0))


def _classes_of_bytes() -> np.ndarray:
    """Class of every byte value; symbols and control characters come after the named classes, continuation bytes last."""
    numbers = np.full(256, len(CHARACTER_CLASSES))
    for number, members in enumerate(CHARACTER_CLASSES):
        numbers[list(members)] = number
    numbers[list(CONTINUATION)] = len(CHARACTER_CLASSES) + 1
    return numbers


CLASS_OF = _classes_of_bytes()

REFERENCE = ["word_times", "word_shares", "class_shares"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURED = f"doc_id long, lang string, {', '.join(f'{c} long' for c in COUNTS)}, classes array<int>, common array<int>, copy long"


@dataclass
class Limits:
    """Distances above ``base + spread / sqrt(words)`` reject a document."""

    word_base: float = 0.2
    word_spread: float = 1.6
    class_base: float = 0.1
    class_spread: float = 1.5


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of three that occur twice or more in the text, the first occurrence included."""
    if len(words) < 4:
        return 0
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, run, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = times[run] > 1
    inside = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        inside[shift : shift + len(again)] |= again
    return int(inside.sum())


def plain_counts(text: bytes) -> tuple[int, ...]:
    """The counts named in ``COUNTS``, from the text's UTF-8 bytes."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, SEPARATORS + CONTINUATION)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _frequent_words(docs: DataFrame) -> DataFrame:
    """For every language, all of its common words and perhaps a few that just miss the share.

    Columns: lang, vocabulary, and whether the language is ``large``.

    Every block of words reports those with a tenth of the share, so a word's
    sum lacks less than that tenth, and no language gets more than
    ``1 / (0.9 * COMMON)`` words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str | None, Counter] = defaultdict(Counter)
        pending = 0

        def report() -> pa.RecordBatch:
            rows = []
            for lang, words in found.items():
                size = words.total()
                rows.append((lang, None, size))
                rows += [(lang, word, times) for word, times in words.items() if times >= SLACK * COMMON * size]
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.binary(), pa.int64()))], ["lang", "word", "times"]
            )

        for batch in batches:
            for lang, text in zip(*batch.columns):
                words = text.as_py().encode().translate(PLAIN_WORDS).split()
                found[lang.as_py()].update(words)
                pending += len(words)
                if pending >= BLOCK_WORDS:
                    yield report()
                    pending = 0
        if found:
            yield report()

    texts = docs.select(F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text"))
    counted = texts.mapInArrow(count, "lang string, word binary, times long").groupBy("lang", "word").agg(F.sum("times").alias("times"))
    counted = staged(counted, "frequent-words")
    sizes = counted.where("word is null").select(F.col("lang").alias("_lang"), F.col("times").alias("size"))
    # A language's own size passes the filter too, so one without common words stays, with an empty list.
    kept = counted.join(sizes, F.col("lang").eqNullSafe(F.col("_lang"))).where(F.col("times") >= (1 - SLACK) * COMMON * F.col("size"))
    large = F.max("size") >= LANGUAGE * sizes.agg(F.sum("size")).scalar()
    return staged(kept.groupBy("lang").agg(F.sort_array(F.collect_list("word")).alias("vocabulary"), large.alias("large")), "common-words")


def _with_rare(rows: DataFrame, large: Iterable[str | None], table: DataFrame) -> DataFrame:
    """Rows with the columns that ``table`` has for their language, null for the large languages."""
    named = [lang for lang in large if lang is not None]
    is_large = F.when(F.col("lang").isNull(), F.lit(None in large)).otherwise(F.col("lang").isin(named))
    rare = table.where(~is_large).withColumnRenamed("lang", "_lang")
    if rare.isEmpty():
        return rows.withColumns({c: F.lit(None).cast(t) for c, t in table.dtypes if c != "lang"})
    joined = rows.where(~is_large).join(rare, F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang")
    return rows.where(is_large).unionByName(joined, allowMissingColumns=True)


def _measure(docs: DataFrame, common: DataFrame, large: dict[str | None, list[bytes]]) -> DataFrame:
    """Plain counts and histograms of every document; the last place of ``common`` counts all other words."""
    numbered = lambda words: {word: i for i, word in enumerate(words)}
    place = {lang: numbered(words) for lang, words in large.items()}
    names = [c.split()[0] for c in MEASURED.split(", ")]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, lang, text, copy, vocabulary in zip(*(c.to_pylist() for c in batch.columns)):
                data, places = text.encode(), place.get(lang, {}) if vocabulary is None else numbered(vocabulary)
                classes = np.bincount(CLASS_OF[np.frombuffer(data, np.uint8)], minlength=len(CHARACTER_CLASSES) + 2)[:-1]
                words = data.translate(PLAIN_WORDS).split()
                bins = [places[word] for word in words if word in places]
                histogram = np.bincount(np.array(bins, dtype=np.int64), minlength=len(places) + 1)
                histogram[-1] = len(words) - len(bins)
                rows.append((doc_id, lang, *plain_counts(data), classes, histogram, copy))
            types = [pa.int64(), pa.string(), *[pa.int64()] * len(COUNTS), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64()]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("lang").cast("string").alias("lang"),
        text_or_empty().alias("text"),
        F.xxhash64(text_or_empty()).alias("copy"),
    )
    return _with_rare(texts, large, common.select("lang", "vocabulary")).mapInArrow(measured, MEASURED)


def base_failed() -> Column:
    """Too few words, or over half of them inside repeated runs."""
    return (F.col("n_words") < MINIMUM_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _sums(rows: DataFrame, counts: str, share: bool, name: str) -> DataFrame:
    """Per language, the sum of a histogram over all rows; with ``share``, of its parts in whole millionths.

    Whole numbers add up to the same sum in any order.
    """
    total = F.greatest(F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(1).cast("long"))
    value = (F.floor(F.col("value").cast("double") * 1_000_000 / F.col("total")) if share else F.col("value")).cast("long")
    long = rows.select("lang", total.alias("total"), F.posexplode(counts).alias("place", "value"))
    sums = long.groupBy("lang", "place").agg(F.sum(value).cast("double").alias("number"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "number")))["number"]
    return sums.groupBy("lang").agg(in_order.alias("sums")).withColumn("name", F.lit(name))


def _references(measured: DataFrame) -> DataFrame:
    """For every language with sound documents: how often its words occur, and the mean shares of words and character classes."""
    sound = measured.where(~base_failed()).dropDuplicates(["lang", "copy"]).drop("copy")
    sums = _sums(measured, "common", False, REFERENCE[0])
    for counts, name in zip(("common", "classes"), REFERENCE[1:]):
        sums = sums.unionByName(_sums(sound, counts, True, name))
    found = sums.groupBy("lang").agg(*[F.max(F.when(F.col("name") == name, F.col("sums"))).alias(name) for name in REFERENCE])
    return staged(found.where(F.col(REFERENCE[1]).isNotNull()), "language-references")


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Distance of every row of ``counts`` from the reference: 0 for equal shares, 1 for nothing in common."""
    p, q = _shares(counts), np.broadcast_to(_shares(reference), counts.shape)
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        return np.sum(a * np.log2(np.divide(a, middle, out=np.ones_like(a), where=a > 0)), axis=1)

    return np.sqrt(np.clip((divergence(p) + divergence(q)) / 2, 0, 1))


def judge_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Plain counts, ``base_failed``, both distances and ``kept`` for every document.

    Null texts count as empty and fail the plain rules; so does any text with
    fewer than ``MINIMUM_WORDS`` words.  Null languages form a language of their
    own.  Distances are null where no document of a language passes the plain
    rules.  Repeated rows and ids stay separate rows with equal results;
    other columns than ``doc_id``, ``lang`` and ``text`` are not used.
    """
    common = _frequent_words(docs)
    large = {row["lang"]: [bytes(word) for word in row["vocabulary"]] for row in common.where("large").collect()}
    measured = staged(_measure(docs, common, large), "text-measures")
    found = _references(measured)
    is_large = found.join(common.where("large").select(F.col("lang").alias("_lang")), F.col("lang").eqNullSafe(F.col("_lang")), "left_semi")
    references = {row["lang"]: [np.array(row[name]) for name in REFERENCE] for row in is_large.collect()}

    def judged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["word_distance"], frame["class_distance"] = np.nan, np.nan
            for lang, rows in frame.groupby("lang", dropna=False):
                own = rows.iloc[0][REFERENCE]
                reference = references.get(None if pd.isna(lang) else lang) if own.iloc[0] is None else own
                if reference is None:
                    continue
                times, words, classes = reference
                bins = times[:-1] >= COMMON * times.sum()
                histograms = folded(np.stack(rows["common"]).astype(float), bins)
                frame.loc[rows.index, "word_distance"] = jensen_shannon(histograms, folded(words, bins))
                frame.loc[rows.index, "class_distance"] = jensen_shannon(np.stack(rows["classes"]).astype(float), classes)
            yield frame.drop(columns=["lang", "common", "classes", "copy", *REFERENCE])

    schema = f"doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, word_distance double, class_distance double"
    distances = _with_rare(measured, large, found).mapInPandas(judged, schema).withColumns(
        {c: F.nanvl(c, F.lit(None).cast("double")) for c in ("word_distance", "class_distance")}
    )
    chance = 1 / F.sqrt(F.greatest("n_words", F.lit(1)))
    strays = (F.col("word_distance") > limits.word_base + limits.word_spread * chance) | (
        F.col("class_distance") > limits.class_base + limits.class_spread * chance
    )
    return distances.withColumn("base_failed", base_failed()).withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(strays, F.lit(False))
    )


def folded(histogram: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Histograms over the chosen bins, everything else added to the last place."""
    kept = histogram[..., :-1][..., bins]
    return np.concatenate([kept, histogram.sum(axis=-1, keepdims=True) - kept.sum(axis=-1, keepdims=True)], axis=-1)
