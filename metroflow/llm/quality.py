"""Text quality from how well two zstandard dictionaries compress a text.

One dictionary is trained on pieces of good texts and one on pieces of bad
ones.  A text is compressed window by window with both; the difference of the
two sizes, normalised by the larger, says which kind it resembles, and the
compressed share of its bytes exposes texts that merely repeat themselves.  A
logistic curve fitted on labelled texts that neither dictionary has seen turns
the two into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflow.llm.common import text_or_empty

WINDOW = 256  # bytes compressed at a time: long texts weigh a dictionary as much as short ones
DICTIONARY_BYTES = 65536
FRAME_BYTES = 6  # what zstandard adds to every window
SHORT = 40  # bytes that pull the features of very short texts towards neutral


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def windows(text: bytes, size: int = WINDOW) -> list[bytes]:
    return [text[i : i + size] for i in range(0, len(text), size)]


def train_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of the windows' common strings, or the texts themselves if there are too few to train on."""
    pieces = [piece for text in texts for piece in windows(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[:DICTIONARY_BYTES] or b" " * 8


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=3,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_checksum=False,
        write_content_size=False,
        write_dict_id=False,
    )


def features(text: bytes, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float, float]:
    """Constant, normalised size difference, and log share of the bytes left by the better dictionary."""
    as_good = as_bad = 0
    for piece in windows(text):
        as_good += len(good.compress(piece)) - FRAME_BYTES
        as_bad += len(bad.compress(piece)) - FRAME_BYTES
    difference = (as_bad - as_good) / (max(as_bad, as_good) + SHORT)
    return 1.0, difference, float(np.log((min(as_good, as_bad) + SHORT) / (len(text) + SHORT)))


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Newton's method for weighted, lightly regularised logistic regression."""
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    x, weights = x / scale, np.zeros(x.shape[1])
    for _ in range(steps):
        p = probability(x, weights)
        slope = x.T @ (importance * (y - p)) - ridge * weights
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights / scale


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, chosen by its id, never teaches the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, per_class: int = 3000, longest: int = 50_000) -> QualityModel:
    """Fit dictionaries and curve on labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  At most
    ``per_class`` labelled documents of each class, chosen by a hash of their
    id and each of at most ``longest`` bytes, reach the Spark driver; the
    classes weigh as much as they do among all labels.  Without labels of both
    classes every text gets the same score.
    """
    taught = labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    share = dict(taught.groupBy("quality").count().collect())
    chosen = None
    for kind in (0, 1):
        some = taught.where(F.col("quality") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = some if chosen is None else chosen.unionByName(some)
    text = text_or_empty()
    rows = (
        docs.select("doc_id", text.cast("binary").alias("text"))
        .where(F.length("text") <= longest)
        .join(F.broadcast(chosen), "doc_id")  # at most 2 * per_class ids
        .select("quality", "text", F.xxhash64("doc_id", "text").alias("order"))
        .collect()
    )
    rows.sort(key=lambda r: r["order"])
    by_kind = {kind: [bytes(r["text"]) for r in rows if r["quality"] == kind] for kind in (0, 1)}
    if not by_kind[0] or not by_kind[1]:
        only = 30.0 if by_kind[1] else -30.0 if by_kind[0] else 0.0
        return QualityModel(b" " * 8, b" " * 8, (only, 0.0, 0.0))
    bad, good = (train_dictionary(by_kind[kind][::2]) for kind in (0, 1))
    compressors = compressor(good), compressor(bad)
    x, y, importance = [], [], []
    for kind, texts in by_kind.items():
        unseen = texts[1::2] or texts
        x += [features(text, *compressors) for text in unseen]
        y += [kind] * len(unseen)
        importance += [share[kind] / sum(share.values()) / len(unseen)] * len(unseen)
    weights = fit_logistic(np.array(x), np.array(y), np.array(importance) * len(x))
    return QualityModel(good, bad, tuple(weights.tolist()))


def score(model: QualityModel, text: str = "text") -> Column:
    """Probability from 0 to 1 that a text is good.  Null counts as empty; empty texts get a score too."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = compressor(model.good), compressor(model.bad)
        weights = np.array(model.weights)
        for texts in batches:
            x = np.array([features(text, good, bad) for text in texts]).reshape(-1, 3)
            yield pd.Series(probability(x, weights))

    return scored(text_or_empty(text).cast("binary"))
