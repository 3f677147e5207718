"""From raw documents to packed training sequences, one corpus operator after another.

Every stage is written to the shared folder and read back as the next one's
documents, so each works on all that its predecessor kept and a failed run can
be looked into stage by stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.llm import decontamination, line_dedup, packing, quality, simhash
from metroflow.llm.common import document_key
from metroflow.llm.tokenizing import tokenizer_file
from metroflow.session import staged
from metroflow.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.score(model) >= 0.3)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of passages out of the texts; every document stays."""
    return line_dedup.drop_repeated_passages(docs)


def _stored_fingerprints(spark: SparkSession, prints: DataFrame, sf_dir: str) -> DataFrame:
    """Fingerprints of texts as they are stored, for those cut since: they are shorter than ``n_chars`` says."""
    stored = read_table(spark, sf_dir, "documents").select("doc_id", "n_chars", simhash.fingerprint_column().alias("whole"))
    whole = stored.groupBy("doc_id", "n_chars").agg(F.min("whole").alias("whole"))
    text = F.when(F.col("chars") < F.col("n_chars"), F.col("whole"))
    return prints.join(whole, ["doc_id", "n_chars"], "left").withColumn("whole", F.coalesce(text, F.col("print")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest id; null ids come last.

    A near copy that lost its repeated passages no longer looks like one, so
    texts are compared as they are stored first, and then as they are now.
    Rows are told apart by id and text, so a null or reused id never takes
    another text with it.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), *document_key())
    sizes = ["doc_id", "n_chars"] if "n_chars" in docs.columns else []
    prints = staged(docs.select(key.alias("key"), *sizes, F.length("text").alias("chars"), simhash.fingerprint_column().alias("print")), "fingerprints-now")
    kept = prints.select("key").distinct()
    if sizes:
        whole = _stored_fingerprints(spark, prints, sf_dir).select(F.col("key").alias("doc_id"), F.col("whole").alias("print"))
        kept = staged(simhash.group_fingerprints(whole).select(F.col("component_id").alias("key")).distinct(), "kept-whole-texts")
    now = prints.join(kept, "key", "left_semi").select(F.col("key").alias("doc_id"), "print")
    kept = simhash.group_fingerprints(now).select(F.col("component_id").alias("_kept")).distinct()
    keyed = docs.withColumn("_key", key)
    return keyed.join(kept, F.col("_key") == F.col("_kept"), "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold too much benchmark text."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    pieces = packing.cut_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=0, capacity=2048)
    return packing.pack_sequences(pieces, capacity=2048)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_passages),
    ("simhash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed sequences' pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
