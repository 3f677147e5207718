"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.llm import (
    alignment,
    chat,
    decontamination,
    divergence,
    exact_dedup,
    line_dedup,
    packing,
    quality,
    secret_ledger,
    sharding,
    simhash,
    token_files,
)
from metroflow.llm.tokenizing import tokenizer_file
from metroflow.session import fresh_dir, table_path
from metroflow.sources.tables import read_table


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def _span_list(findings: Column) -> Column:
    return F.array_join(
        F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document, scanned once per distinct text."""
    found = secret_ledger.scan_versions(read_table(spark, data_dir, "documents"), fresh_dir(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    spans = _span_list(F.col("findings"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the row kept of its group of equal texts."""
    marked = exact_dedup.mark_duplicates(spark, table_path(data_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score from compression with dictionaries of good and bad texts."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", quality.held_out().alias("held_out"), quality.score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its later copies of passages that it or earlier documents hold."""
    return line_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens placed in training sequences of at most 2048."""
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    pieces = packing.cut_documents(read_table(spark, data_dir, "documents"), tokenizer, end_id=0, capacity=2048)
    return packing.pack_sequences(pieces, capacity=2048)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in the token files written from all texts."""
    path = fresh_dir(spark, "token-files")
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer, end_id=2)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered once from each participant's point of view."""
    return chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = decontamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hits = found.select("doc_id", "contamination.*")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's plain counts, its distance from its language, and whether it stays."""
    return divergence.judge_documents(read_table(spark, data_dir, "documents"))


def document_alignment(spark: SparkSession, data_dir: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How two tokenizers' ids of every document align, and how common their links are in the corpus."""
    first, second = first or tokenizer_file("byte_bpe_50k.json"), second or tokenizer_file("piece_bpe_32k.model")
    return alignment.align_tokenizers(read_table(spark, data_dir, "documents"), first, second)
