"""Exact deduplication as a stateful stream with disk-backed state.

Documents arrive as a file stream.  Keyed state, held by RocksDB on the
executors' disks and saved in the checkpoint, keeps for every digest the
largest document id, where that document's text lies, and how many rows
carried the digest.  The state never expires, so a copy is recognised however
long after the first one it arrives, and a stopped run resumes where it was.
A digest alone never decides: each hit is compared with the stored text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.llm.common import ascii_lower, text_or_empty
from metroflow.session import fresh_dir, staged

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # one store per partition: reserve no disk ahead
}


def sha256_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _located(rows: DataFrame, digest) -> DataFrame:
    """Each row's normalised text, its digest, and its place: id first, then file and row number."""
    text = ascii_lower(text_or_empty())
    place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return rows.select(text.alias("text"), digest(text).alias("digest"), place.alias("place"))


def update_state(spark: SparkSession, path: str, state_path: str, digest=sha256_digest, files_per_batch: int | None = None) -> None:
    """Take in every document file under ``path`` that the state in ``state_path`` has not seen yet."""
    schema = spark.read.parquet(path).schema
    source = spark.readStream.schema(schema)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, the path may name a single file as well as a folder of files.
    arrived = _located(source.parquet(f"{path[:-1]}[{path[-1]}]"), digest).drop("text")
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        (
            arrived.groupBy("digest")
            .agg(F.max("place").alias("kept"), F.count("*").alias("copies"))
            .writeStream.outputMode("update")
            .format("noop")
            .option("checkpointLocation", state_path)
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The state as a table: ``digest``, ``kept`` (place of the row that stays) and ``copies``."""
    state = spark.read.format("statestore").load(state_path)
    kept, copies = state.schema["value"].dataType.names
    return state.select("key.digest", F.col("value")[kept].alias("kept"), F.col("value")[copies].alias("copies"))


def mark_duplicates(spark: SparkSession, path: str, state_path: str | None = None, digest=sha256_digest, files_per_batch: int | None = None) -> DataFrame:
    """Tell for every document under ``path`` which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  The row with the largest ``doc_id`` stays (of rows repeating that
    id, the last stored one; null ids come last).  Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``digest``, one row per stored
    row.  An empty table gives an empty result.
    """
    state_path = state_path or fresh_dir(spark, "exact-dedup-state")
    update_state(spark, path, state_path, digest, files_per_batch)
    rows = _located(spark.read.parquet(path), digest)
    alone = F.col("copies") == 1
    seen = staged(
        rows.join(read_state(spark, state_path), "digest").withColumn("text", F.when(~alone, F.col("text"))),
        "exact-dedup-seen",
    )
    stays = F.col("place") == F.col("kept")
    hits = seen.where(~alone & ~stays)
    stored = seen.where(~alone & stays).select(F.col("kept").alias("at"), F.col("text").alias("stored_text"))
    same = F.col("text") == F.col("stored_text")
    compared = hits.join(stored, F.col("kept") == F.col("at")).select(
        "digest", "place", "kept", "copies", same.alias("same"), F.when(~same, F.col("text")).alias("other_text")
    )
    untouched = seen.where(alone | stays).select(
        "digest", "place", "kept", "copies", F.lit(True).alias("same"), F.lit(None).cast("string").alias("other_text")
    )
    checked = staged(untouched.unionByName(compared), "exact-dedup-checked")
    strangers = checked.where(~F.col("same"))
    if not strangers.isEmpty():
        checked = _separate(checked, strangers)
    return checked.select(
        F.col("place.doc_id").alias("doc_id"),
        F.col("kept.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("place") == F.col("kept")).alias("kept"),
        "digest",
    )


def _separate(checked: DataFrame, strangers: DataFrame) -> DataFrame:
    """Group rows that share a digest but not the stored text by their own full text."""
    counted = strangers.groupBy("digest").agg(F.count("*").alias("others"))
    true_copies = (
        checked.where("same")
        .join(counted, "digest", "left")
        .withColumn("copies", F.col("copies") - F.coalesce("others", F.lit(0)))
    )
    groups = strangers.groupBy("digest", "other_text").agg(F.max("place").alias("kept"), F.count("*").alias("copies"))
    regrouped = strangers.select("digest", "other_text", "place").join(groups, ["digest", "other_text"])
    columns = ["digest", "place", "kept", "copies"]
    return true_copies.select(columns).unionByName(regrouped.select(columns))
