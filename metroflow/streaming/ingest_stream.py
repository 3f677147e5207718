"""Incremental ingest: newly landed raw files flow into the year-partitioned fact, each exactly once.

The landing folder holds raw lines as Parquet files (one row per text line,
``metro_raw_lines`` layout).  A raw file may be spread over any number of
landed files.  Keyed state remembers each file's header and holds the lines
that land before it; they leave the state when the header comes.  A
micro-batch touches the state of its own files only, so it costs the same
however many came before.

The checkpoint holds the state and which landed files were processed; each
micro-batch is cleaned with exactly the batch ingest's rules.  Writes are
idempotent per micro-batch: rows go to partitions ``year=Y/ingest_batch=N``
with dynamic partition overwrite, so a batch that is re-run after a failure
replaces its own output instead of doubling it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from metroflow.operators.ingest import INGEST_COLUMNS, accepted_rows, classify_lines, readable_layouts, rejected_rows
from metroflow.schema import RAW_LINES_SCHEMA
from metroflow.session import disk_backed_state

LINE = "line_no int, line string"
SHARES = 16  # parts in which the lines of one file are dealt, so that a huge file is not left to one task


class LinesWithHeader(StatefulProcessor):
    """Gives out the lines of a file's share with its header, holding those that come before it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.header = handle.getValueState("header", "line string")
        self.waiting = handle.getListState("waiting", LINE)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        header = self.header.get()[0] if self.header.exists() else None
        early: list[pd.DataFrame] = []
        for frame in rows:
            first = frame["line_no"] == 1
            if header is None and first.any():
                header = frame.loc[first, "line"].min()
                self.header.update((header,))
                if self.waiting.exists():
                    early.append(pd.DataFrame(list(self.waiting.get()), columns=["line_no", "line"]))
                    self.waiting.clear()
                for held in early:
                    yield self._with_header(key[0], header, held)
                early = []
            lines = frame.loc[~first, ["line_no", "line"]]
            if header is None:
                early.append(lines)
            else:
                yield self._with_header(key[0], header, lines)
        if any(len(held) for held in early):
            self.waiting.appendList([(int(n), line) for held in early for n, line in held.itertuples(index=False)])

    @staticmethod
    def _with_header(source_file: str, header: str, lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"source_file": source_file, "header": header, "line_no": lines["line_no"], "line": lines["line"]})

    def close(self) -> None:
        pass


def lines_without_header(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Landed lines still waiting for the header of their file: source_file, line_no, line."""
    state = spark.read.format("statestore").option("stateVarName", "waiting").load(checkpoint_dir)
    return state.select("key.source_file", "list_element.*")


def _write_batch(df: DataFrame, path: str, partition_by: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def start_incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    fact_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed and stops."""
    stream = spark.readStream.schema(RAW_LINES_SCHEMA)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)

    # Every share of a file needs its header.
    own = F.array(F.pmod(F.hash("line_no"), F.lit(SHARES)))
    shares = F.when(F.col("line_no") == 1, F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(own)
    lines = stream.parquet(landing_dir).select("source_file", F.explode(shares).alias("share"), "line_no", "line")
    complete = lines.groupBy("source_file", "share").transformWithStateInPandas(
        LinesWithHeader(), f"source_file string, header string, {LINE}", "Append", "None")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        headers = batch.select("source_file", F.lit(1).alias("line_no"), F.col("header").alias("line")).distinct()
        classified = classify_lines(batch.drop("header"), readable_layouts(headers)).withColumn("ingest_batch", F.lit(batch_id))
        classified.persist()
        try:
            _write_batch(accepted_rows(classified).withColumn("ingest_batch", F.lit(batch_id)), fact_path, ["year", "ingest_batch"])
            _write_batch(rejected_rows(classified).withColumn("ingest_batch", F.lit(batch_id)), quarantine_path, ["ingest_batch"])
        finally:
            classified.unpersist()
            batch.unpersist()

    writer = complete.writeStream.foreachBatch(process).outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with disk_backed_state(spark):
        return writer.start()


def run_incremental_ingest(spark: SparkSession, landing_dir: str, fact_path: str, quarantine_path: str,
                           checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Process everything landed so far and return (resumable: rerun after more files land)."""
    q = start_incremental_ingest(spark, landing_dir, fact_path, quarantine_path, checkpoint_dir, files_per_batch)
    q.awaitTermination()


def read_streamed_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact loaded by the stream, in ingest column order."""
    return spark.read.parquet(fact_path).select(*INGEST_COLUMNS)
