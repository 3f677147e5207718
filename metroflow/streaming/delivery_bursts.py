"""Files that landed together, so that derived tables are refreshed once per delivery round.

Raw lines are read as a stream.  A file arrives with the earliest of its lines,
and files that follow each other by less than a gap form a burst.  A burst is
closed once the stream has seen an arrival a whole gap after its end; files that
come later all the same are reported and still join it.

What is kept beside the checkpoint:

* ``files``: the files of every micro-batch;
* ``bursts``: begin and end of all bursts after each micro-batch, which is what the
  next one needs to know of the past, and as long as the calendar at most;
* ``late``: files that were read after their burst had closed.

All are partitions of their micro-batch, so one that is run again replaces them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metroflow.schema import RAW_LINES_SCHEMA

GAP = "6 hours"
FILES = "source_file string, arrived_at timestamp, lines long, ingest_batch long"
BURSTS = "burst_start timestamp, burst_end timestamp, ingest_batch long"


def _micros(gap: str) -> Column:
    start = F.lit("2000-01-01").cast("timestamp")
    return F.unix_micros(start + F.expr(f"interval {gap}")) - F.unix_micros(start)


def joined_spans(spans: DataFrame, gap: str = GAP) -> DataFrame:
    """Add to every (first, last) the begin and end of the burst it belongs to.

    The rows are ordered in one task, so ``spans`` should be few: see ``arrival_spans``.
    """
    in_order = Window.orderBy("first", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.unix_micros("first") - F.unix_micros(before) >= _micros(gap))
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("burst", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    burst = Window.partitionBy("burst")
    return numbered.withColumns({"burst_start": F.min("first").over(burst), "burst_end": F.max("last").over(burst)}).drop("begins", "burst")


def _stretch(arrived_at: str, gap: str) -> Column:
    return F.floor(F.unix_micros(arrived_at) / _micros(gap))


def arrival_spans(files: DataFrame, gap: str = GAP) -> DataFrame:
    """First and last arrival in every stretch of time as long as the gap.

    Files of one stretch always belong together, so bursts are found from these
    rows, which the calendar limits, instead of from the files.
    """
    return files.groupBy(_stretch("arrived_at", gap).alias("stretch")).agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))


def _overwrite(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.withColumn("ingest_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("ingest_batch").parquet(path)


def start_burst_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    gap: str = GAP,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed and stops."""
    stream = spark.readStream.schema(RAW_LINES_SCHEMA)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        files = batch.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"), F.count("*").alias("lines"))
        _overwrite(files, f"{state_dir}/files", batch_id)
        files = spark.read.schema(FILES).parquet(f"{state_dir}/files").where(F.col("ingest_batch") == batch_id)
        if batch_id:
            known = spark.read.schema(BURSTS).parquet(f"{state_dir}/bursts").where(F.col("ingest_batch") == batch_id - 1)
        else:
            known = spark.createDataFrame([], BURSTS)
        arrived = arrival_spans(files, gap)
        earlier = known.select(F.lit(None).cast("bigint").alias("stretch"), F.col("burst_start").alias("first"), F.col("burst_end").alias("last"))
        bursts = joined_spans(arrived.unionByName(earlier), gap)
        _overwrite(bursts.select("burst_start", "burst_end").distinct(), f"{state_dir}/bursts", batch_id)
        clock = known.agg(F.max("burst_end").alias("clock"))
        closed = F.unix_micros("clock") - F.unix_micros("burst_end") >= _micros(gap)
        late = bursts.where("stretch is not null").crossJoin(F.broadcast(clock)).where(closed).select("stretch", "burst_start")  # the clock is one row
        found = files.withColumn("stretch", _stretch("arrived_at", gap)).join(late, "stretch")
        _overwrite(found.select("source_file", "arrived_at", "burst_start"), f"{state_dir}/late", batch_id)

    writer = stream.parquet(landing_dir).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_late_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """Files read after their burst had closed, with the burst they joined as it was then."""
    return spark.read.schema("source_file string, arrived_at timestamp, burst_start timestamp, ingest_batch long").parquet(f"{state_dir}/late")


def read_bursts(spark: SparkSession, state_dir: str, gap: str = GAP) -> DataFrame:
    """All bursts of the files read so far: burst_start, burst_end, source_files and lines."""
    stored = spark.read.schema(FILES).parquet(f"{state_dir}/files")
    files = stored.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"), F.sum("lines").alias("lines"))
    bursts = joined_spans(arrival_spans(files, gap), gap).select("stretch", "burst_start", "burst_end")
    return files.withColumn("stretch", _stretch("arrived_at", gap)).join(bursts, "stretch").groupBy("burst_start", "burst_end").agg(
        F.array_sort(F.collect_list("source_file")).alias("source_files"), F.sum("lines").alias("lines"))
