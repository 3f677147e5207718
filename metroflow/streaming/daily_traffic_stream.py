"""Live daily traffic per station while fact deliveries stream in.

Deliveries (all rows of one source_file loaded at one time) land as Parquet
files, a delivery in one or several of them.  A later
delivery of the same source_file withdraws the earlier ones, and a late
delivery may change days long past, so the output is maintained, not
appended:

* state ``deliveries``: (source_file, loaded_at, month) of every delivery;
* state ``rows``: the rows of every delivery, partitioned by month;
* output: per station key and day, the sums over each file's latest
  delivery, partitioned by month.

Each micro-batch records its deliveries and rows, then recomputes only the
months touched by the batch's files (old and new deliveries), replacing those
month partitions.  Rows equal in every column count once, also when they
arrive in different batches, so repeats are removed when a month is
recomputed.  All writes use dynamic partition overwrite keyed by the batch id
or month, so re-running a batch after a failure leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from metroflow.plans.common import by_direction_sums, counted_rows
from metroflow.schema import STORED_FACT_SCHEMA

OUTPUT_COLUMNS = ["station_id", "service_date", "boardings", "alightings", "traffic"]


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def start_daily_traffic_stream(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    output_path: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    deliveries_path = f"{state_dir}/deliveries"
    rows_path = f"{state_dir}/rows"
    stream = spark.readStream.schema(STORED_FACT_SCHEMA)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    stored_rows = spark.read.schema(StructType([*STORED_FACT_SCHEMA.fields]).add("month", "date").add("ingest_batch", "long"))

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.withColumns({"month": F.trunc("service_date", "month"), "ingest_batch": F.lit(batch_id)})
        _overwrite_partitions(arrived.hint("rebalance", "month"), rows_path, ["month", "ingest_batch"])
        deliveries = (
            stored_rows.parquet(rows_path)
            .where(F.col("ingest_batch") == batch_id)
            .select("source_file", "loaded_at", "month", "ingest_batch").distinct()
        )
        _overwrite_partitions(deliveries, deliveries_path, ["ingest_batch"])

        all_deliveries = spark.read.parquet(deliveries_path)
        files = all_deliveries.where(F.col("ingest_batch") == batch_id).select("source_file").distinct()
        touched = (
            all_deliveries.join(files, "source_file", "left_semi")
            .where(F.col("month").isNotNull()).select("month").distinct()
        )
        # Months are calendar-bounded (a few hundred at most): a small list for partition pruning.
        months = [r["month"] for r in touched.collect()]
        if not months:
            return
        latest = all_deliveries.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
        current = (
            stored_rows.parquet(rows_path)
            .where(F.col("month").isin(months))
            .join(latest, ["source_file", "loaded_at"], "left_semi")
            .drop("ingest_batch").distinct()
        )
        boardings, alightings = by_direction_sums(F.col("total"))
        recomputed = (
            counted_rows(current)
            .groupBy("month", F.col("station_key").alias("station_id"), "service_date")
            .agg(boardings.alias("boardings"), alightings.alias("alightings"))
            .withColumn("traffic", F.col("boardings") + F.col("alightings"))
        )
        # Gathered by month, so that a month is one file or a few large ones.
        written = Observation("written months")
        gathered = recomputed.hint("rebalance", "month").observe(written, F.collect_set("month").alias("months"))
        _overwrite_partitions(gathered, output_path, ["month"])
        # A month whose rows were all withdrawn produces no partition to
        # overwrite; empty it explicitly (only partitions this job wrote).
        empty = spark.createDataFrame([], recomputed.drop("month").schema)
        for m in sorted(set(months) - set(written.get["months"])):
            empty.write.mode("overwrite").parquet(f"{output_path}/month={m.isoformat()}")

    writer = stream.parquet(landing_dir).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_daily_traffic_stream(spark: SparkSession, landing_dir: str, state_dir: str, output_path: str,
                             checkpoint_dir: str, files_per_batch: int | None = None) -> None:
    """Process all landed deliveries and return; rerun to continue from the checkpoint."""
    start_daily_traffic_stream(spark, landing_dir, state_dir, output_path, checkpoint_dir, files_per_batch) \
        .awaitTermination()


def read_daily_traffic(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select(*OUTPUT_COLUMNS)
