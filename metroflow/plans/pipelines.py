"""End-to-end batch pipelines: ingest a landed raw batch, publish derived tables."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.operators.headers import file_layouts
from metroflow.operators.ingest import INGEST_COLUMNS, accepted_rows, classify_lines, file_heads, load_report, readable, rejected_rows
from metroflow.plans.reports import daily_totals_all_dates, seasonal_rows
from metroflow.session import staged
from metroflow.sinks.snapshots import publish, read_published, snapshot_path
from metroflow.sinks.writes import append_fact, export_clean_csv, gathered_by_year, read_clean_csv, write_fact


class NothingLoaded(ValueError):
    """A raw batch has no loadable rows."""


@dataclass
class IngestResult:
    """Where an ingest run wrote, and what it counted."""

    fact_path: str
    quarantine_path: str
    report_path: str | None
    lines_read: int
    loaded: int
    rejected: int
    header_lines: int


def ingest_ridership(lines: DataFrame, fact_path: str, quarantine_path: str,
                     report_path: str | None = None) -> IngestResult:
    """Clean a landed raw batch into a year-partitioned fact and a quarantine of rejected lines.

    The lines are parsed once into a staging table that feeds both writes and,
    with ``report_path``, the per-file load report (skipped files and why,
    dropped columns, counts).  All of them are published: the fact's new copy is
    checked against the counts of the parse before readers see it.  A batch
    without loadable rows leaves its quarantine and report, but not the fact, changed.
    """
    spark = lines.sparkSession
    heads = staged(file_heads(lines), "file-heads")
    parsed = classify_lines(lines, readable(file_layouts(heads)))
    classified = staged(parsed.withColumn("line", F.when(F.col("status") == "rejected", F.col("line"))), "parsed-lines")
    counts = {r["status"]: r["n"] for r in classified.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    loaded, rejected, headers = (counts.get(k, 0) for k in ("loaded", "rejected", "header"))

    def validate(path: str) -> None:
        written = spark.read.parquet(path).count()
        if written != loaded:
            raise ValueError(f"staged fact has {written} rows, expected {loaded}")

    publish_table(rejected_rows(classified), quarantine_path, require_rows=False)
    if report_path is not None:
        publish_table(load_report(lines, classified, heads), report_path, require_rows=False)
    if loaded == 0:
        raise NothingLoaded("the batch has no loadable rows; stored data is left as it is")
    publish(spark, fact_path, lambda path: write_fact(accepted_rows(classified), path), validate)
    return IngestResult(fact_path, quarantine_path, report_path, loaded + rejected + headers, loaded, rejected,
                        headers)


def read_ingested(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact written by an ingest, in ingest column order."""
    return read_published(spark, fact_path).select(*INGEST_COLUMNS)


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None, require_rows: bool = True) -> int:
    """Create or replace the published table at ``path`` and return its new version.

    With ``require_rows`` an empty result never replaces a stored table.
    """
    spark = df.sparkSession

    def validate(copy: str) -> None:
        if require_rows and spark.read.parquet(copy).isEmpty():
            raise ValueError(f"refusing to replace {path} with an empty table")

    return publish(spark, path, lambda copy: df.write.partitionBy(*partition_by or []).parquet(copy), validate)


def publish_clean_csv(rows: DataFrame, path: str) -> None:
    """Publish cleaned rows as the CSV export with Korean headers, in place of earlier output."""
    spark = rows.sparkSession
    publish(spark, path, lambda copy: export_clean_csv(rows, copy), lambda copy: read_clean_csv(spark, copy).isEmpty())


def read_published_csv(spark: SparkSession, path: str) -> DataFrame:
    """The CSV export in force at ``path``, read back into the fact columns."""
    return read_clean_csv(spark, snapshot_path(spark, path))


@dataclass
class StationSyncResult:
    """Where a station-table rebuild wrote, and how many stations it holds."""

    table_path: str
    runs_path: str | None
    violations_path: str | None
    stations: int


def sync_stations(pages: DataFrame, table_path: str, runs_path: str | None = None,
                  violations_path: str | None = None) -> StationSyncResult:
    """Rebuild the station table from landed feed pages and publish it with its reports.

    Each feed contributes its latest run that yielded rows, so a failed
    fetch keeps the feed's previous stations; the table replaces the stored
    one only when it has rows.  ``runs_path`` receives why each fetch run
    ended, ``violations_path`` the rows the (station_id, line) key would refuse.
    """
    from metroflow.operators.stations import station_key_violations
    from metroflow.operators.stations import sync_stations as station_table
    from metroflow.sources.station_feed import run_report

    spark = pages.sparkSession
    publish_table(station_table(pages), table_path)
    if runs_path is not None:
        publish_table(run_report(pages), runs_path, require_rows=False)
    if violations_path is not None:
        publish_table(station_key_violations(pages), violations_path, require_rows=False)
    return StationSyncResult(table_path, runs_path, violations_path, read_published(spark, table_path).count())


def build_station_history(pages: DataFrame, history_path: str) -> None:
    """Write the station history: all earlier runs at once, then each feed's latest run merged in.

    The merge is the same step that keeps the history current when a new
    fetch run lands.
    """
    from metroflow.operators.stations import history_from_runs, merge_station_run, run_stations

    per_run = run_stations(pages)
    latest = per_run.groupBy("feed").agg(F.max("run_date").alias("run_date"))
    earlier = per_run.join(latest, ["feed", "run_date"], "left_anti")
    newest = per_run.join(latest, ["feed", "run_date"], "left_semi")
    publish_table(merge_station_run(history_from_runs(earlier), newest), history_path)


def build_trusted_fact(fact: DataFrame, stations: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Publish one row per station, day and direction, and the rows that cannot be used with the reason."""
    from metroflow.plans.fact_history import trusted_rows, usable_rows

    rows = usable_rows(fact, stations)
    publish_table(rows.where("reason is not null"), quarantine_path, require_rows=False)
    publish_table(trusted_rows(rows.where("reason is null")), table_path)


def monthly_refresh(lines: DataFrame, pages: DataFrame, warehouse: str) -> str:
    """Take in newly landed files and station pages, then rewrite every derived table of a warehouse folder.

    ``<warehouse>/fact`` holds the year-partitioned fact and gets the accepted
    rows appended; each run leaves its rejected lines and its report on files in
    a folder of its own under ``runs``.  ``stations``, ``seasonal`` and
    ``daily_totals`` (each row with the lines serving its station) are replaced
    whole.  A batch without loadable rows, or a feed without stations, leaves
    what is stored.  Taking in the same files again changes no daily total,
    since repeated rows are not summed.  Returns the path of the daily totals.
    """
    from metroflow.operators.stations import sync_stations as station_table
    from metroflow.operators.stations import with_station_lines

    spark, run = lines.sparkSession, f"{warehouse}/runs/{uuid.uuid4().hex[:12]}"
    try:
        ingest_ridership(lines, f"{run}/accepted", f"{run}/quarantine", f"{run}/load_report")
        append_fact(read_ingested(spark, f"{run}/accepted"), f"{warehouse}/fact")
    except NothingLoaded:
        pass  # the run's quarantine and report say why
    if not station_table(pages).isEmpty():
        sync_stations(pages, f"{warehouse}/stations", f"{run}/feed_runs", f"{run}/station_key_violations")
    fact, stations = spark.read.parquet(f"{warehouse}/fact"), read_published(spark, f"{warehouse}/stations")
    publish_table(seasonal_rows(fact), f"{warehouse}/seasonal")
    totals = with_station_lines(daily_totals_all_dates(fact), stations)
    publish_table(gathered_by_year(totals), f"{warehouse}/daily_totals", ["year"])
    return f"{warehouse}/daily_totals"
