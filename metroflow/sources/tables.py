"""Readers of the stored tables of a data folder (``<data_dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metroflow.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored hourly fact (one row per date, station, direction and delivered file)."""
    return read_table(spark, data_dir, "metro_hourly")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed raw files, one row per text line."""
    return read_table(spark, data_dir, "metro_raw_lines")


def station_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages of the station/line feeds."""
    return read_table(spark, data_dir, "station_pages")


def total_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "total_requests")


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_terms")


def line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator's log of lines that began or ceased to serve a station."""
    return read_table(spark, data_dir, "line_changes")


def station_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station names typed by hand."""
    return read_table(spark, data_dir, "station_mentions")
