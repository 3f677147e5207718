"""Choosing one row among repeats, and finding repeats.

The stored fact has no unique key: files are appended twice, resent with
revisions, or loaded late.  These operators pick deterministic rows without
ever collecting a group: "first row" is a ``min`` over a sort struct, which
Spark aggregates partially on the map side, so a key holding a large share
of all rows costs no more than any other.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflow.functions.counts import slot_sum
from metroflow.schema import AM_SLOTS, KEY, PM_SLOTS, SLOTS


def first_row_order(*payload: str) -> Column:
    """Struct whose minimum is the first row by source_file, then h05..h24 ascending with NULLs last.

    ``payload`` columns ride along at the end (they never decide the order
    between rows that differ in the sort columns).
    """
    return F.struct(
        F.col("source_file").alias("source_file"),
        *[F.struct(F.col(s).isNull().alias("missing"), F.col(s).alias("v")).alias(s) for s in SLOTS],
        *[F.col(p).alias(p) for p in payload],
    )


def first_row_per_key(fact: DataFrame) -> DataFrame:
    """One row per (date, station code, name, direction): the first by source_file then h05..h24.

    Duplicates are not summed.  Columns: the fact columns and source_file.
    """
    first = fact.groupBy(*KEY).agg(F.min(first_row_order("weekday")).alias("first"))
    return first.select(
        "service_date",
        F.col("first.weekday").alias("weekday"),
        "station_id",
        "station_name",
        "direction",
        *[F.col(f"first.{s}.v").alias(s) for s in SLOTS],
        F.col("first.source_file").alias("source_file"),
    )


def _cells_sum(first: Column, slots: list[str]) -> Column:
    return reduce(add, [F.coalesce(first[s]["v"].cast("bigint"), F.lit(0).cast("bigint")) for s in slots])


def _totals_of(first: Column) -> tuple[Column, Column, Column]:
    am, pm = _cells_sum(first, AM_SLOTS), _cells_sum(first, PM_SLOTS)
    return am, pm, am + pm


def daily_totals(fact: DataFrame) -> DataFrame:
    """Per (service_date, station_id, station_name): AM, PM and all-day totals of each direction.

    For each direction the first row (see ``first_row_order``) gives the
    totals; a missing direction gives NULLs, and so does a NULL code or
    name, which can match nothing.  Rows with a NULL direction only create
    their group.
    """
    order = first_row_order()
    grouped = fact.groupBy("service_date", "station_id", "station_name").agg(
        F.min(F.when(F.col("direction") == "승차", order)).alias("b"),
        F.min(F.when(F.col("direction") == "하차", order)).alias("a"),
    )
    keys_ok = F.col("station_id").isNotNull() & F.col("station_name").isNotNull()
    cols = []
    for side, names in (("b", ("am_boardings", "pm_boardings", "boardings")),
                        ("a", ("am_alightings", "pm_alightings", "alightings"))):
        for value, name in zip(_totals_of(F.col(side)), names):
            cols.append(F.when(keys_ok & F.col(side).isNotNull(), value).alias(name))
    return grouped.select("service_date", "station_id", "station_name", *cols)


def distinct_rows(fact: DataFrame) -> DataFrame:
    """Each distinct row once.

    Rows move before they are compared: few of them repeat, so a task that
    compared them first would hold nearly all rows of its input in memory.
    """
    return fact.repartition("source_file", "loaded_at", "station_id", "service_date").distinct()


def latest_delivery(fact: DataFrame) -> DataFrame:
    """Keep only each source_file's latest delivery (greatest loaded_at), each distinct row once."""
    latest = fact.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    return fact.join(latest, ["source_file", "loaded_at"], "left_semi").distinct()


def duplicate_keys(fact: DataFrame) -> DataFrame:
    """Keys stored more than once: row count, distinct count versions, distinct files.

    Distinct counts multiply rows, so only the rows of repeated keys reach them.
    """
    repeated = fact.groupBy(*KEY).agg(F.count("*").alias("n")).where("n > 1").select(*[F.col(k).alias(f"_{k}") for k in KEY])
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEY])
    return fact.join(repeated, same_key, "left_semi").groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*SLOTS)).alias("versions"),
        F.count_distinct("source_file").alias("files"),
    )


def row_total() -> Column:
    """Sum of a row's non-NULL hour cells as bigint."""
    return slot_sum(SLOTS)
