"""Row selections and small dimensions shared by the ridership questions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.functions.counts import slot_sum
from metroflow.functions.text import station_key
from metroflow.schema import BOARDING, DIRECTIONS, SLOT_HOURS, SLOTS, WEEKDAY_NAMES


def total() -> Column:
    """A row's riders: sum of its non-NULL h05..h24 as bigint (negative corrections count)."""
    return slot_sum(SLOTS)


def counted_rows(fact: DataFrame, need_date: bool = True, need_station: bool = True) -> DataFrame:
    """Rows that count toward traffic: direction boarding or alighting, optionally dated and coded.

    Adds ``station_key`` (the code as the station table writes it) and ``total``.
    """
    cond = F.col("direction").isin(*DIRECTIONS)
    if need_date:
        cond = cond & F.col("service_date").isNotNull()
    if need_station:
        cond = cond & F.col("station_id").isNotNull()
    return fact.where(cond).withColumn("station_key", station_key("station_id")).withColumn("total", total())


def is_boarding() -> Column:
    return F.col("direction") == BOARDING


def by_direction_sums(value: Column) -> tuple[Column, Column]:
    """(boardings, alightings): sums of ``value`` over each direction's rows, 0 when none."""
    zero = F.lit(0).cast("bigint")
    b = F.coalesce(F.sum(F.when(is_boarding(), value)), zero)
    a = F.coalesce(F.sum(F.when(F.col("direction") == DIRECTIONS[1], value)), zero)
    return b, a


def slot_rows(*value_prefixes: str) -> Column:
    """``inline`` generator turning per-slot columns ``{prefix}{slot}`` into one row per slot."""
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(h).alias("slot"),
                    *[F.col(f"{p}{s}").alias(p.rstrip("_")) for p in value_prefixes],
                )
                for h, s in zip(SLOT_HOURS, SLOTS)
            ]
        )
    )


def weekday_dimension(spark: SparkSession) -> DataFrame:
    """The 7 weekdays: code 0 (Monday) .. 6 (Sunday) and Korean name."""
    return spark.createDataFrame(WEEKDAY_NAMES, "weekday int, weekday_name string")
