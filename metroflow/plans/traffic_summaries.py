"""Summaries that answer many questions at once: a cube with all subtotals, and monthly sketches."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.functions.dates import season_of, weekday_of
from metroflow.plans.analytics import daily_station_traffic
from metroflow.plans.common import by_direction_sums, counted_rows
from metroflow.session import staged

LEVELS = {"year": "all_years", "season": "all_seasons", "weekday": "all_weekdays"}
STATION_BITS = 14  # size of the sketches of stations: about 1 % error, exact while there are few
TRAFFIC_ITEMS = 1024  # size of the sketches of traffic: ranks are off by under half a percent
PERCENTILES = {"median": 0.5, "p90": 0.9, "p99": 0.99}


def traffic_cube(fact: DataFrame) -> DataFrame:
    """Boardings, alightings, days and stations by year, season and weekday, with the totals over any of them.

    A column that is summed over is NULL and its flag (``all_years``, ...) true;
    where the value itself is NULL the flag is false.  The fact is read once,
    down to station and day; days and stations are counted apart, each on the
    few rows that tell them.
    """
    boardings, alightings = by_direction_sums(F.col("total"))
    rows = counted_rows(fact, need_date=False, need_station=False)
    daily = staged(rows.groupBy("service_date", "station_key").agg(boardings.alias("boardings"), alightings.alias("alightings")), "station-days")
    dated = {"year": F.year("service_date"), "season": season_of("service_date"), "weekday": weekday_of("service_date")}
    flags = [F.grouping(level).cast("boolean").alias(flag) for level, flag in LEVELS.items()]
    keys = [*LEVELS, *LEVELS.values()]

    per_station = daily.withColumns(dated).groupBy(*LEVELS, "station_key").agg(
        F.sum("boardings").alias("boardings"), F.sum("alightings").alias("alightings"))
    sums = per_station.cube(*LEVELS).agg(
        *flags, F.sum("boardings").alias("boardings"), F.sum("alightings").alias("alightings"),
        F.count_distinct("station_key").alias("stations"))
    days = daily.select("service_date").distinct().withColumns(dated).cube(*LEVELS).agg(*flags, F.count("service_date").alias("days"))
    days = days.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = reduce(and_, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys])
    return sums.join(days, same).select(*keys, "boardings", "alightings", "days", "stations")


def monthly_sketches(fact: DataFrame) -> DataFrame:
    """Per month, a sketch of its stations and one of their daily traffic; both can be merged over months."""
    return daily_station_traffic(fact).groupBy(F.trunc("service_date", "month").alias("month")).agg(
        F.hll_sketch_agg("station_id", STATION_BITS).alias("stations"),
        F.kll_sketch_agg_bigint("traffic", TRAFFIC_ITEMS).alias("traffic"))


def traffic_of_periods(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Number of stations and percentiles of daily station traffic for any periods, from the monthly sketches alone.

    ``periods`` has ``first_month`` and ``last_month`` (first days of months, both
    included) and any other columns, which are returned with the answers.
    """
    within = F.col("month").between(F.col("first_month"), F.col("last_month"))
    merged = sketches.join(periods, within).groupBy(*periods.columns).agg(
        F.hll_union_agg("stations").alias("stations"), F.kll_merge_agg_bigint("traffic", TRAFFIC_ITEMS).alias("traffic"))
    return merged.select(
        *periods.columns, F.hll_sketch_estimate("stations").cast("double").alias("stations"),
        *[F.kll_sketch_get_quantile_bigint("traffic", F.lit(share)).alias(name) for name, share in PERCENTILES.items()])


def traffic_of_year_ranges(sketches: DataFrame) -> DataFrame:
    """The answers for every range of whole years that begins and ends with a year in the sketches."""
    years = sketches.select(F.year("month").alias("first_year")).distinct()
    ranges = years.join(years.withColumnRenamed("first_year", "last_year"), F.col("first_year") <= F.col("last_year"))
    periods = ranges.withColumns({"first_month": F.make_date("first_year", F.lit(1), F.lit(1)), "last_month": F.make_date("last_year", F.lit(12), F.lit(1))})
    return traffic_of_periods(sketches, periods).drop("first_month", "last_month")
