"""Standard reports: averages, projections, filters, daily totals, calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.functions.counts import am_total, day_total, pm_total
from metroflow.functions.dates import quarter_of, season_of, weekday_of, year_quarter_label
from metroflow.functions.text import collated, station_key
from metroflow.operators.dedupe import daily_totals
from metroflow.plans.common import weekday_dimension
from metroflow.schema import AM_SLOTS, BOARDING, KEY, SLOTS, STORED_FACT_COLUMNS

DEFAULT_DATE = dt.date(2008, 1, 1)


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


# --- averages of one slot (h08, the morning peak hour by default) -----------------------------

def avg_overall(fact: DataFrame, column: str = "h08") -> DataFrame:
    """Mean of the non-NULL values of ``column`` over every stored row, and how many there are."""
    return fact.agg(F.avg(column).alias(f"avg_{column}"), F.count(column).alias("n"))


def avg_filtered(fact: DataFrame, column: str = "h08", direction: str = BOARDING) -> DataFrame:
    """Mean of ``column`` over rows of one direction (exact match)."""
    return avg_overall(fact.where(F.col("direction") == direction), column)


def avg_grouped(fact: DataFrame, column: str = "h08") -> DataFrame:
    """Mean of ``column`` per station key (NULL code forming one group)."""
    return (
        fact.groupBy(station_key("station_id").alias("station_id"))
        .agg(F.avg(column).alias(f"avg_{column}"), F.count(column).alias("n"))
    )


def avg_rounded(fact: DataFrame, column: str = "h08", digits: int = 2) -> DataFrame:
    """Exact mean of ``column`` rounded half away from zero to ``digits`` decimals.

    Rounding is done in integer arithmetic on (sum, count), so no binary
    floating-point intermediate can tip a half the wrong way:
    ``round(s / n) = sign(s) * ((2 * 10^d * |s| + n) div (2 * n)) / 10^d``.
    """
    scale = 10 ** digits
    agg = fact.agg(F.sum(F.col(column).cast("decimal(38,0)")).alias("s"), F.count(column).alias("n"))
    q = F.expr(f"(abs(s) * {2 * scale} + n) div (2 * n)")
    rounded = F.signum("s") * q.cast("double") / F.lit(float(scale))
    return agg.select(F.when(F.col("n") > 0, rounded).alias(f"avg_{column}"))


def avg_null_as_zero(fact: DataFrame, column: str = "h08") -> DataFrame:
    """Sum of ``column`` over the number of all rows: NULL cells count as zero; NULL for an empty table."""
    return fact.agg(
        F.try_divide(F.coalesce(F.sum(F.col(column).cast("double")), F.lit(0.0)), F.count(F.lit(1))).alias(f"avg_{column}"),
        F.count(F.lit(1)).alias("n"),
    )


# --- projections and filters -------------------------------------------------------------------

def key_projection(fact: DataFrame) -> DataFrame:
    """Every row projected onto its lookup key (date, code, name, direction)."""
    return fact.select(*KEY)


def morning_slice(fact: DataFrame) -> DataFrame:
    """Boarding rows (direction exactly ``승차``) with the key and the 05:00-12:00 slots."""
    return fact.where(F.col("direction") == BOARDING).select(*KEY, *AM_SLOTS)


def filter_service_date(fact: DataFrame, date=DEFAULT_DATE) -> DataFrame:
    """Rows of one service date.  On a year-partitioned fact only that year's partition is read."""
    d = _as_date(date)
    cond = F.col("service_date") == F.lit(d)
    if "year" in fact.columns:
        cond = (F.col("year") == d.year) & cond
    return fact.where(cond)


def filter_year_range(fact: DataFrame, first: int = 2008, last: int = 2021) -> DataFrame:
    """Rows whose service year lies in [first, last]; on a partitioned fact, partition pruning applies."""
    if "year" in fact.columns:
        return fact.where(F.col("year").between(first, last))
    # Express the range on the date itself so the filter reaches the Parquet scan.
    return fact.where(
        (F.col("service_date") >= F.lit(dt.date(first, 1, 1))) & (F.col("service_date") <= F.lit(dt.date(last, 12, 31)))
    )


def key_lookup(fact: DataFrame, date=DEFAULT_DATE, station_id: str = "427", station_name: str = "중앙광장",
               direction: str = BOARDING) -> DataFrame:
    """Rows matching one key, text compared ignoring case, accents and trailing spaces.

    Leading whitespace counts, and NULL never matches.
    """
    d = _as_date(date)
    return filter_service_date(fact, d).where(
        (collated("station_id") == F.lit(station_id))
        & (collated("station_name") == F.lit(station_name))
        & (collated("direction") == F.lit(direction))
    )


def preview_limit(fact: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` rows under a total order of all columns (ascending, NULLs first).

    Spark plans this as a distributed top-k: each partition keeps its own
    ``n`` best rows and only those reach the final merge.
    """
    cols = [c for c in STORED_FACT_COLUMNS if c in fact.columns]
    return fact.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def nameless_fact(fact: DataFrame) -> DataFrame:
    """The fact without station names (nor delivery bookkeeping)."""
    return fact.select("service_date", "weekday", "station_id", "direction", *SLOTS)


def distinct_station_days(fact: DataFrame) -> DataFrame:
    """Distinct (service_date, station_id, station_name), NULL counting as a value."""
    return fact.select("service_date", "station_id", "station_name").distinct()


# --- totals ------------------------------------------------------------------------------------

def period_totals(fact: DataFrame) -> DataFrame:
    """Every row's key with its AM, PM and all-day totals (NULL cells count as 0)."""
    return fact.select(*KEY, am_total().alias("am_total"), pm_total().alias("pm_total"),
                       day_total().alias("day_total"))


def daily_station_totals(fact: DataFrame, date=DEFAULT_DATE) -> DataFrame:
    """For one service date, each station's AM, PM and all-day boardings and alightings."""
    return daily_totals(filter_service_date(fact, date))


def daily_totals_all_dates(fact: DataFrame) -> DataFrame:
    """``daily_station_totals`` for every non-NULL service date at once."""
    return daily_totals(fact.where(F.col("service_date").isNotNull()))


# --- calendar ----------------------------------------------------------------------------------

def calendar_columns(date_col: str = "service_date") -> list:
    return [
        quarter_of(date_col).alias("quarter"),
        year_quarter_label(date_col).alias("year_quarter"),
        season_of(date_col).alias("season"),
    ]


def calendar_attributes(fact: DataFrame) -> DataFrame:
    """Each distinct service date with quarter, year-quarter label, season and weekday."""
    return fact.select("service_date").distinct().select(
        "service_date", *calendar_columns(), weekday_of("service_date").alias("weekday")
    )


def seasonal_rows(fact: DataFrame) -> DataFrame:
    """One row per fact row without direction, with quarter, label and season (NULL date: winter)."""
    return fact.select("service_date", "station_id", "station_name", *SLOTS, *calendar_columns(), "weekday")


def with_weekday_names(fact: DataFrame) -> DataFrame:
    """Every row plus its Korean weekday name (NULL weekday -> NULL name).

    The weekday table has exactly seven rows, so it is always broadcast.
    """
    days = F.broadcast(weekday_dimension(fact.sparkSession))
    return fact.join(days, "weekday", "left").select(*fact.columns, "weekday_name")
