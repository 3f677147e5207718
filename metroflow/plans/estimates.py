"""Sketch-based estimates: distinct counts, quantiles and heavy hitters with stated error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.functions.text import station_key
from metroflow.plans.analytics import daily_station_traffic
from metroflow.plans.common import counted_rows

QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_station_days(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year, the HyperLogLog++ estimate of distinct (station key, date) pairs (relative sd ``rsd``)."""
    rows = fact.where(F.col("service_date").isNotNull() & F.col("station_id").isNotNull())
    pair = F.concat_ws("|", station_key("station_id"), F.col("service_date").cast("string"))
    return rows.groupBy(F.year("service_date").alias("year")).agg(
        F.approx_count_distinct(pair, rsd).cast("double").alias("estimate")
    )


def approx_traffic_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per year and q in 0.5/0.9/0.99: a daily station traffic whose rank is within N/accuracy of qN."""
    daily = daily_station_traffic(fact)
    agg = daily.groupBy(F.year("service_date").alias("year")).agg(
        F.percentile_approx("traffic", QUANTILES, accuracy).alias("values")
    )
    return agg.select(
        "year",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("values").alias("value"))),
    ).select("year", F.col("q").cast("double").alias("q"), F.col("value").cast("bigint").alias("value"))


def approx_top_stations(fact: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stations carrying at least ``min_share`` of all traffic, with their traffic.

    Per-station totals are partial aggregates combined map-side, so the
    figures are exact (well within the 1% allowance) and cost one small
    shuffle; the overall total is a scalar subquery over those totals.
    """
    rows = counted_rows(fact, need_date=False)
    per = rows.groupBy(F.col("station_key").alias("station_id")).agg(F.sum("total").alias("traffic"))
    overall = per.agg(F.sum("traffic")).scalar()
    return per.where(F.col("traffic") >= F.lit(min_share) * overall).select(
        "station_id", F.col("traffic").cast("double").alias("traffic_estimate")
    )
