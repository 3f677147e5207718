"""The dashboard's summary cards, computed ahead for every choice of its filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.functions.counts import slot_sum
from metroflow.functions.text import line_number_key, station_key
from metroflow.plans.common import is_boarding
from metroflow.schema import DIRECTIONS, SLOT_HOURS, SLOTS

FIRST_YEAR, LAST_YEAR = 2008, 2021
ALL_LINES = "all"


def dashboard_cards(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Traffic, mean boarding and alighting row totals and busiest slot per year and line, with yearly changes.

    A NULL ``year`` stands for all years from 2008 to 2021, line ``all`` for
    every row.  A station counts once toward each of its lines.  The fact is
    summed per station and year before lines and choices multiply its rows.
    """
    rows = fact.where(F.col("direction").isin(*DIRECTIONS) & F.col("service_date").isNotNull())
    total = slot_sum(SLOTS)
    parts = {
        "boardings": F.when(is_boarding(), total), "boarding_rows": F.when(is_boarding(), 1),
        "alightings": F.when(~is_boarding(), total), "alighting_rows": F.when(~is_boarding(), 1),
        **{s: F.col(s) for s in SLOTS},
    }
    per_station = rows.groupBy(station_key("station_id").alias("station_key"), F.year("service_date").alias("of_year")).agg(
        *[F.coalesce(F.sum(value.cast("bigint")), F.lit(0)).alias(name) for name, value in parts.items()])
    lines = stations.where("station_id is not null and line is not null").select(
        F.col("station_id").alias("station_key"), line_number_key("line").alias("line")).distinct()
    on_lines = per_station.join(lines, "station_key").unionByName(per_station.withColumn("line", F.lit(ALL_LINES)))
    years = F.when(F.col("of_year").between(FIRST_YEAR, LAST_YEAR), F.array("of_year", F.lit(None))).otherwise(F.array("of_year"))
    sums = on_lines.withColumn("year", F.explode(years)).groupBy("year", "line").agg(*[F.sum(name).alias(name) for name in parts])

    slots = F.array(*[F.struct(F.col(s).alias("riders"), F.lit(-hour).alias("earlier")) for hour, s in zip(SLOT_HOURS, SLOTS)])
    cards = sums.select(
        "year", "line",
        (F.col("boardings") + F.col("alightings")).alias("traffic"),
        F.try_divide("boardings", "boarding_rows").alias("avg_boarding_total"),
        F.try_divide("alightings", "alighting_rows").alias("avg_alighting_total"),
        (-F.array_max(slots)["earlier"]).alias("busiest_slot"),
    )
    by_year = Window.partitionBy("line").orderBy("year")
    follows = F.lag("year").over(by_year) == F.col("year") - 1

    def change(name: str):
        previous = F.when(follows, F.lag(name).over(by_year))
        return F.try_divide(100.0 * (F.col(name) - previous), previous)

    return cards.select("*", change("traffic").alias("traffic_change"), change("avg_boarding_total").alias("avg_boarding_change"),
                        change("avg_alighting_total").alias("avg_alighting_change"))
