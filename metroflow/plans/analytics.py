"""Dashboard analyses: trends, rankings, hourly/weekday/seasonal patterns, per-station views.

"Traffic" is boardings plus alightings.  Unless a function says otherwise,
every stored row counts (repeats and resends included); use
``metroflow.operators.dedupe.latest_delivery`` first for a cleaned view.
All aggregations are hash aggregates with map-side partial combination;
windows only run over already aggregated, calendar-bounded groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroflow.functions.counts import slot_sum
from metroflow.functions.dates import season_of, weekday_of
from metroflow.functions.text import station_key, trim_text
from metroflow.plans.common import by_direction_sums, counted_rows, slot_rows, total, weekday_dimension
from metroflow.schema import AM_SLOTS, DIRECTIONS, KEY, PM_SLOTS, SLOT_HOURS, SLOTS


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def _cells_sum(slots: list[str]) -> Column:
    """Row sum of the non-NULL cells of ``slots`` as bigint."""
    return slot_sum(slots)


def _latest_name(date_col: str = "service_date") -> Column:
    """Aggregate: trimmed non-empty name on the latest date having one; smallest by code point on ties."""
    name = trim_text("station_name")
    usable = F.col(date_col).isNotNull() & name.isNotNull() & (name != "")
    best = F.min(F.when(usable, F.struct((-F.unix_date(F.col(date_col))).alias("d"), name.alias("name"))))
    return best["name"]


def _pct_change(value: Column, previous: Column) -> Column:
    return F.when(previous.isNotNull() & (previous != 0), (value - previous) * 100.0 / previous)


def hourly_long(fact: DataFrame) -> DataFrame:
    """One row per stored row and slot 5..24 with the riders of that cell (NULL kept)."""
    return fact.select(
        *KEY,
        F.inline(F.array(*[F.struct(F.lit(h).alias("slot"), F.col(s).alias("riders"))
                           for h, s in zip(SLOT_HOURS, SLOTS)])),
    )


def yearly_trend(fact: DataFrame) -> DataFrame:
    """Per year: boardings, alightings and traffic."""
    rows = counted_rows(fact, need_station=False)
    b, a = by_direction_sums(F.col("total"))
    return (
        rows.groupBy(F.year("service_date").alias("year"))
        .agg(b.alias("boardings"), a.alias("alightings"))
        .withColumn("traffic", F.col("boardings") + F.col("alightings"))
    )


def top_stations(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest stations by traffic over all years, with their latest name.

    The ranking is a distributed top-k (``orderBy().limit()``); only ``n``
    rows are numbered at the end.
    """
    rows = counted_rows(fact, need_date=False)
    # Sums and dates per name aggregate by hash; only that small result is searched for the latest name.
    names = rows.groupBy("station_key", trim_text("station_name").alias("station_name")).agg(
        F.sum("total").alias("total"), F.max("service_date").alias("service_date")
    )
    per_station = names.groupBy(F.col("station_key").alias("station_id")).agg(
        F.sum("total").alias("traffic"), _latest_name().alias("station_name")
    )
    top = per_station.orderBy(F.desc("traffic"), F.asc("station_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("traffic"), F.asc("station_id")))
    return top.select(rank.alias("rank"), "station_id", "station_name", "traffic")


def top_stations_per_year(fact: DataFrame, n: int = 10) -> DataFrame:
    """For each year, the ``n`` busiest stations (ranks 1..n, no shared ranks)."""
    rows = counted_rows(fact)
    names = rows.groupBy(
        F.year("service_date").alias("year"), "station_key", trim_text("station_name").alias("station_name")
    ).agg(F.sum("total").alias("total"), F.max("service_date").alias("service_date"))
    per = names.groupBy("year", F.col("station_key").alias("station_id")).agg(
        F.sum("total").alias("traffic"), _latest_name().alias("station_name")
    )
    rank = F.row_number().over(Window.partitionBy("year").orderBy(F.desc("traffic"), F.asc("station_id")))
    return (
        per.withColumn("rank", rank)
        .where(F.col("rank") <= n)
        .select("year", "rank", "station_id", "station_name", "traffic")
    )


def _slot_means(rows: DataFrame, group: list) -> DataFrame:
    """Per group and slot: mean and count of the non-NULL cells."""
    aggs = []
    for s in SLOTS:
        aggs += [F.avg(s).alias(f"mean_{s}"), F.count(s).alias(f"n_{s}")]
    wide = rows.groupBy(*group).agg(*aggs)
    return wide.select(*group, slot_rows("mean_", "n_")).withColumnRenamed("mean", "mean_riders")


def hourly_pattern(fact: DataFrame) -> DataFrame:
    """Mean riders per slot for boardings and for alightings (40 rows)."""
    rows = fact.where(F.col("direction").isin(*DIRECTIONS))
    return _slot_means(rows, ["direction"]).select("direction", "slot", "mean_riders", "n")


def weekday_hour_heatmap(fact: DataFrame) -> DataFrame:
    """Mean riders per (weekday, slot) across stations and directions."""
    rows = fact.where(F.col("direction").isin(*DIRECTIONS) & F.col("weekday").isNotNull())
    return _slot_means(rows, ["weekday"]).select("weekday", "slot", "mean_riders", "n")


def season_hour_profile(fact: DataFrame) -> DataFrame:
    """Mean riders per (season, direction, slot)."""
    rows = fact.where(F.col("direction").isin(*DIRECTIONS) & F.col("service_date").isNotNull())
    rows = rows.withColumn("season", season_of("service_date"))
    return _slot_means(rows, ["season", "direction"]).select("season", "direction", "slot", "mean_riders", "n")


def weekday_profile(fact: DataFrame) -> DataFrame:
    """Per (weekday, direction): riders, distinct days and riders per day, with the weekday name."""
    rows = counted_rows(fact, need_station=False)
    agg = rows.groupBy(weekday_of("service_date").alias("weekday"), "direction").agg(
        F.sum("total").alias("riders"), F.count_distinct("service_date").alias("days")
    )
    days = F.broadcast(weekday_dimension(fact.sparkSession))
    return agg.join(days, "weekday", "left").select(
        "weekday", "weekday_name", "direction", "riders", "days",
        (F.col("riders") / F.col("days")).alias("riders_per_day"),
    )


def peak_seasons(fact: DataFrame) -> DataFrame:
    """Per (year, season): traffic, days, traffic per day, and the year's peak / off-peak flags."""
    rows = counted_rows(fact, need_station=False)
    agg = rows.groupBy(F.year("service_date").alias("year"), season_of("service_date").alias("season")).agg(
        F.sum("total").alias("traffic"), F.count_distinct("service_date").alias("days")
    )
    agg = agg.withColumn("traffic_per_day", F.col("traffic") / F.col("days"))
    per_year = Window.partitionBy("year")
    return agg.select(
        "year", "season", "traffic", "days", "traffic_per_day",
        (F.col("traffic_per_day") == F.max("traffic_per_day").over(per_year)).alias("is_peak"),
        (F.col("traffic_per_day") == F.min("traffic_per_day").over(per_year)).alias("is_off_peak"),
    )


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One row: traffic, mean row total per direction, and the busiest slot (earliest on a tie)."""
    rows = fact.where(F.col("direction").isin(*DIRECTIONS)).withColumn("total", total())
    slot_sums = [F.struct(F.coalesce(F.sum(s).cast("bigint"), _zero()).alias("riders"), F.lit(-h).alias("neg_slot"))
                 for h, s in zip(SLOT_HOURS, SLOTS)]
    agg = rows.agg(
        F.sum("total").alias("traffic"),
        F.avg(F.when(F.col("direction") == DIRECTIONS[0], F.col("total"))).alias("avg_boarding_total"),
        F.avg(F.when(F.col("direction") == DIRECTIONS[1], F.col("total"))).alias("avg_alighting_total"),
        F.array_max(F.array(*slot_sums)).alias("best"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        F.coalesce("traffic", _zero()).alias("traffic"),
        "avg_boarding_total",
        "avg_alighting_total",
        F.when(F.col("rows") > 0, -F.col("best.neg_slot")).cast("int").alias("busiest_slot"),
    )


def kpi_change(fact: DataFrame) -> DataFrame:
    """Per KPI (traffic, boardings, alightings) and year: value and percent change from year - 1."""
    yearly = yearly_trend(fact)
    long = yearly.select(
        "year",
        F.inline(F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).alias("value"))
                           for k in ("traffic", "boardings", "alightings")])),
    )
    w = Window.partitionBy("kpi").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("value").over(w))
    return long.select("kpi", "year", "value", _pct_change(F.col("value"), prev).alias("pct_change"))


def station_monthly_totals(fact: DataFrame) -> DataFrame:
    """Per (station key, month): boardings and alightings."""
    rows = counted_rows(fact)
    b, a = by_direction_sums(F.col("total"))
    return rows.groupBy(
        F.col("station_key").alias("station_id"), F.trunc("service_date", "month").alias("month")
    ).agg(b.alias("boardings"), a.alias("alightings"))


def station_peak_hour(fact: DataFrame) -> DataFrame:
    """Per (station key, direction): the slot with most riders (earliest on a tie) and its riders."""
    rows = counted_rows(fact)
    sums = [F.struct(F.coalesce(F.sum(s).cast("bigint"), _zero()).alias("riders"), F.lit(-h).alias("neg_slot"))
            for h, s in zip(SLOT_HOURS, SLOTS)]
    agg = rows.groupBy(F.col("station_key").alias("station_id"), "direction").agg(
        F.array_max(F.array(*sums)).alias("best")
    )
    return agg.select("station_id", "direction", (-F.col("best.neg_slot")).cast("int").alias("peak_slot"),
                      F.col("best.riders").alias("peak_riders"))


def net_flow_by_hour(fact: DataFrame) -> DataFrame:
    """Per (station key, slot): boardings, alightings and their difference."""
    rows = counted_rows(fact)
    aggs = []
    for s in SLOTS:
        b, a = by_direction_sums(F.col(s).cast("bigint"))
        aggs += [b.alias(f"b_{s}"), a.alias(f"a_{s}")]
    wide = rows.groupBy(F.col("station_key").alias("station_id")).agg(*aggs)
    return wide.select("station_id", slot_rows("b_", "a_")).select(
        "station_id", "slot", F.col("b").alias("boardings"), F.col("a").alias("alightings"),
        (F.col("b") - F.col("a")).alias("net"),
    )


def station_year_traffic(fact: DataFrame) -> DataFrame:
    """Per (station key, year): traffic."""
    rows = counted_rows(fact)
    return rows.groupBy(F.col("station_key").alias("station_id"), F.year("service_date").alias("year")).agg(
        F.sum("total").alias("traffic")
    )


def station_growth_yoy(fact: DataFrame) -> DataFrame:
    """Per (station key, year): traffic, the year before's traffic and the percent change."""
    per = station_year_traffic(fact)
    w = Window.partitionBy("station_id").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("traffic").over(w))
    return per.withColumn("prev_traffic", prev).withColumn(
        "pct_change", _pct_change(F.col("traffic"), F.col("prev_traffic"))
    ).select("station_id", "year", "traffic", "prev_traffic", "pct_change")


def station_share_of_year(fact: DataFrame) -> DataFrame:
    """Per (year, station key): traffic and its share of the year's total."""
    per = station_year_traffic(fact)
    year_total = F.sum("traffic").over(Window.partitionBy("year"))
    return per.select("year", "station_id", "traffic",
                      F.when(year_total != 0, F.col("traffic") / year_total).alias("share"))


def daily_station_traffic(fact: DataFrame) -> DataFrame:
    """Per (station key, service_date): traffic, boardings and alightings."""
    rows = counted_rows(fact)
    b, a = by_direction_sums(F.col("total"))
    return rows.groupBy(F.col("station_key").alias("station_id"), "service_date").agg(
        F.sum("total").alias("traffic"), b.alias("boardings"), a.alias("alightings")
    )


def rolling_7day_traffic(fact: DataFrame) -> DataFrame:
    """Per (station key, date): traffic and its trailing seven-calendar-day sum."""
    daily = daily_station_traffic(fact).withColumn("day", F.unix_date("service_date"))
    w = Window.partitionBy("station_id").orderBy("day").rangeBetween(-6, 0)
    return daily.select(
        "station_id", "service_date", "traffic",
        F.sum("traffic").over(w).alias("rolling_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"),
    )


def weekend_weekday_ratio(fact: DataFrame) -> DataFrame:
    """Per station key: mean daily traffic on weekends, on weekdays, and their ratio."""
    daily = daily_station_traffic(fact)
    weekend = weekday_of("service_date") >= 5
    agg = daily.groupBy("station_id").agg(
        F.avg(F.when(~weekend, F.col("traffic"))).alias("weekday_mean"),
        F.avg(F.when(weekend, F.col("traffic"))).alias("weekend_mean"),
    )
    return agg.withColumn(
        "ratio",
        F.when(F.col("weekday_mean").isNotNull() & (F.col("weekday_mean") != 0),
               F.col("weekend_mean") / F.col("weekday_mean")),
    )


def missing_direction_days(fact: DataFrame) -> DataFrame:
    """Station-days with rows for only one direction, naming the missing one."""
    rows = counted_rows(fact)
    agg = rows.groupBy(F.col("station_key").alias("station_id"), "service_date").agg(
        F.max((F.col("direction") == DIRECTIONS[0]).cast("int")).alias("has_b"),
        F.max((F.col("direction") == DIRECTIONS[1]).cast("int")).alias("has_a"),
    )
    return agg.where(F.col("has_b") + F.col("has_a") == 1).select(
        "station_id", "service_date",
        F.when(F.col("has_b") == 1, F.lit(DIRECTIONS[1])).otherwise(F.lit(DIRECTIONS[0])).alias("missing"),
    )


def am_pm_split_by_year(fact: DataFrame) -> DataFrame:
    """Per (year, direction): morning and afternoon rider sums and the morning share."""
    rows = fact.where(F.col("direction").isin(*DIRECTIONS) & F.col("service_date").isNotNull())
    agg = rows.groupBy(F.year("service_date").alias("year"), "direction").agg(
        F.sum(_cells_sum(AM_SLOTS)).alias("am"), F.sum(_cells_sum(PM_SLOTS)).alias("pm")
    )
    both = F.col("am") + F.col("pm")
    return agg.withColumn("am_share", F.when(both != 0, F.col("am") / both))


def station_name_history(fact: DataFrame) -> DataFrame:
    """Every (station key, trimmed name) with first and last service date and row count."""
    name = trim_text("station_name")
    rows = fact.where(
        F.col("station_id").isNotNull() & F.col("service_date").isNotNull() & name.isNotNull() & (name != "")
    )
    return rows.groupBy(station_key("station_id").alias("station_id"), name.alias("station_name")).agg(
        F.min("service_date").alias("first_date"), F.max("service_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
    )
