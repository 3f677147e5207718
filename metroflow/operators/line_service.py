"""Which lines served a station on which days, and what that meant for traffic.

The operator's log says from which day a line serves a station or no longer
does.  Entries become periods without overlap; day-level traffic joins them on
the station and looks up the period that holds its date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.functions.text import line_number_key, station_key
from metroflow.plans.analytics import daily_station_traffic
from metroflow.plans.common import counted_rows
from metroflow.session import staged

WINDOW_DAYS = 365


def service_periods(changes: DataFrame) -> DataFrame:
    """Periods in which a line serves a station: station_id, line, since, until (exclusive).

    ``since`` is NULL where the line always did, ``until`` where it still does.
    Of entries for the same station, line and date the one entered last counts;
    entries with a NULL are left out.  Before a pair's first entry the opposite
    of what it says held, and entries that change nothing end no period.
    """
    entries = changes.dropna(subset=["change_id", "station_id", "line", "effective_date", "serves"]).groupBy(
        station_key("station_id").alias("station_id"), line_number_key("line").alias("line"), "effective_date"
    ).agg(F.max_by("serves", "change_id").alias("serves"))
    log = Window.partitionBy("station_id", "line").orderBy("effective_date")
    turns = entries.withColumn("before", F.lag("serves").over(log)).where(~F.col("serves").eqNullSafe(F.col("before")))
    dated = turns.withColumn("next", F.lead("effective_date").over(log))
    period = F.when(F.col("serves"), F.struct(F.col("effective_date").alias("since"), F.col("next").alias("until"))).when(
        F.col("before").isNull(), F.struct(F.lit(None).cast("date").alias("since"), F.col("effective_date").alias("until")))
    return dated.withColumn("period", period).where("period is not null").select("station_id", "line", "period.*")


def line_traffic_as_of(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Monthly traffic per line, by the lines that served each station on the day of travel.

    A station adds to every line serving it; traffic that no line served, or
    without a station code, comes under a NULL line.
    """
    daily = counted_rows(fact, need_station=False).groupBy("station_key", "service_date").agg(F.sum("total").alias("traffic"))
    periods = service_periods(changes)
    on_that_day = (
        (F.col("station_key") == F.col("station_id"))
        & (F.col("since").isNull() | (F.col("service_date") >= F.col("since")))
        & (F.col("until").isNull() | (F.col("service_date") < F.col("until")))
    )
    return daily.join(periods, on_that_day, "left").groupBy("line", F.trunc("service_date", "month").alias("month")).agg(
        F.sum("traffic").alias("traffic"))


def _window_sums(daily: DataFrame, dates: DataFrame) -> DataFrame:
    """For every date, the traffic and days with data of each station in the year before it and the year from it on.

    Only stations with data in both years are returned.  Each station's running
    totals are read at three days, so a date costs the same however long the
    windows are.
    """
    day = F.unix_date("opened_on")
    spans = daily.groupBy("station_id").agg(F.min("service_date").alias("first"), F.max("service_date").alias("last"))
    # Dates are days of the calendar, so this join returns what has to be looked up and no more.
    wanted = spans.join(dates, (F.col("first") < F.col("opened_on")) & (F.col("last") >= F.col("opened_on")))
    borders = F.array(*[F.struct(F.lit(i).alias("border"), (day + shift).alias("day"))
                        for i, shift in enumerate((-WINDOW_DAYS - 1, -1, WINDOW_DAYS - 1))])
    nothing = F.lit(0).cast("bigint")
    looked_up = wanted.select("station_id", "opened_on", F.inline(borders)).withColumns({"traffic": nothing, "days": nothing})
    known = daily.select(
        "station_id", F.lit(None).cast("date").alias("opened_on"), F.lit(None).cast("int").alias("border"),
        F.unix_date("service_date").alias("day"), "traffic", F.lit(1).cast("bigint").alias("days"))
    up_to = Window.partitionBy("station_id").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    running = known.unionByName(looked_up).select(
        "station_id", "opened_on", "border", F.sum("traffic").over(up_to).alias("traffic"), F.sum("days").over(up_to).alias("days")
    ).where("border is not null")
    at = {f"{name}{i}": F.max(F.when(F.col("border") == i, F.col(name))) for name in ("traffic", "days") for i in range(3)}
    sums = running.groupBy("station_id", "opened_on").agg(*[value.alias(name) for name, value in at.items()]).select(
        "station_id", "opened_on",
        (F.col("traffic1") - F.col("traffic0")).alias("before_sum"), (F.col("days1") - F.col("days0")).alias("before_days"),
        (F.col("traffic2") - F.col("traffic1")).alias("after_sum"), (F.col("days2") - F.col("days1")).alias("after_days"))
    return sums.where("before_days > 0 and after_days > 0")


def line_opening_effect(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Mean daily traffic of a station in the year before and the year after a line began to serve it.

    ``effect`` is the gain beyond what the change at all other stations would
    have brought: after - before * others_after / others_before.
    """
    daily = staged(daily_station_traffic(fact).select("station_id", "service_date", "traffic"), "daily-traffic")
    openings = service_periods(changes).where("since is not null").select("station_id", "line", F.col("since").alias("opened_on"))
    sums = staged(_window_sums(daily, openings.select("opened_on").distinct()), "opening-windows")
    names = ["before_sum", "before_days", "after_sum", "after_days"]
    everyone = sums.groupBy("opened_on").agg(*[F.sum(c).alias(f"all_{c}") for c in names])
    found = openings.join(sums, ["station_id", "opened_on"]).join(everyone, "opened_on")
    others = lambda side: F.try_divide(F.col(f"all_{side}_sum") - F.col(f"{side}_sum"), F.col(f"all_{side}_days") - F.col(f"{side}_days"))
    means = found.select(
        "station_id", "line", "opened_on",
        (F.col("before_sum") / F.col("before_days")).alias("before"), (F.col("after_sum") / F.col("after_days")).alias("after"),
        others("before").alias("others_before"), others("after").alias("others_after"))
    expected = F.try_divide(F.col("before") * F.col("others_after"), F.col("others_before"))
    return means.withColumn("effect", F.col("after") - expected)
