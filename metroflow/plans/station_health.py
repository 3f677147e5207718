"""Checks and repairs of station series: days without data, changes of level, missing station codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroflow.functions.text import collated, empty_to_null, station_key, trim_text
from metroflow.plans.common import counted_rows
from metroflow.session import staged


def station_data_gaps(fact: DataFrame) -> DataFrame:
    """Stretches of calendar days without any row, between two days that a station has data for.

    Columns: station_id, gap_start and gap_end (first and last missing day), days.
    """
    present = fact.where("station_id is not null and service_date is not null").select(
        station_key("station_id").alias("station_id"), "service_date").distinct()
    following = F.lead("service_date").over(Window.partitionBy("station_id").orderBy("service_date"))
    days = F.datediff("following", "service_date") - 1
    return present.withColumn("following", following).where(days > 0).select(
        "station_id", F.date_add("service_date", 1).alias("gap_start"), F.date_sub("following", 1).alias("gap_end"),
        days.alias("days"))


def _squared_differences(values: Column) -> Column:
    """Sum of the squared differences from the mean, in one pass that stays exact for equal values."""
    def add(seen: Column, value: Column) -> Column:
        n = seen["n"] + 1
        mean = seen["mean"] + (value - seen["mean"]) / n
        return F.struct(n.alias("n"), mean.alias("mean"),
                        (seen["squares"] + (value - seen["mean"]) * (value - mean)).alias("squares"))

    nothing = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("squares"))
    return F.aggregate(values, nothing, add, lambda seen: seen["squares"])


def _mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value) / F.size(values)


def station_level_shifts(fact: DataFrame) -> DataFrame:
    """The month from which each station's traffic runs at another level, with the mean level before and after.

    A month's level is its traffic per day with data.  The months are cut in
    two where the levels differ least from the mean of their part; of cuts that
    are equally good the earliest counts.  A station's levels form one short
    array, with one value for each calendar month.
    """
    daily = counted_rows(fact).groupBy(F.col("station_key").alias("station_id"), "service_date").agg(F.sum("total").alias("traffic"))
    monthly = daily.groupBy("station_id", F.trunc("service_date", "month").alias("month")).agg(
        (F.sum("traffic") / F.count("*")).alias("level"))
    series = monthly.groupBy("station_id").agg(F.array_sort(F.collect_list(F.struct("month", "level"))).alias("months"))
    levels = F.col("levels")
    before, after = (lambda at: F.slice(levels, 1, at)), (lambda at: F.slice(levels, at + 1, F.size(levels)))
    costs = F.transform(F.sequence(F.lit(1), F.size(levels) - 1),
                        lambda at: _squared_differences(before(at)) + _squared_differences(after(at)))
    least = F.array_min("costs")
    tolerance = F.greatest(least, F.lit(1.0)) * 1e-9
    cut = F.array_position(F.transform("costs", lambda cost: cost <= F.col("least") + F.col("tolerance")), True).cast("int")
    return (
        series.withColumn("levels", F.transform("months", lambda m: m["level"]))
        .where(F.size(F.array_distinct("levels")) > 1)
        .withColumn("costs", costs)
        .withColumns({"least": least, "tolerance": tolerance})
        .withColumn("cut", cut)
        .select("station_id", F.get("months", F.col("cut"))["month"].alias("shift_month"),
                _mean(before(F.col("cut"))).alias("level_before"), _mean(after(F.col("cut"))).alias("level_after"))
    )


def repair_station_codes(fact: DataFrame, stations: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Every fact row with a station code, taken from its name where the row has none and the name has only one.

    Names are compared trimmed, ignoring case and accents, with those of coded
    fact rows and of the station table.  ``known`` gives the fact rows to learn
    names from where ``fact`` is only a part of them; it has to hold that part too.
    ``code_from`` tells where the code comes from: ``row``, ``name``, or nowhere
    since the name has several codes (``ambiguous``) or none (``unknown``).
    ``fact`` itself is read once if ``known`` is given, and otherwise twice.
    """
    code, name = station_key(empty_to_null("station_id")), empty_to_null(trim_text("station_name"))
    pairs = (fact if known is None else known).select("station_id", "station_name").union(stations.select("station_id", "station_name"))
    # Few pairs differ, so they are stored and cleaned after repeats are gone.
    spelled = staged(pairs.distinct(), "station-spellings").select(code.alias("code"), name.alias("name")).where("name is not null").distinct()
    codes = (
        spelled.where("code is not null").select("code", collated("name").alias("name")).distinct()
        .groupBy("name").agg(F.count("*").alias("codes"), F.min("code").alias("code"))
    )
    lacking = spelled.where("code is null").select(F.col("name").alias("spelling"), collated("name").alias("name"))
    # Stored, so that its true size decides how it is joined: as a rule it is small, and the fact rows stay where they are.
    dictionary = staged(lacking.join(codes, "name").select("spelling", "codes", F.col("code").alias("known_code")), "station-codes")

    has_code = empty_to_null("station_id").isNotNull()
    # Rows with a code need no match; their own name as the key spreads them evenly should the join have to move rows.
    spelling = F.when(has_code, F.col("station_name")).otherwise(name)
    by_name = F.col("codes") == 1
    repaired = {"station_id": F.when(has_code, code).when(by_name, F.col("known_code"))}
    code_from = F.when(has_code, "row").when(by_name, "name").when(F.col("codes") > 1, "ambiguous").otherwise("unknown")
    return fact.withColumn("spelling", spelling).join(dictionary, "spelling", "left").select(
        *[repaired.get(c, F.col(c)).alias(c) for c in fact.columns], code_from.alias("code_from"))
