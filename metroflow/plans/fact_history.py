"""The stored fact as one trusted row per station, day and direction, and as it was known at earlier times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.functions.dates import weekday_of
from metroflow.functions.text import empty_to_null, trim_text
from metroflow.operators.dedupe import distinct_rows, latest_delivery
from metroflow.plans.common import counted_rows
from metroflow.plans.station_health import repair_station_codes
from metroflow.schema import DIRECTIONS, SLOTS
from metroflow.session import staged

TRUSTED_KEY = ["station_id", "service_date", "direction"]


def usable_rows(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Each file's latest delivery with repaired station codes, and why a row cannot be used (``reason``, NULL if it can).

    Names are looked up among all stored rows, so that a code known from a
    superseded delivery still helps.  The latest deliveries are stored, so that
    each use of the result reads them once and only looks up codes.
    """
    repaired = repair_station_codes(staged(latest_delivery(fact), "latest-rows"), stations, known=fact)
    reason = (
        F.when(F.col("service_date").isNull(), "no_date")
        .when(F.col("station_id").isNull(), F.concat(F.lit("station_"), "code_from"))
        .when(~F.coalesce(F.col("direction").isin(*DIRECTIONS), F.lit(False)), "no_direction")
    )
    return repaired.withColumn("reason", reason).drop("code_from")


def trusted_rows(usable: DataFrame) -> DataFrame:
    """One row per station, day and direction, summing rows of several files or names.

    A slot is NULL only where all of them are; ``files`` counts the files they came from.
    """
    name = F.min(empty_to_null(trim_text("station_name"))).alias("station_name")
    # Per file first, so that counting the files needs no list of them; dealt by the wider key, rows move once for both.
    per_file = usable.repartition(*TRUSTED_KEY).groupBy(*TRUSTED_KEY, "source_file").agg(name, *[F.sum(F.col(s).cast("bigint")).alias(s) for s in SLOTS])
    merged = per_file.groupBy(*TRUSTED_KEY).agg(
        F.min("station_name").alias("station_name"), *[F.sum(s).alias(s) for s in SLOTS], F.count("*").alias("files"))
    return merged.select(*TRUSTED_KEY, "station_name", weekday_of("service_date").alias("weekday"), *SLOTS, "files")


def traffic_as_known(fact: DataFrame) -> DataFrame:
    """Each month's traffic after every load that changed it, as reports of that time showed it.

    A delivery adds its rows when it is loaded and takes them back when its file
    is delivered again, so a month's history is a running sum over few rows.
    """
    loads = fact.select("source_file", "loaded_at").distinct()
    replaced = F.lead("loaded_at").over(Window.partitionBy("source_file").orderBy("loaded_at"))
    rows = counted_rows(distinct_rows(fact), need_station=False)
    delivered = rows.groupBy("source_file", "loaded_at", F.trunc("service_date", "month").alias("month")).agg(F.sum("total").alias("traffic"))
    added = F.struct("loaded_at", "traffic")
    withdrawn = F.struct(F.col("replaced_at").alias("loaded_at"), (-F.col("traffic")).alias("traffic"))
    events = delivered.join(loads.withColumn("replaced_at", replaced), ["source_file", "loaded_at"]).select(
        "month", F.inline(F.array(added, withdrawn))).where("loaded_at is not null")
    steps = events.groupBy("month", F.col("loaded_at").alias("known_from")).agg(F.sum("traffic").alias("step"))
    month = Window.partitionBy("month").orderBy("known_from")
    known = steps.withColumns({"traffic": F.sum("step").over(month), "first": F.row_number().over(month) == 1})
    return known.where(F.col("first") | (F.col("step") != 0)).select(
        "month", "known_from", "traffic", F.when(~F.col("first"), F.col("step")).alias("change"))
