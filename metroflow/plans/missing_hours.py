"""Estimates of the riders in hours that a file left empty.

An empty hour gets what the station usually has in it: the mean of that slot and
direction in the same year, on working days or weekends apart, scaled by how busy
the rest of that day was beside its own usual hours.  Where the year has no such
cell, the station's mean over all years stands in, then that of all stations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflow.functions.dates import weekday_of
from metroflow.plans.common import counted_rows, slot_rows
from metroflow.schema import SLOT_HOURS, SLOTS
from metroflow.session import staged

GROUP = ["source_file", "station_key", "service_date", "direction"]
HIDDEN = 20  # one known cell in so many is hidden to measure the errors


def _means(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The mean of the known cells of every slot, as one array."""
    return rows.groupBy(*keys).agg(F.array(*[F.avg(s) for s in SLOTS]).alias(name))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + F.coalesce(value, F.lit(0.0)))


def estimate_missing(rows: DataFrame, hides: Callable[[str], Column] | None = None) -> DataFrame:
    """Every slot that all rows of a file, station, day and direction leave empty, with its mean and its estimate.

    ``rows`` are dated rows with ``station_key``.  Means come from all known
    cells; only groups with an empty slot are looked at further.  ``hides``
    tells by a group's columns whether its cell of a slot counts as empty too;
    what was in it is returned as ``truth``.
    """
    dated = {"year": F.year("service_date"), "weekend": weekday_of("service_date") >= 5}
    rows = staged(rows.select(*GROUP, *SLOTS).withColumns(dated), "counted-rows")
    same_days, station, everyone = ["station_key", "direction", "year", "weekend"], ["station_key", "direction"], ["direction"]
    shown = rows.withColumns({s: F.when(~hides(s), F.col(s)) for s in SLOTS}) if hides else rows
    usual = F.transform(F.arrays_zip("near", "slot_mean", "overall"), lambda m: F.coalesce(m["near"], m["slot_mean"], m["overall"], F.lit(0.0)))
    means = (
        _means(shown, same_days, "near")
        .join(_means(shown, station, "slot_mean"), station)
        .join(_means(shown, everyone, "overall"), everyone)
        .select(*same_days, "slot_mean", usual.alias("usual"))
    )
    if not hides:
        # Rows of a group may fill each other's gaps, so all rows of groups with an empty cell are fetched.
        suspects = rows.where(F.exists(F.array(*SLOTS), F.isnull)).select(*GROUP).distinct()
        rows = rows.join(suspects, GROUP, "left_semi")
    # Dealt by the keys of the means, rows move once for both the grouping and the join.
    groups = _means(rows.repartition(*same_days), [*GROUP, *dated], "cells")
    hidden = F.array(*[hides(s) if hides else F.lit(False) for s in SLOTS])
    found = groups.withColumns({
        "known": F.zip_with("cells", hidden, lambda cell, hide: F.when(~hide, cell)),
        "truth": F.zip_with("cells", hidden, lambda cell, hide: F.when(hide, cell)),
    }).where(F.exists("known", F.isnull)).join(means, same_days)
    expected = _sum(F.zip_with("known", "usual", lambda known, usual: F.when(known.isNotNull(), usual)))
    busy = F.when(F.col("expected") > 0, F.greatest(_sum(F.col("known")), F.lit(0.0)) / F.col("expected")).otherwise(1.0)
    scaled = found.withColumn("expected", expected).withColumn("busy", busy)
    cells = F.arrays_zip(F.array(*map(F.lit, SLOT_HOURS)).alias("slot"), "known", "slot_mean", "usual", "truth")
    return scaled.select(*GROUP, "busy", F.inline(cells)).where("known is null").select(
        "source_file", F.col("station_key").alias("station_id"), "service_date", "direction", "slot", "slot_mean",
        F.greatest(F.col("usual") * F.col("busy"), F.lit(0.0)).alias("estimate"), "truth")


def missing_hour_estimates(latest: DataFrame) -> DataFrame:
    """Estimates for the empty hours of cleaned fact rows."""
    return estimate_missing(counted_rows(latest)).drop("truth")


def hidden_hour_errors(latest: DataFrame) -> DataFrame:
    """Per slot, how far the slot mean and the estimate are from known cells that were hidden from both.

    Which cells are hidden depends only on their file, station, day, direction
    and slot.  Columns: slot, cells, and the mean absolute errors ``mean_error``
    and ``estimate_error``.
    """
    hides = lambda slot: F.pmod(F.xxhash64(*GROUP, F.lit(slot)), F.lit(HIDDEN)) == 0
    both = estimate_missing(counted_rows(latest), hides).where("truth is not null and slot_mean is not null")
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("truth")))
    return both.groupBy("slot").agg(F.count("*").alias("cells"), error("slot_mean").alias("mean_error"), error("estimate").alias("estimate_error"))
