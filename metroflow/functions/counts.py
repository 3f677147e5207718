"""Rider count expressions: parsing cells and summing slots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from metroflow.functions.text import _col
from metroflow.schema import AM_SLOTS, PM_SLOTS, SLOTS


def parse_count(c: Column | str) -> Column:
    """Rider count text -> int.

    Thousands marks are removed and one trailing ``.0`` is allowed; anything
    that is then not an integer in int range gives NULL (the caller decides
    whether a non-empty cell that gives NULL rejects the row).
    """
    digits = F.regexp_replace(F.regexp_replace(_col(c), ",", ""), r"\.0$", "")
    return digits.try_cast("int")


def slot_sum(slots: list[str]) -> Column:
    """Sum of the non-NULL cells of ``slots`` as bigint; 0 when all are NULL."""
    return reduce(lambda a, b: a + b, [F.coalesce(F.col(s).cast("bigint"), F.lit(0).cast("bigint")) for s in slots])


def am_total() -> Column:
    """Riders 05:00-11:59 (7 slots)."""
    return slot_sum(AM_SLOTS)


def pm_total() -> Column:
    """Riders from 12:00 through after midnight (13 slots)."""
    return slot_sum(PM_SLOTS)


def day_total() -> Column:
    """Riders over all 20 slots."""
    return slot_sum(SLOTS)


def period_total(period: Column | str) -> Column:
    """AM, PM or all-day total chosen by a period text, ignoring case; other values mean all day."""
    p = F.upper(_col(period))
    return F.when(p == "AM", am_total()).when(p == "PM", pm_total()).otherwise(day_total())
