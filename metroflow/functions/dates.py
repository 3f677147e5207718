"""Date and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metroflow.functions.text import _col, trim_text
from metroflow.schema import AUTUMN, SPRING, SUMMER, WINTER

_MICROS_PER_DAY = 86_400_000_000


def parse_service_date(c: Column | str) -> Column:
    """First 10 characters of the trimmed text as a strict ``yyyy-MM-dd`` date, else NULL."""
    head = F.substring(trim_text(c), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(head, "yyyy-MM-dd"))


def parse_request_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` optionally followed by `` 00:00:00``; anything else is NULL."""
    c = _col(c)
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2}( 00:00:00)?\z"), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    )


def weekday_of(d: Column | str) -> Column:
    """0 for Monday ... 6 for Sunday."""
    return F.weekday(_col(d))


def quarter_of(d: Column | str) -> Column:
    return F.quarter(_col(d))


def year_quarter_label(d: Column | str) -> Column:
    """``2008년 1분기``; NULL for a NULL date."""
    d = _col(d)
    return F.concat(F.year(d).cast("string"), F.lit("년 "), F.quarter(d).cast("string"), F.lit("분기"))


def season_of(d: Column | str) -> Column:
    """Season of the month; a NULL date counts as winter, as the seasonal table always did."""
    m = F.month(_col(d))
    return (
        F.when(m.isin(3, 4, 5), F.lit(SPRING))
        .when(m.isin(6, 7, 8), F.lit(SUMMER))
        .when(m.isin(9, 10, 11), F.lit(AUTUMN))
        .otherwise(F.lit(WINTER))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))
