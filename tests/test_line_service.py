"""Lines that served a station on a day, worked by hand for an invented log."""

from __future__ import annotations

import datetime as dt

import pytest

from metroflow.operators.line_service import line_opening_effect, line_traffic_as_of, service_periods
from tests.test_search_and_dedupe import fact_df, r

LOG = "change_id long, station_id string, line string, effective_date date, serves boolean"
D = lambda year, month=1, day=1: dt.date(year, month, day)


def test_periods_of_corrected_repeated_and_lone_entries(spark):
    log = [
        (1, "0500", "01호선", D(2010), True), (2, "500", "1호선", D(2012), False), (3, "500", "1호선", D(2012), True),   # corrected
        (4, "500", "1호선", D(2014), False), (5, "500", "1호선", D(2015), False),                                      # repeated
        (6, "500", "2호선", D(2011), False),                                                                          # never opened
        (7, "600", "2호선", D(2011), None), (8, None, "2호선", D(2011), True), (9, "600", None, D(2011), True), (10, "600", "2호선", None, True),
    ]
    got = {tuple(x) for x in service_periods(spark.createDataFrame(log, LOG)).collect()}
    assert got == {("500", "1호선", D(2010), D(2014)), ("500", "2호선", None, D(2011))}


def test_traffic_follows_the_line_of_the_day(spark):
    log = [(1, "1", "1호선", D(2010), True), (2, "1", "1호선", D(2010, 1, 3), False), (3, "1", "2호선", D(2010, 1, 2), True)]
    rows = [r("1", "A", "승차", [n] + [None] * 19, date=D(2010, 1, day)) for day, n in ((1, 1), (2, 10), (3, 100))]
    rows += [r("1", "A", "하차", [1000] + [None] * 19, date=D(2009, 12, 31)), r(None, "A", "승차", [5] + [None] * 19, date=D(2010)), r("1", "A", None, [7] * 20, date=D(2010))]
    got = {(x["line"], x["month"]): x["traffic"] for x in line_traffic_as_of(fact_df(spark, rows), spark.createDataFrame(log, LOG)).collect()}
    assert got == {("1호선", D(2010)): 11, ("2호선", D(2010)): 110, (None, D(2010)): 5, (None, D(2009, 12)): 1000}


def test_opening_effect_counts_only_stations_with_both_years(spark):
    opened = D(2012, 3, 1)
    log = [(1, "1", "1호선", opened, True), (2, "2", "1호선", D(2030), True)]
    day = lambda station, shift, riders: r(station, "A", "승차", [riders] + [None] * 19, date=opened + dt.timedelta(shift))
    rows = [day("1", -365, 10), day("1", -366, 9999), day("1", -1, 20), day("1", 0, 60), day("1", 364, 80), day("1", 365, 9999),
            day("2", -5, 100), day("2", 5, 120), day("2", 6, 120), day("3", 5, 7777), day("4", -1, 7777)]
    (got,) = line_opening_effect(fact_df(spark, rows), spark.createDataFrame(log, LOG)).collect()
    assert tuple(got)[:3] == ("1", "1호선", opened) and tuple(got)[3:] == pytest.approx((15, 70, 100, 120, 70 - 15 * 1.2))
    (alone,) = line_opening_effect(fact_df(spark, rows[:6]), spark.createDataFrame(log, LOG)).collect()
    assert tuple(alone)[3:] == (15, 70, None, None, None)
