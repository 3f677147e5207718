"""Dashboard analyses against figures worked out by hand on a few made-up rows.

The rows hold a repeat, a negative correction, an empty cell, a missing year,
both spellings of a station code, and rows without a date, code or direction.
"""

from __future__ import annotations

import pytest

from metroflow.plans import analytics
from tests.support import close_floats
from tests.test_search_and_dedupe import fact_df, r
from tests.test_station_health import day, on

ROWS = [
    on("2019-01-05", 10, sid="0512"),  # Saturday
    on("2019-01-06", 20, sid="512", direction="하차"),
    on("2020-02-29", -5, sid="512"),  # Saturday
    on("2020-03-02", 40, sid="512"),  # Monday
    on("2020-03-02", 40, sid="512"),
    on("2020-03-06", None, sid="512", name="  B　", direction="하차"),
    on("2020-03-08", 5, sid="512", name=" "),
    on("2022-03-07", 130, sid="7", name="C"),  # Monday
    on(None, 1, sid="7", name="D", direction="하차"),
    on("2020-03-02", 999, sid="512", direction=None),
    on("2020-03-02", 3, sid=None),
]
WANT = {
    "yearly_trend": [(2019, 10, 20, 30), (2020, 83, 0, 83), (2022, 130, 0, 130)],
    "kpi_change": [
        ("alightings", 2019, 20, None), ("alightings", 2020, 0, -100.0), ("alightings", 2022, 0, None),
        ("boardings", 2019, 10, None), ("boardings", 2020, 83, 730.0), ("boardings", 2022, 130, None),
        ("traffic", 2019, 30, None), ("traffic", 2020, 83, 5300 / 30), ("traffic", 2022, 130, None)],
    "top_stations": [(1, "7", "C", 131), (2, "512", "B", 110)],
    "weekday_profile": [
        (0, "월요일", "승차", 213, 2, 106.5), (4, "금요일", "하차", 0, 1, 0.0), (5, "토요일", "승차", 5, 2, 2.5),
        (6, "일요일", "승차", 5, 1, 5.0), (6, "일요일", "하차", 20, 1, 20.0)],
    "peak_seasons": [
        (2019, "겨울", 30, 2, 15.0, True, True), (2020, "겨울", -5, 1, -5.0, False, True),
        (2020, "봄", 88, 3, 88 / 3, True, False), (2022, "봄", 130, 1, 130.0, True, True)],
    "kpi_summary": [(244, 223 / 7, 7.0, 5)],
    "station_growth_yoy": [("512", 2019, 30, None, None), ("512", 2020, 80, 30, 5000 / 30), ("7", 2022, 130, None, None)],
    "rolling_7day_traffic": [
        ("512", day("2019-01-05"), 10, 10, 1), ("512", day("2019-01-06"), 20, 30, 2), ("512", day("2020-02-29"), -5, -5, 1),
        ("512", day("2020-03-02"), 80, 75, 2), ("512", day("2020-03-06"), 0, 75, 3), ("512", day("2020-03-08"), 5, 85, 3),
        ("7", day("2022-03-07"), 130, 130, 1)],
    "weekend_weekday_ratio": [("512", 40.0, 7.5, 0.1875), ("7", 130.0, None, None)],
}


@pytest.mark.parametrize("name", sorted(WANT))
def test_figures_worked_out_by_hand(spark, name):
    got = sorted((tuple(row) for row in getattr(analytics, name)(fact_df(spark, ROWS)).collect()), key=lambda row: row[:3])
    assert close_floats(got, WANT[name]), got


def test_hourly_figures(spark):
    fact = fact_df(spark, ROWS)
    pattern = {(x["direction"], x["slot"]): (x["mean_riders"], x["n"]) for x in analytics.hourly_pattern(fact).collect()}
    assert len(pattern) == 40 and pattern["하차", 5] == (10.5, 2) and pattern["승차", 24] == (None, 0)
    assert pattern["승차", 5] == (pytest.approx(223 / 7), 7)
    flow = {(x["station_id"], x["slot"]): tuple(x)[2:] for x in analytics.net_flow_by_hour(fact).collect()}
    assert len(flow) == 40 and flow["512", 5] == (90, 20, 70) and flow["512", 6] == (0, 0, 0) and flow["7", 5] == (130, 0, 130)


def test_ties_go_to_the_smaller_code_and_the_earlier_slot(spark):
    fact = fact_df(spark, [r(sid, name, "승차", [1, 4, 4] + [0] * 17) for sid, name in (("9", "A"), ("10", "C"))])
    assert [tuple(x) for x in analytics.top_stations(fact, 1).collect()] == [(1, "10", "C", 9)]
    assert analytics.kpi_summary(fact).first()["busiest_slot"] == 6
