"""Station series and months of the fact, checked on small hand-worked cases (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from metroflow.operators.ingest import clean_rows
from metroflow.plans.cards import dashboard_cards
from metroflow.plans.fact_history import usable_rows
from metroflow.plans.pipelines import monthly_refresh
from metroflow.plans.quality import reload_impact
from metroflow.plans.station_health import repair_station_codes, station_data_gaps, station_level_shifts
from tests.test_search_and_dedupe import fact_df, r

HEADER = "날짜,역번호,역명,구분,05~06"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def on(date: str | None, riders: int | None = 1, sid: str | None = "1", name: str | None = "A", direction: str | None = "승차", **more):
    """A row whose riders all came in the first hour slot."""
    return r(sid, name, direction, [riders] + [None] * 19, date=date and day(date), **more)


def rows(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_gaps_lie_between_days_with_data(spark):
    fact = fact_df(spark, [
        on("2020-02-27"), on("2020-02-27"), on("2020-03-01", direction=None), on("2020-03-02", None), on("2020-03-04", sid="0512"),
        on("2020-03-06", sid="512"), on(None), on("2020-03-09", sid=None)])
    assert rows(station_data_gaps(fact)) == [("1", day("2020-02-28"), day("2020-02-29"), 2), ("512", day("2020-03-05"), day("2020-03-05"), 1)]


def test_level_shift_is_the_best_cut_and_the_earliest_of_equals(spark):
    shifted = [on(f"2020-{m:02d}-01", 10 if m < 4 else 30) for m in (1, 2, 3, 5, 6)]
    tied = [on(f"2020-{m:02d}-01", v, sid="2") for m, v in ((1, 0), (2, 10), (3, 0))]
    steady = [on(f"2020-{m:02d}-01", 5, sid="3") for m in (1, 2, 3)]
    per_day = [on("2020-01-01", 4, sid="4"), on("2020-01-02", 8, sid="4"), on("2020-01-02", 2, sid="4"), on("2020-02-01", -1, sid="4")]
    assert rows(station_level_shifts(fact_df(spark, shifted + tied + steady + per_day))) == [
        ("1", day("2020-05-01"), 10.0, 30.0), ("2", day("2020-02-01"), 0.0, 5.0), ("4", day("2020-02-01"), 7.0, -1.0)]


def test_missing_codes_come_from_unambiguous_names(spark):
    names = ["  CAFÉ　", "shared", "nobody", "", None, "old name"]
    lacking = [on("2020-01-01", i, sid="" if i % 2 else None, name=n) for i, n in enumerate(names)]
    fact = fact_df(spark, [on("2020-01-01", sid="0512", name="cafe"), on("2020-01-01", sid="512", name="Café"),
                           on("2020-01-01", sid="7", name="Shared"), on("2020-01-01", sid="8", name="shared"), *lacking])
    stations = spark.createDataFrame([("9", "Old Name"), (None, "nobody"), ("9", None)], "station_id string, station_name string")
    repaired = repair_station_codes(fact, stations)
    assert repaired.columns == [*fact.columns, "code_from"]
    found = {x["h05"]: (x["station_id"], x["station_name"], x["code_from"]) for x in repaired.where("code_from <> 'row'").collect()}
    assert found == {0: ("512", names[0], "name"), 1: (None, "shared", "ambiguous"), 2: (None, "nobody", "unknown"),
                     3: (None, "", "unknown"), 4: (None, None, "unknown"), 5: ("9", "old name", "name")}
    assert sorted(x["station_id"] for x in repaired.where("code_from = 'row'").collect()) == ["512", "512", "7", "8"]


def test_latest_deliveries_learn_codes_from_superseded_ones(spark):
    resent = [on("2020-01-01", 2, None, "old"), on("2020-01-01", 3, None, "B"), on("2020-01-01", 4, "", None), on(None, 5),
              on("2020-01-01", 6, "0512", direction=None), on("2020-01-01", 7, "0512"), on("2020-01-01", 7, "0512")]
    fact = fact_df(spark, [on("2020-01-01", 1, "7", "old", loaded=dt.datetime(2020, 2, 1)), *resent])
    stations = spark.createDataFrame([], "station_id string, station_name string")
    usable = usable_rows(fact, stations)
    assert sorted(tuple(x) for x in usable.select("h05", "station_id", "reason").collect()) == [
        (2, "7", None), (3, None, "station_unknown"), (4, None, "station_unknown"), (5, "1", "no_date"), (6, "512", "no_direction"),
        (7, "512", None)]


def test_cards_for_every_year_and_line(spark):
    fact = fact_df(spark, [
        on("2019-05-01", 100, sid="0512"), on("2020-05-01", 150, sid="512"), on("2020-05-01", 50, sid="512", direction="하차"),
        on("2022-05-01", 7, sid=None), on("2020-05-01", 9, direction=None), on(None, 9)])
    stations = spark.createDataFrame([("512", "03호선"), ("512", "3호선"), ("512", "1호선"), ("512", None)], "station_id string, line string")
    cards = {(x["year"], x["line"]): tuple(x)[2:] for x in dashboard_cards(fact, stations).collect()}
    assert set(cards) == {(y, line) for y in (None, 2019, 2020) for line in ("all", "1호선", "3호선")} | {(2022, "all")}
    assert cards[2020, "3호선"] == (200, 150.0, 50.0, 5, 100.0, 50.0, None)
    assert cards[None, "all"] == (300, 125.0, 50.0, 5, None, None, None)
    assert cards[2022, "all"] == (7, 7.0, None, 5, None, None, None)


def test_reload_impact_covers_only_the_years_of_the_batch(spark):
    stored = fact_df(spark, [on("2020-01-05", 3), on("2020-01-05", 3), on("2020-02-01", None, direction=None), on("2019-01-01"), on(None)])
    batch = fact_df(spark, [on("2020-01-31", -2), on("2020-03-01", 4)])
    assert rows(reload_impact(stored, batch)) == [
        (day("2020-01-01"), 2, 1, 6, -2, "replaced"), (day("2020-02-01"), 1, 0, 0, 0, "lost"), (day("2020-03-01"), 0, 1, 0, 4, "new")]
