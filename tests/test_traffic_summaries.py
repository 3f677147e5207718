"""Effects, sketches and estimates beside plain versions over all values."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from metroflow.operators.dedupe import latest_delivery
from metroflow.plans.analytics import daily_station_traffic
from metroflow.plans.missing_hours import hidden_hour_errors, missing_hour_estimates
from metroflow.plans.traffic_summaries import monthly_sketches, traffic_of_periods, traffic_of_year_ranges
from metroflow.schema import SLOTS
from metroflow.sources import tables
from tests.test_search_and_dedupe import fact_df, r


def daily_values(fact):
    found = {}
    for x in daily_station_traffic(fact).collect():
        found.setdefault(x["station_id"], []).append((x["service_date"], x["traffic"]))
    return found


def in_reach(values, answer, share):
    """Whether ``answer`` is one of the sorted values with a rank within one percent of ``share``."""
    smaller, upto = bisect_left(values, answer), bisect_right(values, answer)
    return upto > smaller and smaller <= (share + 0.01) * len(values) + 1 and upto >= (share - 0.01) * len(values) - 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketches_answer_ranges_within_their_error(spark, data_root, folder):
    fact = tables.fact(spark, str(data_root / folder))
    days = [(station, date, traffic) for station, found in daily_values(fact).items() for date, traffic in found]
    answers = traffic_of_year_ranges(monthly_sketches(fact)).collect()
    years = {date.year for _, date, _ in days}
    assert {(x["first_year"], x["last_year"]) for x in answers} == {(a, b) for a in years for b in years if a <= b}
    for x in answers:
        chosen = [day for day in days if x["first_year"] <= day[1].year <= x["last_year"]]
        values = sorted(traffic for _, _, traffic in chosen)
        assert x["stations"] == pytest.approx(len({station for station, _, _ in chosen}), rel=0.05)
        assert all(in_reach(values, x[name], share) for name, share in (("median", 0.5), ("p90", 0.9), ("p99", 0.99)))


def test_sketches_answer_any_months_without_the_fact(spark, tmp_dir):
    rows = [r(str(i), "A", "승차", [i] + [None] * 19, date=dt.date(2020, month, 1)) for i in range(50) for month in (1, 2, 3)]
    monthly_sketches(fact_df(spark, rows).where("month(service_date) < 3 or station_id < '2'")).write.parquet(f"{tmp_dir}/sketches")
    periods = spark.createDataFrame([("a", dt.date(2020, 2, 1), dt.date(2020, 3, 1)), ("b", dt.date(2020, 3, 1), dt.date(2020, 3, 1))],
                                    "name string, first_month date, last_month date")
    got = {x["name"]: (round(x["stations"]), x["p99"]) for x in traffic_of_periods(spark.read.parquet(f"{tmp_dir}/sketches"), periods).collect()}
    assert got == {"a": (50, 49), "b": (12, 19)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missing_hours_are_those_that_all_rows_leave_empty(spark, data_root, folder):
    latest = latest_delivery(tables.fact(spark, str(data_root / folder)))
    rows = latest.where("service_date is not null and station_id is not null and direction in ('승차', '하차')").toPandas()
    rows["station_id"] = rows["station_id"].str.replace(r"^0([^0]..)\Z", r"\1", regex=True)
    groups = rows.groupby(["source_file", "station_id", "service_date", "direction"])[SLOTS].count()
    want = {(*key, int(slot[1:])) for key, counts in groups.iterrows() for slot in SLOTS if counts[slot] == 0}
    means = rows.groupby(["station_id", "direction"])[SLOTS].mean()
    got = missing_hour_estimates(latest).collect()
    assert {tuple(x)[:5] for x in got} == want and len(got) == len(want)
    for x in got:
        mean = means.loc[(x["station_id"], x["direction"]), f"h{x['slot']:02d}"]
        assert x["slot_mean"] == (None if np.isnan(mean) else pytest.approx(mean)) and 0 <= x["estimate"] < float("inf")


def test_estimates_come_closer_than_means(spark, data_root):
    errors = hidden_hour_errors(latest_delivery(tables.fact(spark, str(data_root / "sf0.01")))).agg(
        *[(F.sum(F.col(c) * F.col("cells")) / F.sum("cells")).alias(c) for c in ("mean_error", "estimate_error")]).first()
    print(errors)
    assert errors["estimate_error"] < 0.7 * errors["mean_error"]


def test_odd_days_still_get_an_estimate(spark):
    """A slot that no row of the station has, a day without any cell, and days of negative corrections only."""
    rows = [r("1", "A", "승차", [4] * 19 + [None], date=dt.date(2020, 6, day)) for day in (1, 2)]
    rows += [r("1", "A", "승차", [None] * 20, date=dt.date(2020, 6, 3)), r("2", "B", "승차", [-1] * 18 + [None, None], date=dt.date(2020, 6, 1)), r("3", "C", "승차", [None] * 20)]
    got = {(x["station_id"], x["service_date"].day, x["slot"]): (x["slot_mean"], x["estimate"]) for x in missing_hour_estimates(fact_df(spark, rows)).collect()}
    assert len(got) == 2 + 20 + 2 + 20
    assert got["1", 3, 5] == (4.0, 4.0) and got["1", 1, 24] == (None, 0.0) and all(e >= 0 for _, e in got.values())
