"""Estimates within their stated error, anomaly flags against brute force, forecast held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from metroflow.plans import estimates
from metroflow.plans.analytics import daily_station_traffic
from metroflow.schema import SLOTS


@pytest.fixture(scope="module")
def fact(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.01" / "metro_hourly.parquet"))


def test_distinct_station_days_within_five_percent(fact):
    daily = daily_station_traffic(fact.withColumn("direction", F.lit("승차")))
    exact = {r[0]: r[1] for r in daily.groupBy(F.year("service_date")).count().collect()}
    got = {r["year"]: r["estimate"] for r in estimates.approx_distinct_station_days(fact).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(fact):
    values = {}
    for r in daily_station_traffic(fact).collect():
        values.setdefault(r["service_date"].year, []).append(r["traffic"])
    for r in estimates.approx_traffic_quantiles(fact).collect():
        vs = sorted(values[r["year"]])
        n = len(vs)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r["value"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= max(0.01 * n, 1), (r, n)


def test_top_stations_share_threshold(fact):
    per = {}
    for r in daily_station_traffic(fact).collect():
        per[r["station_id"]] = per.get(r["station_id"], 0) + r["traffic"]
    total = sum(per.values())
    got = {r["station_id"]: r["traffic_estimate"] for r in estimates.approx_top_stations(fact).collect()}
    for sid, t in per.items():
        if t >= 0.01 * total:
            assert sid in got and abs(got[sid] - t) <= 0.01 * abs(t)
        if t < 0.009 * total:
            assert sid not in got


def synthetic_fact(spark, days=140):
    """Made-up daily rows with a clear weekly pattern and a slow trend for two stations."""
    rows = []
    start = dt.date(2019, 1, 7)
    for i in range(days):
        d = start + dt.timedelta(days=i)
        for sid, base in (("100", 1000), ("200", 300)):
            level = base * (1.0 + 0.001 * i) * (0.5 if d.weekday() >= 5 else 1.0)
            cells = [int(level / 20)] * 20
            rows.append((d, d.weekday(), sid, f"S{sid}", "승차", *cells))
    schema = ("service_date date, weekday int, station_id string, station_name string, direction string, "
              + ", ".join(f"{s} int" for s in SLOTS))
    return spark.createDataFrame(rows, schema)
