"""Station search and first-row choices, checked against brute force and the flagship cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metroflow.operators.dedupe import daily_totals, duplicate_keys, first_row_per_key, latest_delivery
from metroflow.operators.search import station_search
from metroflow.schema import SLOTS
from tests.support import same_multiset


def test_search_matches_brute_force_on_shared_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        fact = spark.read.parquet(str(data_root / folder / "metro_hourly.parquet"))
        terms = spark.read.parquet(str(data_root / folder / "search_terms.parquet"))
        got = [tuple(r) for r in station_search(terms, fact).collect()]
        ws = " \t\n\r\x0b\x0c　"
        pairs = set()
        for r in fact.select("station_id", "station_name").distinct().collect():
            sid, name = r["station_id"], r["station_name"]
            if sid is None or name is None or name.strip(ws) == "":
                continue
            key = sid[1:] if len(sid) == 4 and sid[0] == "0" and sid[1] != "0" else sid
            pairs.add((key, name.strip(ws)))
        want = []
        for t in terms.collect():
            term = (t["term"] or "").strip(ws).lower()
            if not term:
                continue
            want += [(t["term_id"], k, n) for k, n in pairs if term in n.lower() or term in k.lower()]
        ok, why = same_multiset(got, want)
        assert ok, (folder, why)


def test_search_treats_wildcards_as_text(spark):
    # Made-up station names.
    fact = spark.createDataFrame([("427", "50%_할인역"), ("500", "보통역")], "station_id string, station_name string")
    terms = spark.createDataFrame([(1, "%"), (2, "_"), (3, "  "), (4, None), (5, "0")], "term_id bigint, term string")
    got = {tuple(r) for r in station_search(terms, fact).collect()}
    assert got == {(1, "427", "50%_할인역"), (2, "427", "50%_할인역"), (5, "427", "50%_할인역"), (5, "500", "보통역")}


def fact_df(spark, rows):
    schema = ("service_date date, weekday int, station_id string, station_name string, direction string, "
              + ", ".join(f"{s} int" for s in SLOTS) + ", source_file string, loaded_at timestamp")
    return spark.createDataFrame(rows, schema)


D = dt.date(2020, 5, 4)
T1, T2 = dt.datetime(2020, 6, 1), dt.datetime(2020, 9, 1)


def r(sid, name, direction, cells, source="f.csv", loaded=T1, date=D):
    """A made-up fact row for the tests."""
    return (date, 0, sid, name, direction, *cells, source, loaded)


@pytest.mark.parametrize("rows, want", [
    ([r("1", "A", "승차", [1] * 20), r("1", "A", "하차", [2] * 20)], (7, 13, 20, 14, 26, 40)),
    ([r("1", "A", "승차", [None] * 20)], (0, 0, 0, None, None, None)),
    ([r("1", "A", "승차", [5] * 20, source="g.csv"), r("1", "A", "승차", [1] * 20)], (7, 13, 20, None, None, None)),
    ([r("1", None, "승차", [1] * 20)], (None,) * 6),
    ([r("1", "A", None, [1] * 20)], (None,) * 6),
])
def test_daily_totals_flagship_cases(spark, rows, want):
    out = daily_totals(fact_df(spark, rows)).collect()
    assert len(out) == 1
    assert tuple(out[0])[3:] == want


def test_first_row_orders_nulls_last(spark):
    a = [None] + [1] * 19
    b = [2] + [1] * 19
    out = first_row_per_key(fact_df(spark, [r("1", "A", "승차", a), r("1", "A", "승차", b)])).collect()
    assert len(out) == 1 and out[0]["h05"] == 2


def test_latest_delivery_and_duplicates(spark):
    rows = [r("1", "A", "승차", [1] * 20), r("1", "A", "승차", [1] * 20),
            r("1", "A", "승차", [3] * 20, loaded=T2), r("1", "A", "승차", [3] * 20, loaded=T2),
            r("2", "B", "승차", [1] * 20, source="g.csv")]
    fact = fact_df(spark, rows)
    kept = latest_delivery(fact).collect()
    assert sorted((x["source_file"], x["h05"]) for x in kept) == [("f.csv", 3), ("g.csv", 1)]
    dup = duplicate_keys(fact).collect()
    assert [(x["station_id"], x["rows"], x["versions"], x["files"]) for x in dup] == [("1", 4, 2, 1)]


def test_first_row_is_independent_of_partitioning(spark, data_root):
    fact = spark.read.parquet(str(data_root / "odd" / "metro_hourly.parquet"))
    a = [tuple(x) for x in first_row_per_key(fact).collect()]
    b = [tuple(x) for x in first_row_per_key(fact.repartition(13, F.rand(3))).collect()]
    ok, why = same_multiset(a, b)
    assert ok, why
