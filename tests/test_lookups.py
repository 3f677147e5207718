"""Period-total lookups against a brute-force answer, and the SQL function."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from metroflow.operators.lookups import lookup_period_total, sql_period_total
from metroflow.schema import SLOTS

D = dt.date(2015, 3, 2)


def fact_rows():
    """Made-up fact rows exercising case, accents, trailing spaces, leading tabs, NULL cells and repeats."""
    def row(sid, name, direction, cells, source="f1.csv", date=D):
        return (date, sid, name, direction, *cells, source)

    ones = [1] * 20
    return [
        row("427", "중앙광장", "승차", ones),
        row("427", "중앙광장", "승차", [5] * 20, source="f0.csv"),          # first by source_file
        row("427", "중앙광장 ", "하차", list(range(20))),                   # trailing space
        row("501", "Gate Café", "승차", [None] * 20),                        # all NULL -> 0
        row("502", "\tTab", "승차", ones),                                   # leading tab counts
        row("503", None, "승차", ones),                                      # NULL never matches
        row("504", "Hub", "승차", [2] * 10 + [None] * 10),
        row("504", "hub", "승차", [1] * 10 + [None] * 10, source="f1.csv"),  # equal under collation; ties
    ]


@pytest.fixture(scope="module")
def fact(spark):
    schema = ("service_date date, station_id string, station_name string, direction string, "
              + ", ".join(f"{s} int" for s in SLOTS) + ", source_file string")
    return spark.createDataFrame(fact_rows(), schema)


REQUESTS = [
    (1, "2015-03-02", "427", "중앙광장", "승차", "AM"),
    (2, "2015-03-02 00:00:00", "427", "중앙광장", "하차", "pm"),
    (3, "2015-03-02", "427", "중앙광장", "하차", ""),
    (4, "2015-03-02", "501", "GATE CAFE", "승차", "ALL"),
    (5, "2015-03-02", "502", "Tab", "승차", None),
    (6, "2015-03-02", "503", None, "승차", "AM"),
    (7, "2015-03-02 10:00:00", "427", "중앙광장", "승차", "AM"),
    (8, "2015-3-2", "427", "중앙광장", "승차", "AM"),
    (9, None, "427", "중앙광장", "승차", "AM"),
    (10, "2015-03-02", "504", "HUB  ", "승차", "Am"),
    (11, "2015-03-02", "427", "중앙광장", "기타", "AM"),
    (12, "2015-03-03", "427", "중앙광장", "승차", "AM"),
]


def fold(s):
    if s is None:
        return None
    s = s.rstrip(" ")
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    return unicodedata.normalize("NFC", s).casefold()


def brute_force(requests, rows):
    out = {}
    for rid, date, sid, name, direction, period in requests:
        d = None
        if date and len(date) in (10, 19) and (len(date) == 10 or date[10:] == " 00:00:00"):
            try:
                d = dt.date.fromisoformat(date[:10])
            except ValueError:
                d = None
        matches = [r for r in rows if d is not None and r[0] == d and None not in (sid, name, direction)
                   and None not in (r[1], r[2], r[3])
                   and fold(r[1]) == fold(sid) and fold(r[2]) == fold(name) and fold(r[3]) == fold(direction)]
        if not matches:
            out[rid] = None
            continue
        first = min(matches, key=lambda r: (r[-1], *[(c is None, c or 0) for c in r[4:24]]))
        cells = first[4:24]
        p = (period or "").upper()
        chosen = cells[:7] if p == "AM" else cells[7:] if p == "PM" else cells
        out[rid] = sum(c for c in chosen if c is not None)
    return out


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(REQUESTS, "request_id bigint, service_date string, station_id string, "
                                           "station_name string, direction string, period string")


def test_lookup_matches_brute_force(requests, fact):
    got = {r["request_id"]: r["total"] for r in lookup_period_total(requests, fact).collect()}
    assert got == brute_force(REQUESTS, fact_rows())
    assert got[1] == 7 * 5 and got[4] == 0 and got[5] is None and got[6] is None and got[10] == 7


def test_sql_function_gives_the_same_totals(spark, requests, fact):
    a = {tuple(r) for r in sql_period_total(spark, requests, fact).collect()}
    b = {tuple(r) for r in lookup_period_total(requests, fact).collect()}
    assert a == b


def test_lookup_on_shared_tables_matches_brute_force(spark, data_root):
    folder = str(data_root / "odd")
    fact = spark.read.parquet(f"{folder}/metro_hourly.parquet")
    reqs = spark.read.parquet(f"{folder}/total_requests.parquet")
    asked = reqs.select(F.col("station_id").alias("sid")).distinct()
    rows = [tuple(r) for r in fact.join(asked, fact.station_id == asked.sid, "left_semi")
            .select("service_date", "station_id", "station_name", "direction", *SLOTS, "source_file").collect()]
    want = brute_force([tuple(r) for r in reqs.collect()], rows)
    got = {r["request_id"]: r["total"] for r in lookup_period_total(reqs, fact).collect()}
    assert got == want
