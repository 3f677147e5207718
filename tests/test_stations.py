"""Station feed pages -> station table, run reports, key checks, changes, history and fact joins."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from metroflow.sources.station_feed import feed_rows, run_report


def page(rows=None, code="INFO-000", body=None):
    if body is not None:
        return body
    if rows is None:
        return json.dumps({"RESULT": {"CODE": code, "MESSAGE": "no data"}}, ensure_ascii=False)
    return json.dumps({"SearchSTNBySubwayLineInfo": {"list_total_count": len(rows),
                       "RESULT": {"CODE": code, "MESSAGE": "OK"}, "row": rows}}, ensure_ascii=False)


def st(cd, nm, line, fr=None, drop_fr=False):
    r = {"STATION_CD": cd, "STATION_NM": nm, "LINE_NUM": line, "FR_CODE": fr}
    if drop_fr:
        del r["FR_CODE"]
    return r


def ts(day, sec):
    return dt.datetime(*day, 2, 0, sec, tzinfo=dt.timezone.utc)


R1, R2, R3 = (2019, 6, 3), (2021, 2, 15), (2022, 1, 10)
# Made-up feed pages for the test; the error page and the truncated body are deliberate.
PAGES = [
    # feed a, first run: data, error page, data that must be ignored, truncated body
    ("a", ts(R1, 1), 1, 2, page([st("0427", "중앙광장", "1호선", ""), st("0500", "벌강", "1호선", "K1"),
                                 st("0500", "벌강", "1호선", "K1")])),
    ("a", ts(R1, 2), 3, 4, page(None, code="ERROR-500")),
    ("a", ts(R1, 3), 5, 6, page([st("0999", "유령", "1호선", "K9")])),
    ("a", ts(R1, 4), 7, 8, page(body='{"SearchSTNBySubwayLineInfo": {"row": [{"STATION_CD": "09')),
    # feed a, second run: two data pages and a normal end
    ("a", ts(R2, 1), 1, 2, page([st("0427", "중앙광장", "01호선", ""), st("0500", "벌강", "1호선", "K1")])),
    ("a", ts(R2, 2), 3, 4, page([st("0501", "", "1호선", "K2", drop_fr=True), st("0012", "작은역", "2호선", "K3")])),
    ("a", ts(R2, 3), 5, 6, page(None)),
    # feed a, third run: a rename, an added station, 0012 gone
    ("a", ts(R3, 1), 1, 9, page([st("0427", "중앙광장", "01호선", ""), st("0500", "큰벌강", "1호선", "K1"),
                                 st("0501", "", "1호선", None), st("0502", "새역", "1호선", "K4"),
                                 st("0427", "중앙광장", "2호선", "")])),
    ("a", ts(R3, 2), 10, 18, page(None)),
    # feed b: one run that fails at once
    ("b", ts(R3, 5), 1, 9, page(None, code="ERROR-500")),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f, t, s, e, b) for i, (f, t, s, e, b) in enumerate(PAGES)]
    return spark.createDataFrame(
        rows, "page_id bigint, feed string, fetched_at timestamp, start_index int, end_index int, body string")


def test_runs_stop_at_the_first_rowless_page(pages):
    got = {(r["feed"], r["run_date"]): (r["pages"], r["kept_pages"], r["rows"], r["end"])
           for r in run_report(pages).collect()}
    assert got == {
        ("a", dt.date(*R1)): (4, 1, 3, "error_page"),
        ("a", dt.date(*R2)): (3, 2, 4, "end_page"),
        ("a", dt.date(*R3)): (2, 1, 5, "end_page"),
        ("b", dt.date(*R3)): (1, 0, 0, "error_page"),
    }
    assert run_report(pages, max_rows=2).where("run_date = DATE'2021-02-15'").first()["end"] == "cap"


def test_flattened_rows_copy_fields_exactly(pages):
    rows = feed_rows(pages).where(F.col("run_date") == dt.date(*R2)).orderBy("page_id", "pos").collect()
    assert [(r["pos"], r["STATION_CD"], r["STATION_NM"], r["FR_CODE"]) for r in rows] == [
        (1, "0427", "중앙광장", ""), (2, "0500", "벌강", "K1"), (1, "0501", "", None), (2, "0012", "작은역", "K3")]


@pytest.fixture(scope="module")
def fact(spark):
    # Made-up fact rows: codes with and without the leading zero, a NULL code.
    rows = [
        (dt.date(2020, 1, 1), "427", "승차", 10), (dt.date(2020, 1, 1), "0500", "하차", 5),
        (dt.date(2020, 1, 1), "500", "승차", 7), (dt.date(2020, 1, 2), "0012", "승차", 3),
        (dt.date(2020, 1, 2), None, "승차", 100), (dt.date(2020, 1, 2), "777", "승차", 1),
    ]
    df = spark.createDataFrame(rows, "service_date date, station_id string, direction string, h05 int")
    for h in range(6, 25):
        df = df.withColumn(f"h{h:02d}", F.lit(None).cast("int"))
    return df
