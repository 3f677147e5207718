"""Table writes (append, year reload, clustered rewrite, CSV exports) and quality reports."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metroflow.plans import quality, reports
from metroflow.plans.pipelines import publish_clean_csv, publish_table, read_published_csv
from metroflow.schema import SLOTS
from tests.test_headers import lines_df
from tests.test_search_and_dedupe import fact_df, r


@pytest.fixture(scope="module")
def shared_fact(spark, data_root):
    return spark.read.parquet(str(data_root / "odd" / "metro_hourly.parquet"))


def test_resent_groups_are_exact(spark):
    # Made-up raw files: two identical, one differing only in whitespace, one with lines in another order.
    files = {
        "/in/a.csv": ["h", "1,2", "3,4"],
        "/in/a_resend.csv": ["h", "1,2", "3,4"],
        "/in/b.csv": ["h", "1,2 ", "3,4"],
        "/in/c.csv": ["h", "3,4", "1,2"],
        "/in/d.csv": ["h", "3,4", "1,2"],
    }
    got = {(x["source_file"], x["group_first"], x["group_size"])
           for x in quality.resent_file_groups(lines_df(spark, files)).collect()}
    assert got == {("/in/a.csv", "/in/a.csv", 2), ("/in/a_resend.csv", "/in/a.csv", 2),
                   ("/in/c.csv", "/in/c.csv", 2), ("/in/d.csv", "/in/c.csv", 2)}


def test_late_delivery_report(spark):
    rows = [r("1", "A", "승차", [1] * 20, loaded=dt.datetime(2020, 6, 3, 23, 0)),
            r("1", "A", "승차", [1] * 20, loaded=dt.datetime(2021, 6, 1, 0, 0))]
    got = sorted((x["loaded_at"], x["rows"], x["data_month"], x["delay_days"], x["is_resend"])
                 for x in quality.late_delivery_report(fact_df(spark, rows)).collect())
    assert got == [(dt.datetime(2020, 6, 3, 23, 0), 1, dt.date(2020, 5, 1), 2, False),
                   (dt.datetime(2021, 6, 1, 0, 0), 1, dt.date(2020, 5, 1), 365, True)]


def test_hourly_long_keeps_sums(spark, shared_fact):
    from metroflow.plans.analytics import hourly_long

    long_sum = hourly_long(shared_fact).agg(F.sum("riders")).first()[0]
    wide_sum = shared_fact.agg(sum(F.coalesce(F.sum(s), F.lit(0)) for s in SLOTS)).first()[0]
    assert long_sum == wide_sum
    assert hourly_long(shared_fact).count() == 20 * shared_fact.count()
