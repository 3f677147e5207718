"""Rare cells and failures: commas only, leading spaces, empty tables, unknown lines, interrupted replacements."""

from __future__ import annotations

import pytest

from metroflow.functions.dates import parse_request_date
from metroflow.functions.text import station_key
from metroflow.operators.ingest import classify_lines
from metroflow.operators.lookups import lookup_period_total, sql_period_total
from metroflow.plans.pipelines import ingest_ridership
from metroflow.plans.reports import avg_null_as_zero
from metroflow.sources.raw_csv import split_csv_line, typed_records
from tests.test_headers import lines_df
from tests.test_search_and_dedupe import fact_df, r

HEADER = "날짜,역번호,역명,구분,05~06"


def test_only_the_spaces_after_a_comma_are_skipped(spark):
    df = spark.createDataFrame([('  a,  b , "c,d"',), ('"x", y',), ("",)], "line string")
    assert [x[0] for x in df.select(split_csv_line("line")).collect()] == [["  a", "b ", "c,d"], ["x", "y"], [""]]


def test_a_mark_that_a_field_begins_with_is_kept(spark):
    # Made-up lines with control characters.
    df = spark.createDataFrame([("\x01a,\x01b",), (" \x01a, \x01b",), ("  ",)], "line string")
    assert [x[0] for x in df.select(split_csv_line("line")).collect()] == [["\x01a", "\x01b"], [" \x01a", "\x01b"], ["  "]]


def test_a_line_break_after_a_date_or_code_is_not_ignored(spark):
    # Made-up values with a stray line break.
    df = spark.createDataFrame([("2008-01-01\n", "0512\n"), ("2008-01-01 00:00:00\n", "512"), ("2008-01-01", "0512")], "d string, code string")
    assert [tuple(x) for x in df.select(parse_request_date("d").isNull(), station_key("code")).collect()] == [
        (True, "0512\n"), (True, "512"), (False, "512")]
    fact = fact_df(spark, [r("1", "A", "승차", [1] * 20)])
    date = fact.first()["service_date"].isoformat()
    rows = [(i, d, "1", "A", "승차", "ALL") for i, d in enumerate([date, f"{date}\n", f"{date} 00:00:00", f"{date} 00:00:00\n"])]
    requests = spark.createDataFrame(rows, "request_id long, service_date string, station_id string, station_name string, direction string, period string")
    for answers in (lookup_period_total(requests, fact), sql_period_total(spark, requests, fact)):
        assert sorted(map(tuple, answers.collect())) == [(0, 20), (1, None), (2, 20), (3, None)]


def test_a_cell_of_commas_is_empty(spark):
    # Made-up line with a deliberately odd count.
    row = classify_lines(lines_df(spark, {"a.csv": [HEADER, '2020-01-01,1,A,승차,","']})).first()
    assert (row["status"], row["h05"]) == ("loaded", None)


def test_average_of_an_empty_table(spark):
    assert tuple(avg_null_as_zero(fact_df(spark, [r("1", "A", "승차", [1] * 20)]).limit(0)).first()) == (None, 0)


def test_inferred_types_are_found_per_header(spark, tmp_dir):
    # Made-up lines under two headers; the second repeats a name and has a cell that is no number.
    texts = {"날짜,수,수": ['2020-01-01, 5,"1,5"', "2020-01-02,,2"], "수,날짜": ["x,2020-01-01", "7,"]}
    for i, lines in enumerate(texts.values()):
        spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{tmp_dir}/{i}")
    layouts = spark.createDataFrame([(header, f"{tmp_dir}/{i}") for i, header in enumerate(texts)], "header string, folder string")
    rows = typed_records(spark, layouts).collect()
    assert {x["header"]: x["types"] for x in rows} == {"날짜,수,수": "날짜 date, 수 int, 수_3 string", "수,날짜": "수 string, 날짜 date"}
    assert sorted(x["record"] for x in rows) == sorted([
        '{"날짜":"2020-01-01","수":5,"수_3":"1,5"}', '{"날짜":"2020-01-02","수_3":"2"}', '{"수":"x","날짜":"2020-01-01"}', '{"수":"7"}'])
