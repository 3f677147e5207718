"""Column functions on the value cases the cleaning rules name, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from metroflow.functions import (
    canonical_direction,
    empty_to_null,
    line_number_key,
    parse_count,
    parse_request_date,
    parse_service_date,
    quarter_of,
    season_of,
    station_key,
    trim_text,
    utc_date,
    weekday_of,
    year_quarter_label,
)
from metroflow.sources.raw_csv import split_csv_line


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_trim_text_strips_tabs_spaces_and_ideographic_space(spark):
    got = one_column(spark, ["\t가 나 ", "　가 나　", " 가 나\t　", "", None], trim_text)
    assert got == ["가 나", "가 나", "가 나", "", None]


def test_empty_to_null_only_for_exactly_empty(spark):
    assert one_column(spark, ["", " ", "a", None], empty_to_null) == [None, " ", "a", None]


def test_station_key_drops_a_single_leading_zero_of_four_character_codes(spark):
    got = one_column(spark, ["0150", "0A12", "0012", "0001", "1001", "012", "01234", "427", None], station_key)
    assert got == ["150", "A12", "0012", "0001", "1001", "012", "01234", "427", None]


def test_canonical_direction(spark):
    got = one_column(spark, ["승", "승차인원", "승하차", "하", "하차", "기타", "", None], canonical_direction)
    assert got == ["승차", "승차", "승차", "하차", "하차", None, None, None]


def test_parse_service_date_is_strict(spark):
    got = one_column(
        spark,
        ["2008-01-01", " 2008-01-01 00:00:00", "2008-02-30", "2008.01.01", "2008-1-1", "0000-00-00", "", None],
        parse_service_date,
    )
    assert got == [dt.date(2008, 1, 1), dt.date(2008, 1, 1), None, None, None, None, None, None]


def test_parse_request_date_allows_only_a_midnight_suffix(spark):
    got = one_column(spark, ["2012-04-20", "2012-04-20 00:00:00", "2012-04-20 10:00:00", "2012-4-20", None],
                     parse_request_date)
    assert got == [dt.date(2012, 4, 20), dt.date(2012, 4, 20), None, None, None]


def test_parse_count(spark):
    got = one_column(spark, ["1,234", "12.0", "-3", "100", "abc", "12.5", "3000000000", "-", "12.00", ""],
                     parse_count)
    assert got == [1234, 12, -3, 100, None, None, None, None, None, None]


def test_calendar_attributes_of_edge_dates(spark):
    df = spark.createDataFrame(
        [(dt.date(2008, 2, 29),), (dt.date(2008, 3, 1),), (dt.date(2008, 12, 1),), (None,)], "d date")
    rows = df.select(quarter_of("d"), year_quarter_label("d"), season_of("d"), weekday_of("d")).collect()
    assert [tuple(r) for r in rows] == [
        (1, "2008년 1분기", "겨울", 4),
        (1, "2008년 1분기", "봄", 5),
        (4, "2008년 4분기", "겨울", 0),
        (None, None, "겨울", None),
    ]


def test_weekday_monday_is_zero(spark):
    got = one_column(spark, [dt.date(2008, 1, 1), dt.date(2008, 1, 6), dt.date(2008, 1, 7)], weekday_of, "date")
    assert got == [1, 6, 0]


def test_line_number_key(spark):
    assert one_column(spark, ["03호선", "3호선", "10호선", "0호선", None], line_number_key) == \
        ["3호선", "3호선", "10호선", "0호선", None]


def test_utc_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
        assert df.select(utc_date("t")).first()[0] == dt.date(2020, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_split_csv_line(spark):
    lines = [
        'a,b,c',
        'a, "1,234", c',
        '"x""y",,z',
        '2010-01-01,\t이름\t ,',
        '',
        '"unclosed,field',
        'a,"q"tail,b',
    ]
    got = one_column(spark, lines, split_csv_line)
    assert got == [
        ["a", "b", "c"],
        ["a", "1,234", "c"],
        ['x"y', "", "z"],
        ["2010-01-01", "\t이름\t ", ""],
        [""],
        ['"unclosed', "field"],
        ["a", "qtail", "b"],
    ]


def test_configure_for_scale_sizes_shuffles(spark):
    from metroflow.session import configure_for_scale

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = configure_for_scale(spark, 100 * 1024**4)
        assert int(got["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        small = configure_for_scale(spark, 10)
        assert int(small["spark.sql.shuffle.partitions"]) == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 1024 * 1024))
