"""Ingest of a small landed batch: three header layouts, odd lines, skipped files, reports and writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metroflow.operators.ingest import boarding_line_counts, classify_lines, clean_rows, load_report
from metroflow.plans.pipelines import ingest_ridership, read_ingested
from metroflow.schema import SLOTS
from tests.support import same_multiset
from tests.test_headers import lines_df

A_HEADER = "날짜,역번호,역명,구분," + ",".join(f"{h:02d}~{h + 1:02d}" for h in range(5, 24)) + ",24~"
B_HEADER = "날짜,구분,역번호,역명,구분," + ",".join(f"{h:02d} ~ {h + 1:02d}" for h in range(5, 24)) + ",00 ~ 01,합계"
C_HEADER = ("날짜,호선,역명,역번호,구분,06시 이전," + ",".join(f"{h:02d}시-{h + 1:02d}시" for h in range(6, 23))
            + ",23시 이후")


def counts(values):
    return ",".join(str(v) for v in values)


ONES = [1] * 20
# Made-up raw files for the test; the odd lines (bad dates, bad counts, blanks) are deliberate.
BATCH = {
    "/in/a_2010.csv": [
        A_HEADER,
        "2010-02-01,427,중앙광장,승차," + counts(ONES),                          # plain
        '2010-02-01, 0512, 벌강 , 하차, "1,234",12.0,' + counts(ONES[2:]),       # quoted thousands, spaces
        A_HEADER,                                                                  # repeated header
        "2010-02-30,427,중앙광장,승차," + counts(ONES),                          # invalid date
        "2010-02-02,427,중앙광장,승차,abc," + counts(ONES[1:]),                  # bad count
        "2010-02-02,427,\t중앙광장　,기타,," + counts(ONES[1:]),                # empty cell, other direction
        "2010-02-03,,,승차," + counts(ONES),                                     # empty code and name
    ],
    "/in/b_2011.csv": [
        B_HEADER,
        "2011-03-01 00:00:00,일반,427,중앙광장,승," + counts(range(1, 21)) + ",210",
        "2011-03-01 00:00:00,일반,427,중앙광장,하," + counts([2] * 20) + ",40",
    ],
    "/in/c_2012.csv": [
        C_HEADER,
        "2012-05-05,1호선,벌강,512,하차," + counts([3] * 19),
    ],
    "/in/old_clean.csv": ["날짜,요일,역번호,역명,구분", "2010-01-01,4,427,중앙광장,승차"],
    "/in/nodirection.csv": ["날짜,역번호,역명,05~06", "2010-01-01,427,중앙광장,1"],
    "/in/notes.txt": ["these are notes", "more notes"],
}


@pytest.fixture(scope="module")
def batch(spark):
    return lines_df(spark, BATCH)


def test_clean_rows(batch):
    rows = {(r["source_file"], r["service_date"], r["direction"]): r for r in clean_rows(batch).collect()}
    assert len(rows) == 7
    a = rows[("/in/a_2010.csv", dt.date(2010, 2, 1), "승차")]
    assert (a["station_id"], a["station_name"], a["weekday"], a["year"]) == ("427", "중앙광장", 0, 2010)
    assert [a[s] for s in SLOTS] == [1] * 20
    b = rows[("/in/a_2010.csv", dt.date(2010, 2, 1), "하차")]
    assert (b["station_id"], b["station_name"], b["h05"], b["h06"], b["h24"]) == ("0512", "벌강", 1234, 12, 1)
    odd = rows[("/in/a_2010.csv", dt.date(2010, 2, 2), None)]
    assert odd["station_name"] == "중앙광장" and odd["h05"] is None and odd["h06"] == 1
    blank = rows[("/in/a_2010.csv", dt.date(2010, 2, 3), "승차")]
    assert blank["station_id"] is None and blank["station_name"] is None
    mid = rows[("/in/b_2011.csv", dt.date(2011, 3, 1), "승차")]
    assert [mid[s] for s in SLOTS] == list(range(1, 21)) and mid["station_id"] == "427"
    c = rows[("/in/c_2012.csv", dt.date(2012, 5, 5), "하차")]
    assert (c["station_id"], c["station_name"]) == ("512", "벌강")
    assert [c[s] for s in SLOTS] == [3] * 19 + [0]


def test_rejects_and_headers(batch):
    got = {(r["line_no"], r["status"], r["reason"]) for r in
           classify_lines(batch).where(F.col("source_file") == "/in/a_2010.csv").collect()}
    assert {(4, "header", None), (5, "rejected", "bad_date"), (6, "rejected", "bad_count")} <= got


def test_load_report_accounts_for_every_line(batch):
    report = {r["source_file"]: r for r in load_report(batch).collect()}
    assert report["/in/notes.txt"]["file_error"] == "not_csv"
    assert report["/in/old_clean.csv"]["file_error"] == "clean_output"
    assert report["/in/nodirection.csv"]["file_error"] == "no_direction_column"
    assert report["/in/nodirection.csv"]["lines_read"] == 0
    a = report["/in/a_2010.csv"]
    assert (a["lines_read"], a["loaded"], a["rejected"], a["header_lines"], a["null_key_rows"]) == (7, 4, 2, 1, 2)
    assert report["/in/b_2011.csv"]["dropped_columns"] == ["구분", "합계"]
    assert report["/in/c_2012.csv"]["dropped_columns"] == ["호선"]
    for r in report.values():
        assert r["lines_read"] == r["loaded"] + r["rejected"] + r["header_lines"]


def test_boarding_line_counts(batch):
    got = {r["source_file"]: (r["rows"], r["kept"]) for r in boarding_line_counts(batch).collect()}
    assert got == {"/in/a_2010.csv": (7, 4), "/in/b_2011.csv": (2, 0), "/in/c_2012.csv": (1, 0)}


def test_ingest_refuses_an_empty_batch(spark, tmp_dir):
    empty = lines_df(spark, {"/in/only_header.csv": [A_HEADER]})
    with pytest.raises(ValueError):
        ingest_ridership(empty, f"{tmp_dir}/fact", f"{tmp_dir}/q")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_matches_row_by_row_parse_on_shared_tables(spark, data_root, folder):
    """The set-based ingest equals a plain Python parse of each file (brute force)."""
    import csv
    import io
    import re

    lines = spark.read.parquet(str(data_root / folder / "metro_raw_lines.parquet"))
    got = [tuple(r) for r in clean_rows(lines).drop("year").collect()]

    def parse(text):
        return next(csv.reader(io.StringIO(text), skipinitialspace=True)) if text else [""]

    def strip(v):
        return None if v is None or v.strip() == "" else v.strip()

    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r["source_file"], []).append((r["line_no"], r["line"]))
    want = []
    for name, rows in by_file.items():
        base = name.rsplit("/", 1)[-1]
        if not base.endswith(".csv") or "_clean" in base:
            continue
        rows.sort()
        header = parse(rows[0][1])
        mapping = {}
        dir_pos = None
        for pos, h in enumerate(header):
            n = re.sub(" ", "", h.strip())
            if n.startswith("구분"):
                dir_pos = pos
                continue
            nums = [int(x) for x in re.findall(r"\d{1,2}", n)]
            t = None
            if "이전" in n:
                t = "h05"
            elif "이후" in n:
                t = "h23" if nums and nums[0] == 23 else "h24"
            elif len(nums) >= 2:
                a, b = nums[0], nums[1]
                t = "h24" if (a, b) == (0, 1) else (f"h{a:02d}" if b == a + 1 and 5 <= a <= 23 else None)
            else:
                t = {"날짜": "service_date", "역번호": "station_id", "역명": "station_name", "24~": "h24"}.get(n)
            if t and t not in mapping:
                mapping[t] = pos
        if "service_date" not in mapping or dir_pos is None:
            continue
        for _, text in rows[1:]:
            f = parse(text)

            def get(p, f=f):
                return f[p] if p is not None and p < len(f) else None

            d = (get(mapping["service_date"]) or "").strip()
            if d == "날짜":
                continue
            m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", d[:10])
            try:
                date = dt.date(int(m[1]), int(m[2]), int(m[3])) if m else None
            except ValueError:
                date = None
            if date is None:
                continue
            cells, bad = [], False
            for s in SLOTS:
                if s not in mapping:
                    cells.append(0)
                    continue
                v = get(mapping[s])
                if v is None or v.strip() == "":
                    cells.append(None)
                    continue
                v = re.sub(r"\.0$", "", v.replace(",", "")).strip()
                if re.fullmatch(r"[+-]?\d+", v) and -2**31 <= int(v) < 2**31:
                    cells.append(int(v))
                else:
                    bad = True
            if bad:
                continue
            direction = get(dir_pos) or ""
            direction = "승차" if "승" in direction else ("하차" if "하" in direction else None)
            want.append((date, date.weekday(), strip(get(mapping.get("station_id"))),
                         strip(get(mapping.get("station_name"))), direction, *cells, name))
    ok, why = same_multiset(got, want)
    assert ok, why


def test_boarding_preview(batch):
    from metroflow.operators.ingest import boarding_preview

    got = [(r["source_file"], r["line_no"], r["status"]) for r in boarding_preview(batch, 3).collect()]
    assert got == [("/in/a_2010.csv", 2, "loaded"), ("/in/a_2010.csv", 5, "rejected"), ("/in/a_2010.csv", 6, "rejected")]
