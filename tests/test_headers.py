"""Header mapping of raw files."""

from __future__ import annotations

from metroflow.operators.headers import file_layouts, header_slot_map


def lines_df(spark, files: dict[str, list[str]]):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((len(rows), name, i, line, None))
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no int, line string, arrived_at timestamp")


def targets(spark, header: str) -> list:
    df = header_slot_map(lines_df(spark, {"/in/f.csv": [header]}))
    return [r["target"] for r in df.orderBy("position").collect()]


def test_single_header_cases(spark):
    cases = {
        "05 ~ 06": "h05", "5시-6시": "h05", "0506": "h05", "06시 이전": "h05", "04시 이전": "h05",
        "23시 이후": "h23", "24시 이후": "h24", "22시 이후": "h24", "이후": "h24", "00~01": "h24", "24~": "h24",
        "05:00~06:00": None, "24~25": None, "23~00": None, "01~02": None, "역 명": "station_name",
        "날짜": "service_date", "역번호": "station_id", "호선": None, "합계": None, "23~24": "h23",
    }
    for header, want in cases.items():
        assert targets(spark, f"{header},구분") == [want, "direction"], header


def test_first_of_colliding_slots_wins(spark):
    assert targets(spark, "날짜,06시 이전,05~06,구분") == ["service_date", "h05", None, "direction"]


def test_last_division_column_is_the_direction(spark):
    got = targets(spark, "날짜,구분,역번호,역명,구분,05 ~ 06,00 ~ 01,합계")
    assert got == ["service_date", None, "station_id", "station_name", "direction", "h05", "h24", None]


def test_layouts_record_positions_and_dropped_headers(spark):
    lines = lines_df(spark, {
        "/in/c.csv": ["날짜,호선,역명,역번호,구분,06시 이전,06시-07시,23시 이후"],
        "/in/notes.txt": ["not a csv"],
        "/in/old_clean.csv": ["날짜,구분"],
    })
    layouts = {r["source_file"]: r for r in file_layouts(lines).collect()}
    assert set(layouts) == {"/in/c.csv"}
    c = layouts["/in/c.csv"]
    assert (c["service_date_pos"], c["station_id_pos"], c["station_name_pos"], c["direction_pos"]) == (1, 4, 3, 5)
    assert c["slot_pos"][0] == 6 and c["slot_pos"][1] == 7 and c["slot_pos"][18] == 8 and c["slot_pos"][19] is None
    assert c["dropped_columns"] == ["호선"]


def test_layouts_agree_with_the_per_field_map(spark, data_root):
    from pyspark.sql import functions as F

    lines = spark.read.parquet(str(data_root / "sf0.1" / "metro_raw_lines.parquet"))
    per_field = {}
    for r in header_slot_map(lines).where(F.col("target").isNotNull()).collect():
        per_field.setdefault(r["source_file"], {})[r["target"]] = r["position"]
    for r in file_layouts(lines).collect():
        want = per_field.get(r["source_file"], {})
        got = {t: r[f"{t}_pos"] for t in ("service_date", "station_id", "station_name", "direction") if r[f"{t}_pos"]}
        got.update({f"h{h:02d}": p for h, p in zip(range(5, 25), r["slot_pos"]) if p is not None})
        assert got == want, r["source_file"]
