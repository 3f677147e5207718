"""Streaming jobs: restart from the checkpoint without loss or doubling; results equal the batch jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from metroflow.operators.dedupe import latest_delivery
from metroflow.operators.ingest import clean_rows
from metroflow.plans.analytics import daily_station_traffic
from metroflow.schema import RAW_LINES_SCHEMA
from metroflow.streaming.daily_traffic_stream import read_daily_traffic, run_daily_traffic_stream
from metroflow.streaming.delivery_bursts import read_bursts, read_late_files, start_burst_stream
from metroflow.streaming.ingest_stream import lines_without_header, read_streamed_fact, run_incremental_ingest
from tests.support import same_multiset
from tests.test_ingest import BATCH
from tests.test_headers import lines_df
from tests.test_search_and_dedupe import fact_df, r


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_incremental_ingest_resumes_and_loads_each_file_once(spark, tmp_dir):
    lines = lines_df(spark, BATCH)
    files = sorted(BATCH)
    landing, fact, quarantine, ckpt = (f"{tmp_dir}/{n}" for n in ("landing", "fact", "quarantine", "ckpt"))
    land(lines.where(F.col("source_file").isin(files[:3])), landing)
    run_incremental_ingest(spark, landing, fact, quarantine, ckpt)
    first = read_streamed_fact(spark, fact).count()
    # Rerunning with nothing new adds nothing.
    run_incremental_ingest(spark, landing, fact, quarantine, ckpt)
    assert read_streamed_fact(spark, fact).count() == first
    land(lines.where(~F.col("source_file").isin(files[:3])), landing)
    run_incremental_ingest(spark, landing, fact, quarantine, ckpt)
    got = [tuple(x) for x in read_streamed_fact(spark, fact).collect()]
    want = [tuple(x) for x in clean_rows(lines).collect()]
    ok, why = same_multiset(got, want)
    assert ok, why
    assert spark.read.parquet(quarantine).count() == 2


def test_incremental_ingest_of_files_split_over_landings(spark, tmp_dir):
    """Lines that land before their header wait for it; those that never get one are reported."""
    lines = lines_df(spark, BATCH)
    orphan = sorted(BATCH)[0]
    landing, fact, quarantine, ckpt = (f"{tmp_dir}/{n}" for n in ("landing", "fact", "quarantine", "ckpt"))
    header = F.col("line_no") == 1
    land(lines.where(~header & (F.col("line_no") % 2 == 0)), landing)
    run_incremental_ingest(spark, landing, fact, quarantine, ckpt)
    land(lines.where(header & (F.col("source_file") != orphan)), landing)
    land(lines.where(~header & (F.col("line_no") % 2 == 1)), landing)
    run_incremental_ingest(spark, landing, fact, quarantine, ckpt)
    late = lines_without_header(spark, ckpt).select("source_file", "line_no").collect()
    assert sorted(map(tuple, late)) == [(orphan, n) for n in range(2, len(BATCH[orphan]) + 1)]
    land(lines.where(header & (F.col("source_file") == orphan)), landing)
    run_incremental_ingest(spark, landing, fact, quarantine, ckpt)
    ok, why = same_multiset([tuple(x) for x in read_streamed_fact(spark, fact).collect()], [tuple(x) for x in clean_rows(lines).collect()])
    assert ok, why
    assert lines_without_header(spark, ckpt).count() == 0  # released lines have left the state


def test_daily_traffic_stream_applies_resends_and_late_rows(spark, tmp_dir):
    # Made-up deliveries for the test: a repeated row, a resend and a late file.
    t = [dt.datetime(2020, 6, 1), dt.datetime(2020, 7, 1), dt.datetime(2022, 1, 1)]
    deliveries = [
        [r("0500", "A", "승차", [1] * 20, source="may.csv", loaded=t[0]),
         r("0500", "A", "승차", [1] * 20, source="may.csv", loaded=t[0]),       # appended twice
         r("500", "A", "하차", [2] * 20, source="may.csv", loaded=t[0]),
         r("600", "B", "승차", [5] * 20, source="may.csv", loaded=t[0], date=dt.date(2020, 4, 30))],
        [r("0500", "A", "승차", [3] * 20, source="may.csv", loaded=t[1])],       # resend withdraws the first
        [r("700", "C", "승차", [1] * 20, source="old.csv", loaded=t[2], date=dt.date(2015, 1, 1))],  # late
    ]
    landing, state, out, ckpt = (f"{tmp_dir}/{n}" for n in ("landing", "state", "out", "ckpt"))
    all_rows = []
    for i, rows in enumerate(deliveries):
        all_rows += rows
        land(fact_df(spark, rows), landing)
        if i != 1:
            run_daily_traffic_stream(spark, landing, state, out, ckpt)
    got = {(x["station_id"], x["service_date"]): (x["boardings"], x["alightings"], x["traffic"])
           for x in read_daily_traffic(spark, out).collect()}
    assert got == {("500", dt.date(2020, 5, 4)): (60, 0, 60), ("700", dt.date(2015, 1, 1)): (20, 0, 20)}
    ref = daily_station_traffic(latest_delivery(fact_df(spark, all_rows)))
    want = {(x["station_id"], x["service_date"]): (x["boardings"], x["alightings"], x["traffic"]) for x in ref.collect()}
    assert got == want


def test_repeated_rows_of_a_delivery_split_over_batches_count_once(spark, tmp_dir):
    row = r("500", "A", "승차", [1] * 20)
    landing, state, out, ckpt = (f"{tmp_dir}/{n}" for n in ("landing", "state", "out", "ckpt"))
    for rows in ([row], [row, r("500", "A", "하차", [2] * 20)]):
        land(fact_df(spark, rows), landing)
        run_daily_traffic_stream(spark, landing, state, out, ckpt)
    assert [tuple(x)[2:] for x in read_daily_traffic(spark, out).collect()] == [(20, 40, 60)]


def test_each_month_of_daily_traffic_is_one_file(spark, tmp_path):
    """However many tasks add up its stations; a resend without usable rows leaves the month empty."""
    landing, state, out, ckpt = (f"{tmp_path}/{n}" for n in ("landing", "state", "out", "ckpt"))
    dates = [dt.date(2020, 4, 30), dt.date(2020, 5, 4)]
    land(fact_df(spark, [r(str(station), "A", "승차", [1] * 20, date=date) for station in range(40) for date in dates]), landing)
    run_daily_traffic_stream(spark, landing, state, out, ckpt)
    assert read_daily_traffic(spark, out).count() == 80
    assert sorted(path.parent.name for path in tmp_path.glob("out/month=*/*.parquet")) == ["month=2020-04-01", "month=2020-05-01"]
    land(fact_df(spark, [r("1", "A", None, [1] * 20, loaded=dt.datetime(2021, 1, 1)), r(None, None, "승차", [None] * 20, loaded=dt.datetime(2021, 1, 1), date=None)]), landing)
    run_daily_traffic_stream(spark, landing, state, out, ckpt)
    assert read_daily_traffic(spark, out).count() == 0


def bursts_and_late(spark, tmp_dir, batches, gap="6 hours"):
    """Invented files (name, hour of arrival, lines), landed batch by batch."""
    landing, state, ckpt = (f"{tmp_dir}/{n}" for n in ("landing", "state", "ckpt"))
    start = dt.datetime(2020, 1, 1)
    for files in batches:
        rows = [(0, name, n, "", start + dt.timedelta(hours=hour)) for name, hour, lines in files for n in range(1, lines + 1)]
        land(spark.createDataFrame(rows, RAW_LINES_SCHEMA), landing)
        start_burst_stream(spark, landing, state, ckpt, gap).awaitTermination()
    hours = lambda t: (t - start).total_seconds() / 3600
    found = sorted((hours(x["burst_start"]), hours(x["burst_end"]), x["source_files"], x["lines"]) for x in read_bursts(spark, state, gap).collect())
    return found, sorted(x["source_file"] for x in read_late_files(spark, state).collect())


def test_bursts_in_any_order_of_reading(spark, tmp_path):
    files = [("a", 0, 2), ("b", 5.9, 1), ("c", 11.9, 1), ("d", 30, 1), ("e", 30, 3), ("f", 17.8, 1)]
    want = [(0, 5.9, ["a", "b"], 3), (11.9, 17.8, ["c", "f"], 2), (30, 30, ["d", "e"], 4)]
    assert bursts_and_late(spark, tmp_path / "1", [files[:3], files[3:]]) == (want, [])
    assert bursts_and_late(spark, tmp_path / "2", [files[3:], files[:3]]) == (want, ["a", "b", "c"])
    assert bursts_and_late(spark, tmp_path / "3", [files]) == (want, [])


def test_a_late_file_joins_two_bursts(spark, tmp_path):
    """The first burst is closed when its neighbour arrives; a file of the burst still open is not late."""
    got = bursts_and_late(spark, tmp_path, [[("a", 0, 1), ("b", 10, 1)], [("z", 30, 1)], [("m", 5, 1), ("y", 26, 1)]])
    assert got == ([(0, 10, ["a", "b", "m"], 3), (26, 30, ["y", "z"], 2)], ["m"])
