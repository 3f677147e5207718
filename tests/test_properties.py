"""Property tests: CSV splitting round-trips, totals add up."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metroflow.functions import am_total, day_total, pm_total
from metroflow.schema import SLOTS
from metroflow.sources.raw_csv import split_csv_line

field = st.text(alphabet=st.sampled_from(list('ab1,"  \t가나') + ["　"]), max_size=8)


def encode(values: list[str]) -> str:
    out = []
    for v in values:
        if any(c in v for c in ',"') or v.startswith(" "):
            out.append('"' + v.replace('"', '""') + '"')
        else:
            out.append(v)
    return ",".join(out)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(field, min_size=1, max_size=6), min_size=1, max_size=20))
def test_split_round_trips_quoted_csv(spark, rows):
    lines = [encode(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", split_csv_line("line").alias("f")).collect()}
    assert [got[i] for i in range(len(rows))] == rows


cell = st.one_of(st.none(), st.integers(min_value=-5, max_value=2_000_000_000))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(cell, min_size=20, max_size=20), min_size=1, max_size=15))
def test_am_plus_pm_is_the_day(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{s} int" for s in SLOTS))
    out = df.select(am_total().alias("am"), pm_total().alias("pm"), day_total().alias("day")).collect()
    for r, cells in zip(out, rows):
        assert r["am"] + r["pm"] == r["day"] == sum(c for c in cells if c is not None)
    assert df.select(F.sum(day_total())).first()[0] == sum(c for row in rows for c in row if c is not None)
