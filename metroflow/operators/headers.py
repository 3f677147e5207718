"""Header conformance: map every raw file's header to fact columns.

Each landed file has its own header wording, order and column set.  The
mapping is computed per file from its first line (a small table of files x
header fields) and the data lines are later read through it, so the plan
grows with the number of layouts, never with the number of files.

Rules, applied to a header field after trimming and deleting all spaces:

1. containing ``이전`` ("before") -> ``h05``;
2. containing ``이후`` ("after") -> ``h23`` if its first number is 23, else ``h24``;
3. with two or more 1-2 digit numbers, the first two (a, b):
   (0, 1) -> ``h24``; (a, a+1) with 5 <= a <= 23 -> ``h{a}``; others dropped;
4. ``날짜`` -> service_date, ``역번호`` -> station_id, ``역명`` -> station_name,
   and ``24~`` (the after-midnight slot's own name) -> ``h24``.

Of fields mapping to the same column the first wins.  Among fields starting
with ``구분`` the last is the direction; the others (station kind) are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.functions.text import trim_text
from metroflow.schema import (
    HEADER_AFTER,
    HEADER_BEFORE,
    HEADER_DATE,
    HEADER_DIRECTION_PREFIX,
    HEADER_STATION_ID,
    HEADER_STATION_NAME,
    SLOTS,
)
from metroflow.sources.raw_csv import is_ingest_file, split_csv_line

LAYOUT_TARGETS: list[str] = ["service_date", "station_id", "station_name", "direction", *SLOTS]


def _slot_name(hour):
    return F.concat(F.lit("h"), F.lpad(hour.cast("string"), 2, "0"))


def header_fields(lines: DataFrame) -> DataFrame:
    """(source_file, position, raw_header) for line 1 of every file an ingest reads."""
    return (
        lines.where(is_ingest_file("source_file") & (F.col("line_no") == 1))
        .select("source_file", F.posexplode(split_csv_line("line")).alias("pos", "raw_header"))
        .select("source_file", (F.col("pos") + 1).cast("int").alias("position"), "raw_header")
    )


def header_candidate(raw_header) -> "F.Column":
    """Column a single header field would feed, before collisions are resolved."""
    name = F.regexp_replace(trim_text(raw_header), " ", "")
    nums = F.regexp_extract_all(name, F.lit(r"(\d{1,2})"), 1)
    a = F.try_element_at(nums, F.lit(1)).cast("int")
    b = F.try_element_at(nums, F.lit(2)).cast("int")
    return (
        F.when(name.startswith(HEADER_DIRECTION_PREFIX), F.lit("direction"))
        .when(name.contains(HEADER_BEFORE), F.lit("h05"))
        .when(name.contains(HEADER_AFTER), F.when(a == 23, F.lit("h23")).otherwise(F.lit("h24")))
        .when(
            F.size(nums) >= 2,
            F.when((a == 0) & (b == 1), F.lit("h24")).when(
                (b == a + 1) & a.between(5, 23), _slot_name(a)
            ),
        )
        .when(name == HEADER_DATE, F.lit("service_date"))
        .when(name == HEADER_STATION_ID, F.lit("station_id"))
        .when(name == HEADER_STATION_NAME, F.lit("station_name"))
        .when(name == "24~", F.lit("h24"))
    )


def header_slot_map(lines: DataFrame) -> DataFrame:
    """For every file an ingest reads, each header field and the fact column it feeds (NULL: dropped).

    Columns: source_file, position, raw_header, target.
    """
    fields = header_fields(lines).withColumn("candidate", header_candidate(F.col("raw_header")))
    per_file = Window.partitionBy("source_file")
    per_target = Window.partitionBy("source_file", "candidate").orderBy("position")
    last_direction = F.max(F.when(F.col("candidate") == "direction", F.col("position"))).over(per_file)
    target = (
        F.when(F.col("candidate") == "direction", F.when(F.col("position") == last_direction, F.lit("direction")))
        .when(F.col("candidate").isNotNull() & (F.row_number().over(per_target) == 1), F.col("candidate"))
    )
    return fields.select("source_file", "position", "raw_header", target.alias("target"))


def file_layouts(lines: DataFrame) -> DataFrame:
    """One row per file: field positions of date, code, name and direction, the 20 slot positions
    (``slot_pos``, NULL where absent) and the headers that feed nothing (``dropped_columns``).

    The same rules as ``header_slot_map``, computed with one aggregation per
    file: the first field of each column wins, the last ``구분`` field is the
    direction.
    """
    fields = header_fields(lines).withColumn("candidate", header_candidate(F.col("raw_header")))
    first = {t: F.min(F.when(F.col("candidate") == t, F.col("position"))).alias(f"{t}_pos")
             for t in LAYOUT_TARGETS if t != "direction"}
    last_direction = F.max(F.when(F.col("candidate") == "direction", F.col("position"))).alias("direction_pos")
    everything = F.array_sort(F.collect_list(F.struct("position", "raw_header"))).alias("fields")
    layouts = fields.groupBy("source_file").agg(*first.values(), last_direction, everything)
    used = F.array_compact(F.array(*[F.col(f"{t}_pos") for t in LAYOUT_TARGETS]))
    dropped = F.transform(
        F.filter("fields", lambda f: ~F.array_contains(used, f["position"])), lambda f: f["raw_header"]
    )
    # The 20 slot positions travel as one array, so that a line's cells are
    # parsed by a single higher-order expression.
    return layouts.select(
        "source_file", "service_date_pos", "station_id_pos", "station_name_pos", "direction_pos",
        F.array(*[F.col(f"{s}_pos") for s in SLOTS]).alias("slot_pos"), dropped.alias("dropped_columns"),
    )
