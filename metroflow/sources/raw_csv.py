"""Landed raw CSV files, stored one row per text line (``metro_raw_lines``).

Files of different header layouts land in the same folder.  Reading them
with one ``spark.read.csv`` would map columns by position across layouts, so
lines are split into fields here and every file is later read by its own
header (see ``metroflow.operators.headers``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One CSV field after a separating comma (spaces after the comma skipped):
# either a quoted run with doubled quotes inside, plus anything up to the next
# comma, or a plain run up to the next comma.
_FIELD = r', *("(?:[^"]++|"")*+"[^,]*|[^,]*)'
_LINE_START = "\x01"
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'


def base_name(path: Column | str) -> Column:
    """The part of a path after the last ``/``."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"[^/]*$", 0)


def is_csv_file(path: Column | str) -> Column:
    """Base name ends in ``.csv`` (case-sensitive)."""
    return base_name(path).endswith(".csv")


def is_clean_output(path: Column | str) -> Column:
    """An earlier cleaned export (``..._clean.csv``), never to be ingested again."""
    return base_name(path).contains("_clean")


def is_ingest_file(path: Column | str) -> Column:
    """A file an ingest run reads: CSV and not an earlier clean output."""
    return is_csv_file(path) & ~is_clean_output(path)


def split_csv_line(line: Column | str) -> Column:
    """``array<string>`` of the fields of one CSV line.

    Fields are separated by commas; spaces right after a comma are skipped.
    A field starting with a double quote runs to its closing quote, keeps
    commas, and loses its quotes (a doubled quote stands for one).  Other
    characters, trailing spaces and tabs included, are kept; an empty field
    is the empty string.
    """
    c = F.col(line) if isinstance(line, str) else line
    # Spaces that begin the line follow no comma: a mark keeps them and is taken off the first field below.
    marked = c.startswith(" ")
    kept = F.when(marked, F.lit(_LINE_START)).otherwise("")
    raw = F.regexp_extract_all(F.concat(F.lit(","), kept, c), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f, i: F.when(
            f.startswith('"') & f.rlike(_QUOTED),
            F.concat(
                F.regexp_replace(F.regexp_extract(f, _QUOTED, 1), '""', '"'),
                F.regexp_extract(f, _QUOTED, 2),
            ),
        ).when(marked & (i == 0), F.substr(f, F.lit(2))).otherwise(f),
    )


def csv_fields(lines: DataFrame) -> DataFrame:
    """One row per field of every line of the landed ``.csv`` files, header lines included.

    Columns: source_file, line_no, field_no (from 1), value.
    """
    return (
        lines.where(is_csv_file("source_file"))
        .select("source_file", "line_no", F.posexplode(split_csv_line("line")).alias("pos", "value"))
        .select("source_file", "line_no", (F.col("pos") + 1).cast("int").alias("field_no"), "value")
    )


def landed_files(lines: DataFrame) -> DataFrame:
    """The files an ingest run must read, with line count, header text and arrival time."""
    return (
        lines.where(is_ingest_file("source_file"))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
            F.min("arrived_at").alias("arrived_at"),
        )
    )


def read_csv_inferred(spark: SparkSession, folder: str, header: str) -> DataFrame:
    """Read a folder of CSV lines that share one ``header``, with types guessed from all of them.

    Inference reads the data an extra time and one odd cell turns its column
    into text, so the ingest never uses it; it serves looks at unknown files.
    A name that occurs again gets its position appended.
    """
    read = spark.read.options(inferSchema=True, ignoreLeadingWhiteSpace=True, escape='"').csv(folder)
    names = spark.range(1).select(split_csv_line(F.lit(header))).first()[0][: len(read.columns)]
    unique = [name if name and name not in names[:i] else f"{name}_{i + 1}" for i, name in enumerate(names)]
    return read.toDF(*unique, *read.columns[len(unique):])


def typed_records(spark: SparkSession, layouts: DataFrame) -> DataFrame:
    """Every line of CSV folders with different headers as a record of typed values.

    ``layouts`` has one row per distinct header: ``header`` and the ``folder``
    that holds the lines under it.  Columns are matched by position, so each
    header is read apart.  Returns ``header``, ``types`` (the inferred columns)
    and ``record`` (JSON, numbers and dates as such, empty cells left out).
    """
    found = spark.createDataFrame([], "header string, types string, record string")
    for header, folder in layouts.select("header", "folder").collect():
        rows = read_csv_inferred(spark, folder, header)
        types = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
        found = found.unionByName(rows.select(
            F.lit(header).alias("header"), F.lit(types).alias("types"), F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns])).alias("record")))
    return found
