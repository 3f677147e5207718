"""Raw CSV lines -> clean fact rows, rejected rows and per-file reports.

All files of a batch are parsed in one plan: every data line is joined to
its file's layout (one row per file) and its fields are picked by position.
A bad date or count rejects only its own line, with a reason; repeated
header lines are dropped; files without a date or direction column are
skipped and reported.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflow.functions.counts import parse_count
from metroflow.functions.dates import parse_service_date, weekday_of
from metroflow.functions.text import canonical_direction, empty_to_null, trim_text
from metroflow.operators.headers import file_layouts
from metroflow.schema import FACT_COLUMNS, HEADER_DATE, SLOTS
from metroflow.session import staged
from metroflow.sources.raw_csv import is_clean_output, is_csv_file, split_csv_line

INGEST_COLUMNS: list[str] = [*FACT_COLUMNS, "source_file", "year"]


def _field(pos_col: str) -> Column:
    return F.try_element_at(F.col("fields"), F.col(pos_col))


def _text(raw: Column) -> Column:
    """Trimmed text of a field; NULL when empty or missing."""
    return empty_to_null(trim_text(raw))


def readable(layouts: DataFrame) -> DataFrame:
    """Layouts of the files an ingest can read (those with a date and a direction column)."""
    return layouts.where(F.col("service_date_pos").isNotNull() & F.col("direction_pos").isNotNull())


def file_heads(lines: DataFrame) -> DataFrame:
    """One row per landed file with its header line (NULL if it has none): source_file, line_no, line."""
    header = F.min(F.when(F.col("line_no") == 1, F.col("line")))
    return lines.groupBy("source_file").agg(F.lit(1).alias("line_no"), header.alias("line"))


def readable_layouts(lines: DataFrame) -> DataFrame:
    return readable(file_layouts(lines))


def classify_lines(lines: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Every data line of a readable file, parsed, with ``status`` header/rejected/loaded and ``reason``.

    Columns: the fact columns, source_file, year, line_no, line, status, reason.
    """
    if layouts is None:
        layouts = readable_layouts(lines)
    data = lines.where(F.col("line_no") > 1).select("source_file", "line_no", "line")
    # The layout table has one row per file; Spark broadcasts it when it is
    # small and shuffles otherwise (AQE splits a file holding many lines).
    joined = data.join(layouts.drop("dropped_columns"), "source_file").withColumn("fields", split_csv_line("line"))

    # Stage 1: pick the raw fields by their positions in this file; parse
    # the 20 hour cells with one higher-order expression (absent column,
    # empty cell, parsed number).
    cells = F.transform(
        F.col("slot_pos"),
        lambda p: F.struct(
            p.isNull().alias("absent"),
            F.try_element_at(F.col("fields"), p).alias("raw"),
        ),
    )
    picked = joined.select(
        "source_file", "line_no", "line",
        _field("service_date_pos").alias("raw_date"),
        F.when(F.col("station_id_pos").isNotNull(), _field("station_id_pos")).alias("raw_id"),
        F.when(F.col("station_name_pos").isNotNull(), _field("station_name_pos")).alias("raw_name"),
        _field("direction_pos").alias("raw_direction"),
        F.transform(
            cells,
            lambda c: F.struct(
                c["absent"].alias("absent"),
                (c["raw"].isNull() | (F.replace(trim_text(c["raw"]), F.lit(","), F.lit("")) == "")).alias("empty"),
                parse_count(c["raw"]).alias("num"),
            ),
        ).alias("cells"),
    )
    # Stage 2: absent slot columns are 0, empty cells NULL; a non-empty cell
    # that is not an int rejects the line.
    parsed = picked.select(
        "source_file", "line_no", "line",
        trim_text("raw_date").alias("date_text"),
        parse_service_date("raw_date").alias("service_date"),
        _text(F.col("raw_id")).alias("station_id"),
        _text(F.col("raw_name")).alias("station_name"),
        canonical_direction(trim_text("raw_direction")).alias("direction"),
        trim_text("raw_direction").alias("direction_text"),
        F.transform(
            "cells",
            lambda c: F.when(c["absent"], F.lit(0)).when(c["empty"], F.lit(None).cast("int")).otherwise(c["num"]),
        ).alias("values"),
        F.exists("cells", lambda c: ~c["absent"] & ~c["empty"] & c["num"].isNull()).alias("bad_count"),
    )
    reason = (
        F.when(F.col("date_text").eqNullSafe(F.lit(HEADER_DATE)), F.lit("header"))
        .when(F.col("service_date").isNull(), F.lit("bad_date"))
        .when(F.col("bad_count"), F.lit("bad_count"))
    )
    classified = parsed.select(
        "source_file", "line_no", "line", "service_date",
        weekday_of("service_date").alias("weekday"),
        "station_id", "station_name", "direction", "direction_text",
        *[F.col("values")[i].alias(s) for i, s in enumerate(SLOTS)],
        F.year("service_date").alias("year"),
        reason.alias("reason"),
    )
    status = (
        F.when(F.col("reason") == "header", F.lit("header"))
        .when(F.col("reason").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    return classified.withColumn("status", status).withColumn(
        "reason", F.when(F.col("status") == "rejected", F.col("reason"))
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Loaded rows in fact layout: the fact columns, source_file and year."""
    return classified.where(F.col("status") == "loaded").select(*INGEST_COLUMNS)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rejected data lines with the reason: source_file, line_no, reason, line."""
    return classified.where(F.col("status") == "rejected").select("source_file", "line_no", "reason", "line")


def boarding_preview(lines: DataFrame, n: int = 50) -> DataFrame:
    """A look at the first ``n`` boarding lines of a raw batch, without writing anything.

    Lines whose direction field reads exactly ``승차`` (after trimming),
    repeated header lines left out, in file and line order; each with its
    parsed values and whether the ingest would load or reject it.  Spark
    keeps only the ``n`` first lines of each partition before merging.
    """
    preview = classify_lines(lines).where((F.col("status") != "header") & (F.col("direction_text") == "승차"))
    return preview.orderBy("source_file", "line_no").limit(n).select(
        "source_file", "line_no", *FACT_COLUMNS, "status", "reason")


def clean_rows(lines: DataFrame) -> DataFrame:
    """The clean fact rows of a raw batch (rejected and header lines left out)."""
    return accepted_rows(classify_lines(lines))


def load_report(lines: DataFrame, classified: DataFrame | None = None, heads: DataFrame | None = None) -> DataFrame:
    """Per landed file: lines read, loaded, rejected, header lines, NULL-key rows, dropped columns, file error.

    The lines are read once for the files and their headers, and once to be
    parsed.  ``classified`` and ``heads`` may pass what an ingest run has already
    parsed and stored of the same batch.
    """
    if heads is None:
        heads = staged(file_heads(lines), "file-heads")
    layouts = file_layouts(heads)
    if classified is None:
        classified = classify_lines(lines, readable(layouts))
    counts = (
        classified
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines_read"),
            F.count_if(F.col("status") == "loaded").alias("loaded"),
            F.count_if(F.col("status") == "rejected").alias("rejected"),
            F.count_if(F.col("status") == "header").alias("header_lines"),
            F.count_if(
                (F.col("status") == "loaded")
                & (F.col("station_id").isNull() | F.col("station_name").isNull() | F.col("direction").isNull())
            ).alias("null_key_rows"),
        )
    )
    error = (
        F.when(~is_csv_file("source_file"), F.lit("not_csv"))
        .when(is_clean_output("source_file"), F.lit("clean_output"))
        .when(F.col("service_date_pos").isNull(), F.lit("no_date_column"))
        .when(F.col("direction_pos").isNull(), F.lit("no_direction_column"))
    )
    zero = F.lit(0).cast("bigint")
    report = (
        heads.select("source_file").join(layouts, "source_file", "left")
        .join(counts, "source_file", "left")
        .withColumn("file_error", error)
    )
    ok = F.col("file_error").isNull()
    return report.select(
        "source_file",
        *[F.when(ok, F.coalesce(F.col(c), zero)).otherwise(zero).alias(c)
          for c in ["lines_read", "loaded", "rejected", "header_lines", "null_key_rows"]],
        F.when(ok, F.col("dropped_columns")).otherwise(F.array().cast("array<string>")).alias("dropped_columns"),
        "file_error",
    )


def boarding_line_counts(lines: DataFrame) -> DataFrame:
    """Per readable file: data lines, and boarding lines left after dropping repeated headers.

    ``kept`` counts lines whose trimmed date field is neither the header word
    nor empty and whose direction field reads exactly ``승차`` after trimming.
    """
    layouts = readable_layouts(lines)
    data = lines.where(F.col("line_no") > 1).select("source_file", "line")
    joined = data.join(layouts.drop("dropped_columns"), "source_file").withColumn("fields", split_csv_line("line"))
    date_text = trim_text(_field("service_date_pos"))
    direction_text = trim_text(_field("direction_pos"))
    kept = date_text.isNotNull() & (date_text != HEADER_DATE) & (date_text != "") & (direction_text == "승차")
    counted = joined.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.count_if(kept).alias("kept"))
    # Files whose only line is the header still get a row.
    return (
        layouts.select("source_file")
        .join(counted, "source_file", "left")
        .select("source_file", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"),
                F.coalesce("kept", F.lit(0).cast("bigint")).alias("kept"))
    )
