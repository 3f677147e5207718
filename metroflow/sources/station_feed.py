"""Landed pages of the paged station/line JSON feeds.

A fetch run is one feed's pages fetched on one calendar (UTC) day.  Within
a run pages are taken in fetch order up to, not including, the first page
without a ``SearchSTNBySubwayLineInfo.row`` array: a normal end page, an
error page, or a body that does not parse.  Pages after it are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.functions.dates import utc_date
from metroflow.schema import STATION_PAGE_TYPE


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``run_date``, the parsed ``rows`` array (NULL when rowless) and a result code."""
    doc = F.from_json("body", STATION_PAGE_TYPE, {"mode": "PERMISSIVE"})
    return (
        pages.withColumn("doc", doc)
        .withColumn("run_date", utc_date("fetched_at"))
        .withColumn("rows", F.col("doc.SearchSTNBySubwayLineInfo.row"))
        .withColumn(
            "result_code",
            F.coalesce(F.col("doc.RESULT.CODE"), F.col("doc.SearchSTNBySubwayLineInfo.RESULT.CODE")),
        )
        .withColumn("parsed", F.col("doc").isNotNull() & F.col("doc.SearchSTNBySubwayLineInfo").isNotNull()
                    | F.col("doc.RESULT").isNotNull())
        .drop("doc")
    )


def _with_first_stop(p: DataFrame) -> DataFrame:
    """Add ``first_stop``: fetch time of the run's first rowless page (NULL if none).

    Computed as a per-run aggregate joined back, so even a run of very many
    pages is never gathered into one task.
    """
    stops = p.groupBy("feed", "run_date").agg(
        F.min(F.when(F.col("rows").isNull(), F.col("fetched_at"))).alias("first_stop"))
    return p.join(stops, ["feed", "run_date"])


def kept_pages(pages: DataFrame) -> DataFrame:
    """Pages of every run that come before its first rowless page."""
    p = parsed_pages(pages)
    kept = _with_first_stop(p).where(
        F.col("first_stop").isNull() | (F.col("fetched_at") < F.col("first_stop"))
    )
    return kept.drop("first_stop")


def flatten_rows(pages: DataFrame) -> DataFrame:
    """One row per element of a kept page's row array, fields copied as text.

    Columns: feed, run_date, fetched_at, page_id, pos (1-based), STATION_CD,
    STATION_NM, LINE_NUM, FR_CODE.
    """
    return pages.select(
        "feed", "run_date", "fetched_at", "page_id", F.posexplode("rows").alias("pos0", "r")
    ).select(
        "feed", "run_date", "fetched_at", "page_id", (F.col("pos0") + 1).cast("int").alias("pos"),
        "r.STATION_CD", "r.STATION_NM", "r.LINE_NUM", "r.FR_CODE",
    )


def feed_rows(pages: DataFrame) -> DataFrame:
    """All station rows of all runs, as the feed delivered them."""
    return flatten_rows(kept_pages(pages))


def run_report(pages: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Per fetch run: pages landed, pages kept, rows, and why the run ended.

    ``end`` is ``end_page`` (a normal rowless page), ``error_page`` (result
    code ``ERROR-...``), ``unparseable`` (a body that is not JSON), ``cap``
    (``max_rows`` reached) or ``no_end_page`` (pages ran out first).
    """
    p = _with_first_stop(parsed_pages(pages))
    before_stop = F.col("first_stop").isNull() | (F.col("fetched_at") < F.col("first_stop"))
    within_cap = F.lit(True) if max_rows is None else F.col("start_index") <= max_rows
    is_stop = F.col("fetched_at") == F.col("first_stop")
    stop_kind = (
        F.when(~F.col("parsed"), F.lit("unparseable"))
        .when(F.upper(F.col("result_code")).startswith("ERROR"), F.lit("error_page"))
        .otherwise(F.lit("end_page"))
    )
    agg = p.groupBy("feed", "run_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(before_stop & within_cap).alias("kept_pages"),
        F.sum(F.when(before_stop & within_cap, F.size("rows")).otherwise(0)).cast("bigint").alias("rows"),
        F.max(F.when(is_stop, stop_kind)).alias("stop_kind"),
        F.count_if(before_stop & ~within_cap).alias("over_cap"),
    )
    end = (
        F.when(F.col("over_cap") > 0, F.lit("cap"))
        .when(F.col("stop_kind").isNotNull(), F.col("stop_kind"))
        .otherwise(F.lit("no_end_page"))
    )
    return agg.select("feed", "run_date", "pages", "kept_pages", "rows", end.alias("end"))
