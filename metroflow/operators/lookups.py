"""Period-total lookups: a batch of (date, code, name, direction, period) requests against the fact.

Text compares under the lookup collation (case, accents and trailing spaces
ignored).  Computing collation keys is costly, so it is done on the small
dictionary of distinct (code, name, direction) spellings, never per fact
row: each spelling is mapped to one representative spelling of its
collation class, the fact is joined to that map on plain strings, and the
first row per (date, class) is found with a partial-aggregating ``min``.
Requests find their class the same way.  A request without a match gets
NULL; a matched row whose cells are all NULL gives 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflow.functions.dates import parse_request_date
from metroflow.functions.text import LOOKUP_COLLATION, collated
from metroflow.operators.dedupe import _cells_sum, first_row_order
from metroflow.schema import AM_SLOTS, PM_SLOTS
from metroflow.session import checkpoint_root

_TEXT = ["station_id", "station_name", "direction"]
_COLLATED = [f"c_{c}" for c in _TEXT]
_REP = [f"rep_{c}" for c in _TEXT]


def text_classes(fact: DataFrame) -> DataFrame:
    """Map every distinct non-NULL (code, name, direction) spelling of the fact to its collation class.

    Columns: the plain spelling, its collated form (``c_*``) and the class
    representative (``rep_*``, the smallest spelling of the class).  The
    table is as small as the set of distinct station spellings.
    """
    texts = fact.select(*_TEXT).where(
        F.col("station_id").isNotNull() & F.col("station_name").isNotNull() & F.col("direction").isNotNull()
    ).distinct()
    keyed = texts.select(*_TEXT, *[collated(c).alias(k) for c, k in zip(_TEXT, _COLLATED)])
    # The representative is taken with a window over the distinct spellings
    # (one partition per class, a handful of rows each); an aggregate here
    # would let the optimizer fold the distinct away and collate every fact row.
    rep = F.min(F.struct(*[F.col(c).alias(r) for c, r in zip(_TEXT, _REP)])).over(Window.partitionBy(*_COLLATED))
    return keyed.withColumn("rep", rep).select(*_TEXT, *_COLLATED, "rep.*")


def keyed_totals(fact: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """First row per (service_date, collation class) with its AM, PM and all-day totals.

    Columns: service_date, rep_station_id, rep_station_name, rep_direction, am, pm, all_day.
    """
    classes = text_classes(fact) if classes is None else classes
    mapping = classes.select(*_TEXT, *_REP)
    return _first_row_totals(fact.where(F.col("service_date").isNotNull()).join(mapping, _TEXT))


def _first_row_totals(mapped: DataFrame) -> DataFrame:
    """Totals of the first row per (service_date, class) of fact rows carrying their class (``rep_*``)."""
    first = mapped.groupBy("service_date", *_REP).agg(F.min(first_row_order()).alias("first"))
    am, pm = _cells_sum(F.col("first"), AM_SLOTS), _cells_sum(F.col("first"), PM_SLOTS)
    return first.select("service_date", *_REP, am.alias("am"), pm.alias("pm"), (am + pm).alias("all_day"))


def _materialized(small: DataFrame) -> DataFrame:
    """Checkpoint a small dictionary used several times, so the fact is scanned for it once.

    The copy goes to the session's shared checkpoint folder.
    """
    checkpoint_root(small.sparkSession)
    return small.checkpoint(eager=True)


def prepared_requests(requests: DataFrame) -> DataFrame:
    """Requests with parsed date, collated text (``c_*``) and upper-case period."""
    return requests.select(
        "request_id",
        parse_request_date("service_date").alias("service_date"),
        *[collated(c).alias(k) for c, k in zip(_TEXT, _COLLATED)],
        F.upper(F.col("period")).alias("period"),
    )


def lookup_period_total(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per request: the AM, PM or all-day total of the first matching fact row, or NULL."""
    classes = _materialized(text_classes(fact))
    class_reps = classes.select(*_COLLATED, *_REP).distinct()
    req = prepared_requests(requests).join(class_reps, _COLLATED, "left")
    # Only (date, class) pairs some request asks for are reduced; the rest of
    # the fact is filtered out before the aggregation's shuffle.
    wanted = req.where(F.col("service_date").isNotNull() & F.col(_REP[0]).isNotNull()) \
        .select("service_date", *_REP).distinct()
    mapping = classes.select(*_TEXT, *_REP)
    candidates = fact.join(mapping, _TEXT).join(wanted, ["service_date", *_REP], "left_semi")
    totals = _first_row_totals(candidates)
    joined = req.join(totals, ["service_date", *_REP], "left")
    total = (
        F.when(F.col("period") == "AM", F.col("am"))
        .when(F.col("period") == "PM", F.col("pm"))
        .otherwise(F.col("all_day"))
    )
    return joined.select("request_id", total.alias("total"))


PERIOD_TOTAL_FUNCTION = "period_total"
_KEY_SEPARATOR = "\u0001"


def register_period_total(spark: SparkSession, fact: DataFrame, function: str = PERIOD_TOTAL_FUNCTION) -> str:
    """Register ``period_total(date, code, name, direction, period)`` as a SQL function.

    It returns the same total as ``lookup_period_total``.  Three SQL
    functions over two views do the work: ``<function>_station_class`` finds
    the collation class of (code, name, direction) in the small view of
    distinct spellings (the only place text is collated), and
    ``<function>_by_class`` reads the total of (date, class, period) from the
    view of first-row totals, keyed by plain strings.  Spark decorrelates
    the calls into joins, so a whole batch of calls costs two joins rather
    than one lookup per row.
    """
    classes = _materialized(text_classes(fact))
    rep_key = F.concat_ws(_KEY_SEPARATOR, *_REP)
    classes_view, totals_view = f"{function}_classes", f"{function}_totals"
    classes.select(*_COLLATED, rep_key.alias("rep_key")).distinct().createOrReplaceTempView(classes_view)
    keyed_totals(fact, classes).select(
        "service_date",
        rep_key.alias("rep_key"),
        F.inline(F.array(
            F.struct(F.lit("AM").alias("period"), F.col("am").alias("total")),
            F.struct(F.lit("PM").alias("period"), F.col("pm").alias("total")),
            F.struct(F.lit("ALL").alias("period"), F.col("all_day").alias("total")),
        )),
    ).createOrReplaceTempView(totals_view)
    c = LOOKUP_COLLATION
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {function}_station_class(i STRING, n STRING, r STRING)
        RETURNS STRING
        RETURN (
            SELECT min(k.rep_key) FROM {classes_view} k
            WHERE k.c_station_id = collate(i, '{c}') AND k.c_station_name = collate(n, '{c}')
              AND k.c_direction = collate(r, '{c}')
        )
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {function}_by_class(d STRING, k STRING, p STRING)
        RETURNS BIGINT
        RETURN (
            SELECT max(t.total) FROM {totals_view} t
            WHERE t.service_date = CASE WHEN d RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( 00:00:00)?\\\\z'
                                        THEN try_to_date(substring(d, 1, 10), 'yyyy-MM-dd') END
              AND t.rep_key = k
              AND t.period = CASE WHEN upper(p) IN ('AM', 'PM') THEN upper(p) ELSE 'ALL' END
        )
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {function}(d STRING, i STRING, n STRING, r STRING, p STRING)
        RETURNS BIGINT
        RETURN {function}_by_class(d, {function}_station_class(i, n, r), p)
        """
    )
    return function


def sql_period_total(spark: SparkSession, requests: DataFrame, fact: DataFrame) -> DataFrame:
    """Answer a request batch by calling the registered SQL function from a select list."""
    fn = register_period_total(spark, fact)
    requests.createOrReplaceTempView("metro_total_requests")
    return spark.sql(
        f"SELECT request_id, {fn}(service_date, station_id, station_name, direction, period) AS total "
        "FROM metro_total_requests"
    )
