"""Station search: which stations does each typed term match?

A term matches a station when it is a substring of the station's name or
key, ignoring case.  Rather than testing every term against every station,
stations are indexed by the one- and two-character grams of their lowered
name and key; a term is joined to the stations containing its first gram
(an equi-join) and only those candidates are checked with ``contains``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.functions.text import station_key, trim_text


def search_candidates(fact: DataFrame) -> DataFrame:
    """Distinct (station key, trimmed name) pairs with a non-empty name and a code."""
    name = trim_text("station_name")
    return (
        fact.where(F.col("station_id").isNotNull() & name.isNotNull() & (name != ""))
        .select(station_key("station_id").alias("station_id"), name.alias("station_name"))
        .distinct()
    )


def _grams(text_col: str) -> DataFrame:
    """Generator: every distinct 1- and 2-character gram of a lowered text column."""
    t = F.lower(F.col(text_col))
    positions = F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1)))
    return F.array_distinct(F.flatten(F.transform(
        positions, lambda i: F.array(F.substring(t, i, 1), F.substring(t, i, 2))
    )))


def station_search(terms: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per (term_id, station_id, station_name) where the trimmed term occurs in the name or key."""
    stations = search_candidates(fact)
    index = stations.select(
        "station_id", "station_name",
        F.explode(F.array_distinct(F.concat(_grams("station_name"), _grams("station_id")))).alias("gram"),
    ).where(F.col("gram") != "")
    term = F.lower(trim_text("term"))
    queries = terms.select("term_id", term.alias("needle")).where(
        F.col("needle").isNotNull() & (F.col("needle") != "")
    ).withColumn("gram", F.substring("needle", 1, 2))
    hits = queries.join(index, "gram").where(
        F.lower("station_name").contains(F.col("needle")) | F.lower("station_id").contains(F.col("needle"))
    )
    return hits.select("term_id", "station_id", "station_name").distinct()
