"""Station names a few slips apart, found without comparing every typed name with every station.

A known name is cut into one part more than the slips allowed, so at least one
part stands unchanged in any typed name within reach, moved by no more places
than there are slips.  Names meet on such a part and are then compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metroflow.functions.text import station_key

MOST_SLIPS = 2


def name_form(name: Column | str) -> Column:
    """A name in lower case without any white space; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(name), r"(?U)\s+", ""), F.lit(""))


def slips_allowed(length: Column) -> Column:
    """Characters that may differ from a known name: a third of its length, two at most."""
    return F.least(F.lit(MOST_SLIPS), F.floor(length / 3)).cast("int")


def _part(length: Column, number: Column) -> tuple[Column, Column]:
    """First character (from 1) and size of one of the parts that a known name is cut into."""
    parts = slips_allowed(length) + 1
    start = F.floor(number * length / parts).cast("int")
    return start + 1, F.floor((number + 1) * length / parts).cast("int") - start


def _known_parts(known: DataFrame) -> DataFrame:
    length = F.length("known_form")
    part = lambda i: F.struct(length.alias("length"), i.alias("part"), F.substr("known_form", *_part(length, i)).alias("piece"))
    return known.select("known_form", F.inline(F.transform(F.sequence(F.lit(0), slips_allowed(length)), part)))


def _typed_parts(typed: DataFrame) -> DataFrame:
    """Every piece of a typed name that could be an unchanged part of a known one."""
    size = F.length("typed_form")

    def pieces(length: Column) -> Column:
        slips = slips_allowed(length)

        def moved(i: Column) -> Column:
            start, span = _part(length, i)
            return F.transform(F.sequence(-slips, slips), lambda by: F.struct(
                length.alias("length"), i.alias("part"), F.when(start + by > 0, F.substr("typed_form", start + by, span)).alias("piece")))

        return F.flatten(F.transform(F.sequence(F.lit(0), slips), moved))

    lengths = F.sequence(F.greatest(F.lit(1), size - MOST_SLIPS), size + MOST_SLIPS)
    found = typed.select("typed_form", F.inline(F.flatten(F.transform(lengths, pieces))))
    return found.where("piece is not null").distinct()


def similar_names(typed: DataFrame, known: DataFrame) -> DataFrame:
    """All pairs of ``typed_form`` and ``known_form`` within reach, with their ``distance`` in characters."""
    together = _typed_parts(typed).join(_known_parts(known), ["length", "part", "piece"]).select("typed_form", "known_form").distinct()
    distance = F.levenshtein("typed_form", "known_form")
    return together.withColumn("distance", distance).where(F.col("distance") <= slips_allowed(F.length("known_form")))


def station_spelling_matches(mentions: DataFrame, fact: DataFrame) -> DataFrame:
    """The stations that each hand-typed name may mean, with the distance to their nearest name and how often it was typed."""
    typed = mentions.groupBy(name_form("typed_name").alias("typed_form")).agg(F.count("*").alias("mentions")).where("typed_form is not null")
    names = fact.select("station_id", "station_name").distinct()
    known = names.select(station_key("station_id").alias("station_id"), name_form("station_name").alias("known_form")).dropna().distinct()
    pairs = similar_names(typed.select("typed_form"), known.select("known_form").distinct())
    nearest = pairs.join(known, "known_form").groupBy("typed_form", "station_id").agg(F.min("distance").alias("distance"))
    return nearest.join(typed, "typed_form").select("typed_form", "station_id", "distance", "mentions")
