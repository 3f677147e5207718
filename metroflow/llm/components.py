"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.session import staged


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie neighbours of every node to the smallest node among it and them.

    With ``both_ways`` a node sees all neighbours and ties the larger ones;
    without, it sees the smaller ones and ties them and itself.
    """
    seen = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else links
    smallest = seen.groupBy("high").agg(F.min("low").alias("least"))
    joined = seen.join(smallest, "high").withColumn("least", F.least("least", "high"))
    if both_ways:
        tied = joined.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        own = smallest.select("high", F.col("least").alias("low"))
        tied = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(own)
    return tied.where(F.col("high") != F.col("low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node that is not a root itself.

    ``links`` has two columns of comparable values.  The table shrinks to stars
    around the roots in a number of rounds that grows with the logarithm of the
    graph; each round only aggregates and joins, and is written to the shared
    folder.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct()
    links, before = staged(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        links, before = staged(_to_smallest(_to_smallest(links, True), False), "links"), state
