"""Dialogues rendered once from every participant's point of view.

For each speaker of a conversation the whole dialogue is written with that
speaker as the assistant and everyone else as a named user; the mask marks the
assistant's own words, the only ones a model is trained to produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"


def plain(column: Column) -> Column:
    """Text in which the opening of a control mark is broken up, so no turn can end itself or start another."""
    return F.replace(F.coalesce(column, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, span: int = 1000) -> DataFrame:
    """One rendering per conversation, participant and part.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.
    Returns ``conv_id``, ``speaker``, ``part``, ``text``, ``n_turns`` and
    ``trained``, the character spans (start, end exclusive) of the speaker's own
    words in ``text``.  A part covers ``span`` consecutive turn numbers, so very
    long conversations spread over tasks; joined in order, the parts are the
    whole dialogue.  System turns belong to every rendering and take no
    perspective; conversations with no other speaker give no rows.  A null
    speaker is called ``unknown``, null texts are empty, turns without a number
    come first, and turns that repeat a number are ordered by speaker and text.
    """
    said = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("name"),
        plain(F.col("text")).alias("words"),
        F.coalesce(F.floor(F.col("turn") / span), F.lit(0)).cast("long").alias("part"),
    )
    speakers = said.where(F.col("name") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("name").alias("speaker")).distinct()
    seen = said.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
    own = F.col("name") == F.col("speaker")
    header = (
        F.when(own, F.lit("assistant\n"))
        .when(F.col("name") == SYSTEM, F.lit("system\n"))
        .otherwise(F.concat(F.lit("user name="), F.translate(plain(F.col("name")), "\n", " "), F.lit("\n")))
    )
    rendering = ["conv_id", "speaker", "part"]
    order = Window.partitionBy(*rendering).orderBy("turn", "name", "words")
    head = F.concat(F.lit(OPEN), header)
    length = F.length(head) + F.length("words") + len(CLOSE)
    placed = seen.select(
        *rendering,
        F.row_number().over(order).alias("place"),
        F.concat(head, F.col("words"), F.lit(CLOSE)).alias("piece"),
        (F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0)) - len(CLOSE)).alias("end"),
        F.length("words").alias("size"),
        own.alias("own"),
    )
    pieces = F.array_sort(F.collect_list(F.struct("place", "piece", "end", "size", "own")))
    return placed.groupBy(*rendering).agg(pieces.alias("pieces")).select(
        *rendering,
        F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("text"),
        F.size("pieces").alias("n_turns"),
        F.transform(
            F.filter("pieces", lambda p: p["own"]),
            lambda p: F.struct((p["end"] - p["size"]).alias("start"), p["end"].alias("end")),
        ).alias("trained"),
    )
