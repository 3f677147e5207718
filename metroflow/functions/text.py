"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metroflow.schema import ALIGHTING, BOARDING

# Unicode-aware whitespace (tabs, spaces, U+3000 ideographic space, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Collation that compares text ignoring case, accents and trailing spaces.
LOOKUP_COLLATION = "UNICODE_CI_AI_RTRIM"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip all leading and trailing Unicode whitespace (plain ``trim`` keeps tabs and U+3000)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def empty_to_null(c: Column | str) -> Column:
    """An exactly empty string becomes NULL; anything else is kept."""
    return F.nullif(_col(c), F.lit(""))


def station_key(c: Column | str) -> Column:
    """Station code as the station table writes it.

    A 4-character code starting with ``0`` whose second character is not
    ``0`` loses that leading zero (``0512`` -> ``512``); ``0012`` stays.
    """
    return F.regexp_replace(_col(c), r"(?s)^0([^0].{2})\z", "$1")


def canonical_direction(c: Column | str) -> Column:
    """``승`` anywhere means boarding, else ``하`` means alighting, else NULL."""
    c = _col(c)
    return F.when(c.contains("승"), F.lit(BOARDING)).when(c.contains("하"), F.lit(ALIGHTING))


def line_number_key(c: Column | str) -> Column:
    """Line label with leading zeros of its number removed (``03호선`` -> ``3호선``)."""
    return F.regexp_replace(_col(c), r"^0+(?=\d)", "")


def collated(c: Column | str) -> Column:
    """Text under the lookup collation: equal ignoring case, accents and trailing spaces."""
    return F.collate(_col(c), LOOKUP_COLLATION)
