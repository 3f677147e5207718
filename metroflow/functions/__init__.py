"""Column -> Column building blocks (all native Spark expressions)."""

from metroflow.functions.counts import am_total, day_total, parse_count, period_total, pm_total, slot_sum
from metroflow.functions.dates import (
    parse_request_date,
    parse_service_date,
    quarter_of,
    season_of,
    utc_date,
    weekday_of,
    year_quarter_label,
)
from metroflow.functions.text import (
    canonical_direction,
    collated,
    empty_to_null,
    line_number_key,
    station_key,
    trim_text,
)

__all__ = [
    "am_total", "day_total", "parse_count", "period_total", "pm_total", "slot_sum",
    "parse_request_date", "parse_service_date", "quarter_of", "season_of", "utc_date", "weekday_of",
    "year_quarter_label", "canonical_direction", "collated", "empty_to_null", "line_number_key",
    "station_key", "trim_text",
]
