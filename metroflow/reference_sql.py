"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<name>.sql`` file sits beside the module that computes ``name``
and reads the stored tables as views named after them (``metro_hourly``,
...).  The test suite runs both and compares the results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``sql/*.sql`` file in the package."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_ROOT.glob("*/sql/*.sql"))}
