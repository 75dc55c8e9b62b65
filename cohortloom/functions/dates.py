"""Helpers for timezone-naive dates and timestamps, independent of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SPLIT_DATE = "2017-12"

_MONTH_PATTERN = re.compile(r"(?!0000)[0-9]{4}-(0[1-9]|1[0-2])")


def validate_month(month: str) -> str:
    """Return ``month`` if it is in YYYY-MM format; otherwise raise ``ValueError``."""
    if not _MONTH_PATTERN.fullmatch(month):
        raise ValueError(f"A month must be written YYYY-MM, not {month!r}")
    return month


def month_range(first: str, last: str) -> list[str]:
    """Return all months from ``first`` to ``last``, inclusive."""
    start, end = (
        int(validate_month(m)[:4]) * 12 + int(m[5:]) - 1 for m in (first, last)
    )
    return [
        f"{index // 12:04d}-{index % 12 + 1:02d}" for index in range(start, end + 1)
    ]


def month_start(month: str) -> Column:
    """Return the start of a YYYY-MM month as a ``timestamp_ntz`` column."""
    return F.lit(f"{validate_month(month)}-01").cast("timestamp_ntz")


def month_of(timestamp_col: str) -> Column:
    """Format a timestamp column as YYYY-MM."""
    return F.format_string("%04d-%02d", F.year(timestamp_col), F.month(timestamp_col))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, floored: +2 hours is 0, -2 hours is -1."""
    days = F.extract(F.lit("DAY"), end - start)
    return days - (end - start < F.make_dt_interval(days)).cast("long")
