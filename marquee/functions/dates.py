"""Strict date parsing, formatting and truncation, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_date(text: Column | str) -> Column:
    """Parse ``text`` strictly as YYYY-MM-DD, returning null for other formats and invalid dates."""
    return F.regexp_extract(text, r"\A(?!0000)\d{4}-\d{2}-\d{2}\z", 0).try_cast("date")


def format_iso_date(date_col: str) -> Column:
    """Format a date column as YYYY-MM-DD."""
    return F.col(date_col).cast("string")


def format_compact_date(date_col: str) -> Column:
    """Format a date column as YYYYMMDD."""
    return F.translate(format_iso_date(date_col), "-", "")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")
