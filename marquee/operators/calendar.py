"""Date helpers for DataFrames and lists with one entry per day.

Their size is bounded by the date range rather than the data volume, so they are safe to collect or broadcast.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numbered_days(df: DataFrame, date_col: str) -> DataFrame:
    """Return the distinct non-null dates with a zero-based ``day_no``, ``previous_day`` and ``next_day``."""
    sorted_dates = (
        df.select(date_col)
        .distinct()
        .agg(F.sort_array(F.collect_list(date_col)).alias("days"))
    )
    return sorted_dates.select(
        "days", F.posexplode("days").alias("day_no", date_col)
    ).selectExpr(
        date_col,
        "day_no",
        "get(days, day_no - 1) AS previous_day",
        "get(days, day_no + 1) AS next_day",
    )


def distinct_days(df: DataFrame, date_col: Column | str) -> list[dt.date]:
    """Collect the distinct non-null dates in ascending order."""
    return sorted(
        date for (date,) in df.select(date_col).distinct().collect() if date is not None
    )


def days_around(dates: list[dt.date], max_offset: int) -> list[dt.date]:
    """Return all dates within ``max_offset`` days of any of ``dates``, in ascending order."""
    ordinals = {
        date.toordinal() + offset
        for date in dates
        for offset in range(-max_offset, max_offset + 1)
    }
    return [
        dt.date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= dt.date.max.toordinal()
    ]


def day_bounds(df: DataFrame, date_col: str) -> tuple[Column, Column]:
    """Return the earliest and latest dates as scalar subqueries, which Spark evaluates in a single scan."""
    return df.agg(F.min(date_col)).scalar(), df.agg(F.max(date_col)).scalar()


def date_filter(date_col: str, dates: list[dt.date]) -> Column:
    """Build a predicate on date literals, which enables partition and row group pruning."""
    literals = ", ".join(f"DATE '{date.isoformat()}'" for date in dates)
    return F.expr(f"{date_col} IN ({literals})") if dates else F.lit(False)
