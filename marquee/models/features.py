"""Film-level, daily and historical features for the models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.arrays import sorted_distinct
from marquee.functions.numbers import positive_or_null
from marquee.functions.text import contains_any
from marquee.rules import PLATFORMS

FILM_FEATURES = ("ln_budget", "ln_runtime", "coproduction", "platform")
DAILY_FEATURES = ("ln_popularity", "ln_votes", "rating")
HISTORY_FEATURES = ("ln_age", "attendance", "ln_peak", "trend", "trend_weight")

# Shrinkage prior: a film's trend gets half weight when ``regr_sxx`` of its days reaches this, at about eight days.
_TREND_PRIOR = 50


def build_film_features(films: DataFrame) -> DataFrame:
    """Return ``movie_id`` and ``FILM_FEATURES``. An unknown budget or runtime yields null."""
    return films.select(
        "movie_id",
        F.ln(positive_or_null("budget")).alias("ln_budget"),
        F.ln(positive_or_null("runtime")).alias("ln_runtime"),
        (F.size(sorted_distinct("origin_countries")) > 1)
        .cast("double")
        .alias("coproduction"),
        contains_any("homepage", PLATFORMS).cast("double").alias("platform"),
    )


def with_daily_features(history: DataFrame) -> DataFrame:
    """Add ``DAILY_FEATURES`` and ``day`` (days since epoch). Zero-filled popularity and rating count as missing."""
    return history.withColumns(
        {
            "day": F.unix_date("run_date"),
            "ln_popularity": F.ln(positive_or_null("popularity")),
            "ln_votes": F.log1p("vote_count"),
            "rating": positive_or_null("vote_average"),
        }
    )


def with_history_features(daily_features: DataFrame) -> DataFrame:
    """Add ``days_so_far`` and ``HISTORY_FEATURES`` to :func:`with_daily_features` output, without look-ahead."""
    cumulative_window = (
        Window.partitionBy("movie_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_stats = daily_features.select(
        "*",
        F.count("*").over(cumulative_window).alias("days_so_far"),
        (F.col("day") - F.min("day").over(cumulative_window) + 1).alias("age"),
        F.max("ln_popularity").over(cumulative_window).alias("ln_peak"),
        F.regr_sxy("ln_popularity", "day").over(cumulative_window).alias("covariation"),
        F.regr_sxx("ln_popularity", "day").over(cumulative_window).alias("spread"),
    )
    return running_stats.selectExpr(
        "*",
        "ln(age) AS ln_age",
        "days_so_far / age AS attendance",
        f"covariation / (spread + {_TREND_PRIOR}) AS trend",
        f"spread / (spread + {_TREND_PRIOR}) AS trend_weight",
    )


def aggregate_days_ahead(
    agg_expr: Column, start_offset: int, end_offset: int
) -> Column:
    """Aggregate a film's rows from ``start_offset`` to ``end_offset`` days after the current row, inclusive.

    Requires the ``day`` column from :func:`with_daily_features`.
    """
    return agg_expr.over(
        Window.partitionBy("movie_id")
        .orderBy("day")
        .rangeBetween(start_offset, end_offset)
    )
