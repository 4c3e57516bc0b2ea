"""Lightweight metrics for monitoring drift and hot keys, computed directly on uncleaned bronze data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import views
from marquee.functions.dates import month_start
from marquee.operators.quantiles import QUARTILES

# A KLL sketch of this size has a rank error of about 0.1%. It ignores nulls and NaN.
QUARTILE_SKETCH_SIZE = 3000

# Each daily theta sketch retains at most 2 ** 14 hashes (128 KB), for a standard error below 1%.
HLL_LG_CONFIG_K = 14


def approximate_quartiles(listings: DataFrame) -> DataFrame:
    """Estimate rating and popularity quartiles per month and overall ('all') in one scan, using KLL sketches."""
    measures = ["vote_average", "popularity"]
    monthly_sketches = (
        listings.filter("run_date IS NOT NULL")
        .groupBy(month_start("run_date").alias("month"))
        .agg(
            *[
                F.kll_sketch_agg_double(name, QUARTILE_SKETCH_SIZE).alias(name)
                for name in measures
            ]
        )
        .unpivot("month", measures, "measure", "sketch")
    )
    period_sketches = (
        monthly_sketches.withColumn(
            "period", F.expr("explode(array(left(string(month), 7), 'all'))")
        )
        .groupBy("period", "measure")
        .agg(F.kll_merge_agg_double("sketch", QUARTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .filter("value_count > 0")
    )
    estimates = F.kll_sketch_get_quantile_double(
        "sketch", F.lit(list(QUARTILES.values()))
    )
    return period_sketches.select(
        "*", F.posexplode(estimates).alias("position", "estimate")
    ).selectExpr(
        "period", "measure", "position + 1 AS quartile", "value_count", "estimate"
    )


def daily_summaries(listings: DataFrame) -> DataFrame:
    """Compute each day's ``row_count`` and ``films`` theta sketch. Duplicates and row order don't affect the sketch."""
    return (
        views.filter_non_null_keys(listings)
        .groupBy("run_date")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("movie_id", HLL_LG_CONFIG_K).alias("films"),
        )
    )


def approx_rolling_film_counts(
    summaries: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct film counts over each day's trailing windows, using only :func:`daily_summaries` output."""
    distinct_estimate = F.theta_sketch_estimate(
        F.theta_union_agg("films", HLL_LG_CONFIG_K)
    )
    return (
        summaries.withColumn("span_days", F.explode(F.lit(list(window_days))))
        .withColumn("days_later", F.expr("explode(sequence(0, span_days - 1))"))
        .withColumn("run_date", F.date_add("run_date", "days_later"))
        .join(F.broadcast(summaries.select("run_date")), "run_date", "left_semi")
        .groupBy("run_date", "span_days")
        .agg(
            F.sum("row_count").alias("row_count"),
            distinct_estimate.alias("films_estimate"),
        )
    )


def frequent_films(listings: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Find films with at least ``1 / support_denominator`` of a month's rows, counted exactly via partial aggregation."""
    monthly_listings = views.filter_non_null_keys(listings).select(
        month_start("run_date").alias("month_start"), "movie_id"
    )
    monthly_totals = monthly_listings.groupBy("month_start").agg(
        F.count("*").alias("month_rows")
    )
    return (
        monthly_listings.groupBy("month_start", "movie_id")
        .agg(F.count("*").alias("rows_estimate"))
        .join(F.broadcast(monthly_totals), "month_start")
        .filter(F.col("rows_estimate") * support_denominator >= F.col("month_rows"))
        .select("month_start", "movie_id", "month_rows", "rows_estimate")
    )
