"""Exact quantiles and ranks for columns of any cardinality.

Spark's ``percentile`` collects all distinct values of a group in one task. This module first aggregates rows into a
histogram, so ties add no cost, and uses one task per group only if the histogram is small. A large histogram is split
into range buckets (the ``slice`` column) of roughly equal size. Bucket totals give each bucket's row offset, so tasks
only sort within a bucket. Bucket boundaries are approximate, but they only affect load balancing.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.calendar import numbered_days
from marquee.operators.columns import with_bucket_index
from marquee.runtime.workspace import materialize, materialize_with_count

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Target number of distinct values to sort per task.
VALUES_PER_BUCKET = 250_000

# When a histogram is bucketed, this many buckets let a quantile lookup prune nearly all of it.
_MIN_BUCKETS = 64


def _build_histogram(
    df: DataFrame, value_col: str, group: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return a materialized (group, ``value``, ``weight``) histogram of non-missing values and its row count."""
    non_missing_df = df.select(
        *group, F.col(value_col).cast("double").alias("value")
    ).dropna(subset=["value"])
    return materialize_with_count(
        non_missing_df.groupBy(*group, "value").agg(F.count("*").alias("weight"))
    )


def _assign_range_buckets(histogram: DataFrame, num_buckets: int) -> DataFrame:
    """Add ``slice``, the range bucket index of ``value``. Boundaries are fixed here, so retries are deterministic."""
    probabilities = [index / num_buckets for index in range(1, num_buckets)]
    boundaries = (
        histogram.approxQuantile("value", probabilities, 0.1 / num_buckets)
        if probabilities
        else []
    )
    return with_bucket_index(histogram, "slice", "value", sorted(set(boundaries)))


def _add_cumulative_weights(
    counts: DataFrame, group: Sequence[str], order_by: str
) -> DataFrame:
    """Add ``below``, the cumulative weight of preceding rows in the group, and the group's ``row_count``."""
    window = Window.partitionBy(*group).orderBy(order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("weight")
    return counts.withColumns(
        {
            "below": total.over(running_window) - F.col("weight"),
            "row_count": total.over(full_window),
        }
    )


def _add_bucketed_cumulative_weights(
    histogram: DataFrame, buckets: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Add cumulative weights for values in ``buckets``, using bucket offsets from :func:`_add_cumulative_weights`."""
    keys = [*group, "slice"]
    offsets = buckets.select(F.struct(*keys).alias("slice_key"), "below", "row_count")
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        histogram.withColumn("slice_key", F.struct(*keys))
        .join(offsets, "slice_key")
        .withColumn(
            "below",
            F.col("below") + F.sum("weight").over(running_window) - F.col("weight"),
        )
    )


def _covers_quantile_sql(probability: float, rounding: str) -> str:
    """Build a SQL predicate for rows whose cumulative range covers the ``floor`` or ``ceil`` of a quantile position."""
    return f"{rounding}({probability!r}D * (row_count - 1)) BETWEEN below AND below + weight - 1"


def _covers_any_quantile_sql(probabilities: Mapping[str, float]) -> str:
    return " OR ".join(
        _covers_quantile_sql(p, rounding)
        for p in probabilities.values()
        for rounding in ("floor", "ceil")
    )


def _interpolate_quantile(probability: float) -> Column:
    low, high = (
        f"max(value) FILTER (WHERE {_covers_quantile_sql(probability, rounding)})"
        for rounding in ("floor", "ceil")
    )
    fraction = f"({probability!r}D * (max(row_count) - 1)) % 1"
    return F.expr(f"if({low} = {high}, {low}, {low} + ({high} - {low}) * ({fraction}))")


def _aggregate_quantiles(
    cumulative_df: DataFrame, group: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    return (
        cumulative_df.filter(_covers_any_quantile_sql(probabilities))
        .groupBy(*group)
        .agg(
            F.expr("coalesce(max(row_count), 0) AS row_count"),
            *[
                _interpolate_quantile(p).alias(name)
                for name, p in probabilities.items()
            ],
        )
    )


def _compute_value_positions(
    histogram: DataFrame,
    size: int,
    group: Sequence[str],
    bucket_filter: str,
    slice_values: int,
) -> DataFrame:
    """Bucket a large histogram and add cumulative weights for values in the buckets that match ``bucket_filter``."""
    bucketed_df = _assign_range_buckets(
        histogram, min(max(size // slice_values, _MIN_BUCKETS), math.isqrt(size))
    )
    totals = bucketed_df.groupBy(*group, "slice").agg(F.sum("weight").alias("weight"))
    return _add_bucketed_cumulative_weights(
        bucketed_df,
        materialize(
            _add_cumulative_weights(totals, group, "slice").filter(bucket_filter)
        ),
        group,
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    group: Sequence[str] = (),
    slice_values: int = VALUES_PER_BUCKET,
) -> DataFrame:
    """Return each group's ``row_count`` and one quantile column per entry in ``probabilities``, ignoring nulls and NaN.

    The quantile for p is the value at zero-based position p * (n - 1), interpolated linearly.
    """
    histogram, size = _build_histogram(df, value_col, group)
    if size > slice_values:
        return _aggregate_quantiles(
            _compute_value_positions(
                histogram,
                size,
                group,
                _covers_any_quantile_sql(probabilities),
                slice_values,
            ),
            group,
            probabilities,
        )
    quantiles = histogram.groupBy(*group).agg(
        F.expr("coalesce(sum(weight), 0) AS row_count"),
        F.percentile("value", list(probabilities.values()), F.col("weight")).alias(
            "quantiles"
        ),
    )
    return quantiles.selectExpr(
        *group,
        "row_count",
        *[f"quantiles[{i}] AS {name}" for i, name in enumerate(probabilities)],
    )


def mean_ranks(
    df: DataFrame,
    value_col: str,
    group: Sequence[str],
    slice_values: int = VALUES_PER_BUCKET,
) -> DataFrame:
    """Return the 1-based ``rank`` of each distinct value within its group. Ties receive their mean rank."""
    histogram, size = _build_histogram(df, value_col, group)
    if size > slice_values:
        cumulative_df = _compute_value_positions(
            histogram, size, group, "true", slice_values
        )
    else:
        cumulative_df = _add_cumulative_weights(histogram, group, "value")
    return cumulative_df.select(
        *group,
        F.col("value").alias(value_col),
        F.expr("below + (weight + 1) / 2 AS rank"),
    )


def _accumulate_daily_weights(
    counts: DataFrame, keys: Sequence[str], num_days: int
) -> DataFrame:
    """Return each key's running ``weight`` per ``day_no``, forward-filled from its first day to the last overall."""
    window = Window.partitionBy(*keys).orderBy("day_no")
    fill_days = F.sequence("day_no", F.lead("day_no", 1, num_days).over(window) - 1)
    totals = counts.select(
        *keys, F.sum("weight").over(window).alias("weight"), fill_days.alias("days")
    )
    return totals.select(*keys, "weight", F.explode("days").alias("day_no"))


def running_quantiles(
    histogram: DataFrame, date_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute :func:`exact_quantiles` over an expanding window up to and including each date.

    ``histogram`` has one row per date and ``value``, with its ``weight``, and is scanned multiple times.
    Running totals are computed for every bucket, but per value only in buckets that contain a quantile.
    """
    calendar, num_days = materialize_with_count(
        numbered_days(histogram, date_col).select(date_col, "day_no")
    )
    cardinality = histogram.agg(F.approx_count_distinct("value")).first()[0]
    counts = _assign_range_buckets(histogram, math.isqrt(cardinality)).join(
        F.broadcast(calendar), date_col
    )
    totals = counts.groupBy("slice", "day_no").agg(F.sum("weight").alias("weight"))
    buckets = _add_cumulative_weights(
        _accumulate_daily_weights(totals, ["slice"], num_days), ["day_no"], "slice"
    )
    buckets = materialize(buckets.filter(_covers_any_quantile_sql(probabilities)))
    values = _accumulate_daily_weights(
        counts.join(buckets, "slice", "left_semi"), ["slice", "value"], num_days
    )
    quantiles = _aggregate_quantiles(
        _add_bucketed_cumulative_weights(values, buckets, ["day_no"]),
        ["day_no"],
        probabilities,
    )
    return quantiles.join(F.broadcast(calendar), "day_no").select(
        date_col, "row_count", *probabilities
    )
