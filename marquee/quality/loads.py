"""Load audits for the listing history: gaps, late and replayed loads, and conflicting duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import views
from marquee.functions.numbers import row_fingerprint
from marquee.operators.cleaning import nans_to_nulls
from marquee.runtime.workspace import materialize
from marquee.schemas import SNAPSHOT_KEY

_FINGERPRINT_COLUMNS = ("movie_id", "title", "vote_average", "vote_count", "popularity")


def first_loads(df: DataFrame) -> DataFrame:
    """Return the minimum ``batch_seq`` per ``run_date``, which is all that late-load detection needs."""
    return (
        df.filter("run_date IS NOT NULL")
        .groupBy("run_date")
        .agg(F.min("batch_seq").alias("batch_seq"))
    )


def _compute_late_load_cutoffs(first_loads_df: DataFrame) -> DataFrame:
    """Compute ``overtaken_at`` per ``run_date``: the first batch of any later date. Loads after it are late."""
    days = first_loads_df.agg(
        F.collect_list(F.struct("run_date", "batch_seq")).alias("days")
    )
    return days.selectExpr("days", "explode(days.run_date) AS run_date").selectExpr(
        "run_date",
        "array_min(filter(days, other -> other.run_date > run_date).batch_seq) AS overtaken_at",
    )


def _fingerprint_loads(listings: DataFrame) -> DataFrame:
    """Compute each load's ``row_count`` and a 128-bit ``fingerprint`` of its distinct rows.

    Row fingerprints are combined with XOR to avoid collecting loads or comparing them row by row.
    """
    dated_listings = listings.filter("run_date IS NOT NULL")
    distinct_rows = dated_listings.groupBy(
        "run_date", "batch_seq", *row_fingerprint(["ingest_seq", *_FINGERPRINT_COLUMNS])
    ).count()
    return distinct_rows.groupBy("run_date", "batch_seq").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("struct(bit_xor(high), bit_xor(low)) AS fingerprint"),
    )


def load_calendar(listings: DataFrame) -> DataFrame:
    """Count rows, loads, late loads and replayed loads for each calendar day."""
    loads = materialize(_fingerprint_loads(listings))
    daily_counts = (
        loads.join(
            F.broadcast(_compute_late_load_cutoffs(first_loads(loads))), "run_date"
        )
        .groupBy("run_date")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("count(*) AS loads"),
            F.expr("count_if(batch_seq > overtaken_at) AS late_loads"),
            F.expr("count(*) - count(DISTINCT fingerprint) AS replayed_loads"),
        )
    )
    date_spine = loads.agg(
        F.sequence(F.min("run_date"), F.max("run_date")).alias("days")
    )
    return (
        date_spine.select(F.explode("days").alias("run_date"))
        .join(F.broadcast(daily_counts), "run_date", "left")
        .fillna(0)
    )


def snapshot_conflicts(listings: DataFrame) -> DataFrame:
    """Report, per day, the conflicting duplicates and later ratings dropped by keeping each film's first row."""
    fingerprinted = nans_to_nulls(views.filter_non_null_keys(listings)).select(
        "*", *row_fingerprint(_FINGERPRINT_COLUMNS)
    )
    # Encode the load order as a single exact decimal to avoid a sort-based aggregation.
    load_order = f"CAST(batch_seq AS DECIMAL(19)) * {10**19} + ingest_seq"
    key_stats = fingerprinted.groupBy(*SNAPSHOT_KEY).agg(
        F.expr("count(*) > 1 AS repeated"),
        F.expr("min(high) < max(high) OR min(low) < max(low) AS conflicting"),
        F.expr(f"min_by(vote_average IS NULL, {load_order}) AS first_unrated"),
        F.expr("max(vote_average) - min(vote_average) AS spread"),
    )
    return key_stats.groupBy("run_date").agg(
        F.expr("count(*) AS films"),
        F.expr("count_if(repeated) AS repeated"),
        F.expr("count_if(conflicting) AS conflicting"),
        F.expr("count_if(first_unrated AND spread IS NOT NULL) AS lost_ratings"),
        F.expr("coalesce(max(spread), 0) AS max_spread"),
    )
