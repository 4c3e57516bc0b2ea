"""Cleaned views of the bronze tables, shared by jobs and analyses.

Bronze can be heavily skewed toward one film. After :func:`clean_history` or :func:`showings`, each film has at
most one row per day, so per-film windows and arrays are bounded by the number of days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import band_label
from marquee.operators.calendar import day_bounds
from marquee.operators.keys import first_per_key
from marquee.operators.quantiles import QUARTILES, exact_quantiles
from marquee.rules import RATING_BANDS, SNAPSHOT_DEFAULTS
from marquee.runtime.workspace import materialize
from marquee.schemas import LOAD_ORDER, SNAPSHOT_KEY


def filter_non_null_keys(listings: DataFrame) -> DataFrame:
    """Return the listing rows where both ``movie_id`` and ``run_date`` are non-null."""
    return listings.filter("movie_id IS NOT NULL AND run_date IS NOT NULL")


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Return the first loaded row per film and day, with its values unchanged."""
    return first_per_key(filter_non_null_keys(listings), SNAPSHOT_KEY, LOAD_ORDER).drop(
        *LOAD_ORDER
    )


def clean_history(listings: DataFrame) -> DataFrame:
    """Return the first loaded row per film and day, filling missing values with defaults."""
    return deduplicate_listings(listings).fillna(SNAPSHOT_DEFAULTS)


def showings(listings: DataFrame) -> DataFrame:
    """Return the distinct (``movie_id``, ``run_date``) pairs."""
    return filter_non_null_keys(listings).select(*SNAPSHOT_KEY).distinct()


def films(movies: DataFrame) -> DataFrame:
    """Return the first loaded details row for each film."""
    return first_per_key(
        movies.filter("movie_id IS NOT NULL"), ["movie_id"], ["load_seq"]
    )


def compute_rating_quartiles(history: DataFrame) -> list[float]:
    """Return the three exact quartiles of ``vote_average``, or an empty list if the history is empty."""
    row_count, *quartiles = exact_quantiles(history, "vote_average", QUARTILES).first()
    return quartiles if row_count else []


def with_rating_category(history: DataFrame) -> DataFrame:
    """Add ``rating_category``. The input is materialized to be read twice, so pass only the columns you need."""
    df = materialize(history)
    return df.withColumn(
        "rating_category",
        band_label("vote_average", compute_rating_quartiles(df), RATING_BANDS),
    )


def _build_day_bitmaps(film_days: DataFrame) -> DataFrame:
    """Encode each film's ``days`` as 64-bit bitmaps. Duplicates have no effect, so Spark skips an upstream distinct."""
    return film_days.groupBy(
        "movie_id", F.expr("shiftright(unix_date(run_date), 6)")
    ).agg(
        F.expr("bit_or(shiftleft(1L, unix_date(run_date) & 63)) AS days"),
        F.expr("min(run_date) AS first_date"),
        F.expr("max(run_date) AS last_date"),
    )


def repartition_by_film(film_days: DataFrame) -> DataFrame:
    """Repartition by ``movie_id`` for per-film windows, encoding dates as bitmaps to reduce shuffle size."""
    bitmaps = _build_day_bitmaps(film_days).repartition("movie_id")
    days = bitmaps.withColumn(
        "day", F.expr("explode(sequence(unix_date(first_date), unix_date(last_date)))")
    )
    return days.filter("bit_get(days, day & 63) = 1").selectExpr(
        "movie_id", "date_from_unix_date(day) AS run_date"
    )


def spans(film_days: DataFrame) -> DataFrame:
    """Return each film's ``first_date``, ``last_date``, ``days_listed`` and inclusive calendar ``span_days``."""
    return (
        _build_day_bitmaps(film_days)
        .groupBy("movie_id")
        .agg(
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
            F.expr("sum(bit_count(days)) AS days_listed"),
            F.expr("datediff(max(last_date), min(first_date)) + 1 AS span_days"),
        )
    )


def runs(film_days: DataFrame) -> DataFrame:
    """Return :func:`spans` with flags for runs censored by the start or end of the history."""
    min_date, max_date = day_bounds(film_days, "run_date")
    censoring_flags = {
        "from_start": F.col("first_date") == min_date,
        "still_showing": F.col("last_date") == max_date,
    }
    return spans(film_days).withColumns(censoring_flags)


def get_complete_runs(film_days: DataFrame) -> DataFrame:
    """Return ``days_listed`` for films whose run falls strictly within the history's date range."""
    return (
        runs(film_days)
        .filter("NOT from_start AND NOT still_showing")
        .select("movie_id", "days_listed")
    )


def summarize_film_history(history: DataFrame) -> DataFrame:
    """Aggregate days listed, peak values and latest rating per film. Spark prunes unused aggregates.

    ``last_rating`` is the latest rating above 0. ``voted_rating`` and ``votes`` come from the latest row in
    which both rating and vote count are above 0.
    """
    voted_filter = "FILTER (WHERE vote_average > 0 AND vote_count > 0)"
    return history.groupBy("movie_id").agg(
        F.expr("count(*) AS days_listed"),
        F.expr("max(popularity) AS peak_popularity"),
        F.expr("min_by(run_date, struct(-popularity, run_date)) AS peak_date"),
        F.expr("max(vote_count) AS peak_votes"),
        F.expr(
            "max_by(vote_average, run_date) FILTER (WHERE vote_average > 0) AS last_rating"
        ),
        F.expr(f"max_by(vote_average, run_date) {voted_filter} AS voted_rating"),
        F.expr(f"max_by(vote_count, run_date) {voted_filter} AS votes"),
    )
