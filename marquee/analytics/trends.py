"""Time-series analysis of ratings, votes and popularity. Inputs are DataFrames from ``marquee.views``."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marquee import views
from marquee.functions.numbers import band_index, positive_or_null
from marquee.operators.cleaning import nans_to_nulls
from marquee.operators.quantiles import QUARTILES, exact_quantiles, running_quantiles
from marquee.rules import RATING_BANDS
from marquee.runtime.workspace import materialize_measured
from marquee.schemas import SNAPSHOT_KEY

# A surge is a daily gain of at least SURGE_VOTES that also exceeds SURGE_FACTOR times the film's median gain.
SURGE_VOTES, SURGE_FACTOR = 100, 5

# A purge is a daily loss of at least PURGE_VOTES and at least 1 / PURGE_ONE_IN of the previous vote count.
PURGE_VOTES, PURGE_ONE_IN = 10, 5


def _film_date_window() -> WindowSpec:
    return Window.partitionBy("movie_id").orderBy("run_date")


def _lag_diff(value: Column) -> Column:
    return value - F.lag(value).over(_film_date_window())


def vote_anomalies(history: DataFrame) -> DataFrame:
    """Return the days on which a film's vote count surged or was purged, with the change in its rating."""
    delta_cols = {
        "days": _lag_diff(F.unix_date("run_date")),
        "gain": _lag_diff(F.col("vote_count")),
        "rating_change": _lag_diff(positive_or_null("vote_average")),
    }
    daily_deltas = (
        history.filter("vote_count > 0").withColumns(delta_cols).filter("days = 1")
    )
    anomaly_kind = F.expr(
        f"""CASE WHEN gain >= {SURGE_VOTES} AND gain > {SURGE_FACTOR} * usual_gain THEN 'surge'
                 WHEN -gain >= {PURGE_VOTES} AND -gain >= (vote_count - gain) / {PURGE_ONE_IN} THEN 'purge' END"""
    )
    return (
        daily_deltas.withColumn(
            "usual_gain", F.median("gain").over(Window.partitionBy("movie_id"))
        )
        .select(
            *SNAPSHOT_KEY,
            anomaly_kind.alias("kind"),
            "gain",
            "usual_gain",
            "rating_change",
        )
        .filter("kind IS NOT NULL")
    )


def curve_by_age(history: DataFrame) -> DataFrame:
    """Compute the mean rating drift and median popularity ratio relative to debut, by days since debut."""

    def value_at_debut(value: Column | str) -> Column:
        return F.first(value).over(_film_date_window())

    rating = positive_or_null("vote_average")
    popularity = positive_or_null("popularity")
    with_age, bounds = materialize_measured(
        history.select(
            value_at_debut("run_date").alias("debut"),
            F.datediff("run_date", value_at_debut("run_date")).alias("age_days"),
            (rating - value_at_debut(rating)).alias("drift"),
            (popularity / value_at_debut(popularity)).alias("ratio"),
        ),
        earliest=F.min("debut"),
    )
    known_debut = with_age.filter(F.col("debut") > bounds["earliest"])
    medians = exact_quantiles(
        known_debut, "ratio", {"median_popularity_ratio": 0.5}, group=["age_days"]
    )
    means = known_debut.groupBy("age_days").agg(
        F.count("*").alias("films"), F.avg("drift").alias("mean_rating_drift")
    )
    return means.join(F.broadcast(medians.drop("row_count")), "age_days", "left")


def rolling_popularity(history: DataFrame) -> DataFrame:
    """Compute each film's 7-day rolling mean popularity and its ratio to the prior 7-day mean (momentum)."""
    day_window = Window.partitionBy("movie_id").orderBy("day")
    week = day_window.rangeBetween(-6, 0)
    prior_week = day_window.rangeBetween(-13, -7)
    return (
        history.filter("popularity > 0")
        .withColumn("day", F.unix_date("run_date"))
        .select(
            *SNAPSHOT_KEY,
            F.count("*").over(week).alias("days_in_week"),
            F.avg("popularity").over(week).alias("week_mean"),
            F.avg("popularity").over(prior_week).alias("prior_mean"),
        )
        .withColumn("momentum", F.expr("week_mean / prior_mean"))
    )


def band_transitions(history: DataFrame) -> DataFrame:
    """Count transitions between each pair of rating bands from one listed day of a film to the next."""
    transition_cols = ["from_category", "to_category"]
    film_transitions = (
        views.with_rating_category(history.select(*SNAPSHOT_KEY, "vote_average"))
        .select(
            "movie_id",
            "rating_category",
            F.lead("rating_category").over(_film_date_window()),
        )
        .toDF("movie_id", *transition_cols)
        .filter("to_category IS NOT NULL")
        .groupBy("movie_id", *transition_cols)
        .count()
    )
    bands = F.lit(list(RATING_BANDS))
    all_pairs = (
        history.sparkSession.tvf.explode(bands)
        .toDF("band")
        .select("band", F.explode(bands), F.lit(0))
    )
    return (
        film_transitions.drop("movie_id")
        .union(all_pairs)
        .groupBy(*transition_cols)
        .agg(F.expr("sum(count) AS moves"), F.expr("count_if(count > 0) AS films"))
        .withColumn(
            "move_share",
            F.try_divide(
                "moves", F.sum("moves").over(Window.partitionBy("from_category"))
            ),
        )
    )


def attribute_validity_periods(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each film's title and rating band. Each row is valid until the next starts."""
    attributes = F.struct("title", "rating_category")
    unbounded_window = _film_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_cols = {
        "continues": attributes.eqNullSafe(F.lag(attributes).over(_film_date_window())),
        "days_before": F.row_number().over(_film_date_window()) - 1,
        "all_days": F.count("*").over(unbounded_window),
    }
    snapshots = views.with_rating_category(
        history.select(*SNAPSHOT_KEY, "title", "vote_average")
    )
    period_starts = snapshots.withColumns(period_cols).filter("NOT continues")
    return period_starts.select(
        "movie_id",
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(_film_date_window()).alias("valid_to"),
        "title",
        "rating_category",
        (
            F.coalesce(F.lead("days_before").over(_film_date_window()), "all_days")
            - F.col("days_before")
        ).alias("days_listed"),
    )


def quartile_history(history: DataFrame) -> DataFrame:
    """Compute cumulative rating quartiles per date, and count the date's rows that the latest quartiles relabel."""
    rating_counts, bounds = materialize_measured(
        history.groupBy("run_date", F.col("vote_average").alias("value")).agg(
            F.count("*").alias("weight")
        ),
        latest=F.max("run_date"),
    )
    is_latest = F.col("run_date") == bounds["latest"]
    quartiles, latest_cuts = materialize_measured(
        running_quantiles(rating_counts, "run_date", QUARTILES).withColumnRenamed(
            "row_count", "rows_so_far"
        ),
        **{name: F.max(F.when(is_latest, F.col(name))) for name in QUARTILES},
    )
    band_changed = band_index(
        "value", [F.col(name) for name in QUARTILES]
    ) != band_index("value", list(latest_cuts.values()))
    return (
        rating_counts.join(F.broadcast(quartiles), "run_date")
        .groupBy(*quartiles.columns)
        .agg(
            F.sum(F.when(band_changed, F.col("weight")).otherwise(0)).alias(
                "relabelled"
            )
        )
    )


def fill_daily_gaps(observations: DataFrame) -> DataFrame:
    """Resample each film's date range to daily rows, forward-filling ratings and interpolating popularity."""
    window_sql = "OVER (PARTITION BY movie_id ORDER BY run_date)"
    point_sql = (
        "if(popularity IS NULL, NULL, struct(run_date AS day, popularity AS value))"
    )
    intervals = (
        nans_to_nulls(observations)
        .withColumn("point", F.expr(point_sql))
        .selectExpr(
            "movie_id",
            "run_date AS listed_on",
            f"coalesce(datediff(lead(run_date) {window_sql}, run_date), 1) AS days",
            f"last(vote_average) IGNORE NULLS {window_sql} AS vote_average",
            f"last(vote_count) IGNORE NULLS {window_sql} AS vote_count",
            f"last(point) IGNORE NULLS {window_sql} AS before",
            f"lead(point) IGNORE NULLS {window_sql} AS after",
        )
    )
    daily_rows = intervals.withColumn(
        "day_no", F.expr("explode(sequence(0, days - 1))")
    )
    fraction_sql = "datediff(run_date, before.day) / datediff(after.day, before.day)"
    interpolation_sql = f"before.value + (after.value - before.value) * {fraction_sql}"
    return daily_rows.withColumn(
        "run_date", F.date_add("listed_on", "day_no")
    ).selectExpr(
        *SNAPSHOT_KEY,
        "day_no = 0 AS listed",
        "vote_average",
        "vote_count",
        f"if(run_date = before.day, before.value, {interpolation_sql}) AS popularity",
    )
