"""Film rankings and competition metrics. Input DataFrames come from ``marquee.views``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import views
from marquee.functions.arrays import sorted_distinct
from marquee.operators.calendar import numbered_days
from marquee.operators.keys import top_per_key
from marquee.operators.overlap import overlap_totals
from marquee.runtime.workspace import materialize, materialize_measured
from marquee.schemas import SNAPSHOT_KEY

CHART_SIZE = 10


def top_films_per_day(history: DataFrame, top_n: int) -> DataFrame:
    """Return each day's ``top_n`` rows by popularity, ranked in ``place``. Ties go to the lower id."""
    return top_per_key(history, ["run_date"], [F.desc("popularity"), "movie_id"], top_n)


def daily_chart(history: DataFrame) -> DataFrame:
    """Return each day's ten most popular films, with their rank on the previous load date and days in the chart.

    The previous rank may be outside the top ten, so it is computed by counting higher-ranked films,
    which avoids sorting a full day. Only the ten chart entries per day are broadcast.
    """
    snapshots = materialize(history.select(*SNAPSHOT_KEY, "title", "popularity"))
    chart = materialize(top_films_per_day(snapshots, CHART_SIZE))
    previous_day_keys = chart.join(
        F.broadcast(numbered_days(chart, "run_date")), "run_date"
    ).selectExpr(
        "movie_id", "previous_day AS run_date", "run_date AS chart_date", "place"
    )
    previous_snapshots = snapshots.join(
        F.broadcast(previous_day_keys), list(SNAPSHOT_KEY)
    ).selectExpr(
        "run_date",
        "chart_date",
        "place",
        "movie_id AS entry_id",
        "popularity AS entry_popularity",
    )
    previous_ranks = (
        snapshots.join(F.broadcast(previous_snapshots), "run_date")
        .filter(
            "popularity > entry_popularity OR popularity = entry_popularity AND movie_id <= entry_id"
        )
        .groupBy(F.col("chart_date").alias("run_date"), "place")
        .agg(F.count("*").alias("previous_place"))
    )
    days_in_chart = F.count("*").over(
        Window.partitionBy("movie_id").orderBy("run_date")
    )
    with_previous_rank = chart.join(
        F.broadcast(previous_ranks), ["run_date", "place"], "left"
    )
    return with_previous_rank.withColumn("days_in_chart", days_in_chart)


def top_rated_by_genre(
    history: DataFrame, films: DataFrame, top_n: int = 20, prior_votes: int = 100
) -> DataFrame:
    """Return each genre's top films by Bayesian average, with a prior of ``prior_votes`` votes at the global mean."""
    latest_ratings = views.summarize_film_history(history).selectExpr(
        "movie_id", "voted_rating AS vote_average", "votes AS vote_count"
    )
    rated_films, metrics = materialize_measured(
        latest_ratings.filter("vote_count IS NOT NULL"), mean=F.avg("vote_average")
    )
    votes = F.col("vote_count").cast("double")
    score = (votes * F.col("vote_average") + prior_votes * F.lit(metrics["mean"])) / (
        votes + prior_votes
    )
    candidates = rated_films.join(films, "movie_id").select(
        F.explode(sorted_distinct("genres.id")).alias("genre_id"),
        *rated_films.columns,
        score.alias("score")
    )
    top_films = top_per_key(
        candidates, ["genre_id"], [F.desc("score"), "movie_id"], top_n
    )
    return top_films.select("genre_id", "place", *rated_films.columns, "score")


def opening_competition(history: DataFrame, films: DataFrame) -> DataFrame:
    """Compute each film's competitor count and popularity share among films sharing a genre on its debut date.

    Films are pre-aggregated by date and genre set to avoid a pairwise self-join.
    """
    genres = films.select(
        "movie_id", sorted_distinct("genres.id").alias("items")
    ).filter("size(items) > 0")
    is_debut = F.col("run_date") == F.min("run_date").over(
        Window.partitionBy("movie_id")
    )
    daily_genre_sets = materialize(
        history.withColumn("debut_id", F.when(is_debut, F.col("movie_id")))
        .join(genres, "movie_id")
        .groupBy("run_date", "items", "debut_id")
        .agg(
            F.count("*").alias("films"),
            F.count("debut_id").alias("debuts"),
            F.sum("popularity").alias("popularity"),
        )
    )
    debuts = daily_genre_sets.filter("debut_id IS NOT NULL").selectExpr(
        "run_date", "items", "debut_id", "popularity AS own"
    )
    totals = overlap_totals(
        debuts, daily_genre_sets, "run_date", ["films", "debuts", "popularity"]
    )
    return debuts.join(materialize(totals), ["run_date", "items"]).selectExpr(
        "debut_id AS movie_id",
        "run_date AS first_date",
        "films - 1 AS rivals",
        "debuts - 1 AS debut_rivals",
        "try_divide(own, popularity) AS popularity_share",
    )
