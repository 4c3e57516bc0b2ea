"""Film catalogue analytics by genre, company and platform. Input DataFrames come from ``marquee.views``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import views
from marquee.functions.arrays import sorted_distinct
from marquee.functions.dates import parse_iso_date
from marquee.functions.numbers import positive_or_null
from marquee.functions.text import matching_patterns
from marquee.operators.correlation import spearman
from marquee.operators.keys import first_per_key
from marquee.operators.quantiles import exact_quantiles
from marquee.rules import PLATFORMS, UNTITLED
from marquee.runtime.workspace import materialize, materialize_measured


def _with_days_listed(films: DataFrame, showings: DataFrame) -> DataFrame:
    """Add ``days_listed``, which is null for a film that was never listed."""
    return films.join(views.spans(showings), "movie_id", "left")


def film_mart(
    history: DataFrame,
    films: DataFrame,
    country_codes: DataFrame,
    language_codes: DataFrame,
) -> DataFrame:
    """Build one denormalized row per film, with codes resolved to names and listing metrics attached."""
    film_attributes = films.select(
        "movie_id",
        "title",
        "original_language",
        sorted_distinct("genres.name").alias("genre_names"),
        "origin_countries",
    )
    with_countries = (
        film_attributes.withColumn(
            "iso2", F.explode_outer(sorted_distinct("origin_countries"))
        )
        .join(country_codes.distinct(), "iso2", "left")
        .groupBy("movie_id", "title", "original_language", "genre_names")
        .agg(F.sort_array(F.collect_set("country_common")).alias("country_names"))
    )
    return (
        with_countries.join(views.summarize_film_history(history), "movie_id", "left")
        .join(
            language_codes.withColumnRenamed("iso_code", "original_language"),
            "original_language",
            "left",
        )
        .fillna({"title": UNTITLED, "days_listed": 0})
        .select(
            "movie_id",
            "title",
            "language_name",
            "country_names",
            "genre_names",
            "days_listed",
            "last_rating",
            "peak_popularity",
            "peak_date",
        )
    )


def film_stats_cube(films: DataFrame) -> DataFrame:
    """Aggregate film counts, budgets and runtimes by language, decade and genre, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: language (4), decade (2) and genre (1). A plain cube
    would overcount multi-genre films in the totals, so each film is exploded to one row per genre plus an "all" row.
    """
    year = F.year(parse_iso_date("release_date"))
    film_genres = films.select(
        F.col("original_language").alias("language_code"),
        (year - year % 10).alias("decade"),
        positive_or_null("budget").alias("budget"),
        positive_or_null("runtime").cast("double").alias("runtime"),
        sorted_distinct("genres.id").alias("ids"),
    ).selectExpr(
        "*",
        "posexplode(array_prepend(if(size(ids) = 0, array(NULL), ids), NULL)) AS (slot, genre_id)",
    )
    base_aggregates = film_genres.groupBy(
        "language_code", "decade", "genre_id", F.expr("int(slot = 0) AS all_genres")
    ).agg(
        F.count("*").alias("films"),
        F.sum("budget").alias("budget"),
        F.sum("runtime").alias("minutes"),
        F.count("runtime").alias("timed"),
    )
    genre_cols = ["genre_id", "all_genres"]
    grouping_sets = [
        [*dims, *genre_cols]
        for dims in (["language_code", "decade"], ["language_code"], ["decade"], [])
    ]
    return (
        base_aggregates.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr(
                "4 * grouping(language_code) + 2 * grouping(decade) + all_genres AS rolled_up"
            ),
            F.expr("sum(films) AS films"),
            F.expr("sum(budget) AS total_budget"),
            F.expr("try_divide(sum(minutes), sum(timed)) AS mean_runtime"),
        )
        .select(
            "rolled_up",
            "language_code",
            "decade",
            "genre_id",
            "films",
            "total_budget",
            "mean_runtime",
        )
    )


def genre_pair_lift(showings: DataFrame, films: DataFrame) -> DataFrame:
    """Compute lift, Jaccard similarity and mean days listed for each pair of co-occurring genres.

    Films are pre-aggregated by genre set before the pairs are generated.
    """
    genre_sets, metrics = materialize_measured(
        _with_days_listed(films, showings)
        .groupBy(sorted_distinct("genres.id").alias("ids"))
        .agg(
            F.count("*").alias("films"),
            F.count("days_listed").alias("listed"),
            F.sum("days_listed").alias("days"),
        )
        .filter("size(ids) > 0"),
        films=F.sum("films").cast("double"),
    )
    exploded_genres = genre_sets.selectExpr(
        "*", "posexplode(ids) AS (position, genre_a)"
    )
    genre_counts = exploded_genres.groupBy("genre_a").agg(F.sum("films").cast("double"))
    return (
        exploded_genres.selectExpr(
            "*", "explode(slice(ids, position + 2, size(ids))) AS genre_b"
        )
        .groupBy("genre_a", "genre_b")
        .agg(
            F.expr("sum(films) AS films"),
            F.expr("try_divide(sum(days), sum(listed)) AS mean_days"),
        )
        .join(genre_counts.toDF("genre_a", "films_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "films_b"), "genre_b")
        .select(
            "genre_a",
            "genre_b",
            "films",
            (F.col("films") * metrics["films"] / F.expr("films_a * films_b")).alias(
                "lift"
            ),
            F.expr("films / (films_a + films_b - films) AS overlap"),
            "mean_days",
        )
    )


def company_scorecard(history: DataFrame, films: DataFrame) -> DataFrame:
    """Compute each production company's film count, budget share, days listed and vote-weighted rating."""
    name_counts = (
        films.selectExpr("movie_id", "inline(production_companies)")
        .selectExpr("movie_id", "id AS company_id", "name AS company_name")
        .dropna()
        .distinct()
        .groupBy("company_id", "company_name")
        .count()
    )
    company_names = first_per_key(
        name_counts, ["company_id"], [F.desc("count"), "company_name"]
    )
    company_metrics = (
        films.select(
            "movie_id",
            "budget",
            sorted_distinct("production_companies.id").alias("ids"),
        )
        .join(views.summarize_film_history(history), "movie_id", "left")
        .withColumn(
            "budget_share", F.try_divide(positive_or_null("budget"), F.size("ids"))
        )
        .withColumn("company_id", F.explode("ids"))
        .groupBy("company_id")
        .agg(
            F.expr("count(*) AS films"),
            F.expr("coalesce(sum(budget_share), 0) AS shared_budget"),
            F.expr("coalesce(sum(days_listed), 0) AS days_listed"),
            F.expr("sum(voted_rating * votes) / sum(double(votes)) AS rating"),
            F.expr(
                "min_by(movie_id, struct(-days_listed, movie_id)) FILTER (WHERE days_listed > 0) AS top_movie_id"
            ),
        )
    )
    return company_metrics.join(company_names, "company_id", "left").select(
        "company_id", "company_name", *company_metrics.columns[1:]
    )


def platform_comparison(showings: DataFrame, films: DataFrame) -> DataFrame:
    """Compute film counts, mean days listed and median budget per streaming platform ('none' if unmatched)."""
    film_platforms = materialize(
        _with_days_listed(films, showings)
        .withColumn("platforms", matching_patterns("homepage", PLATFORMS))
        .withColumn("platform", F.explode_outer("platforms"))
        .selectExpr(
            "platform", "budget", "days_listed", "size(platforms) <= 1 AS exclusive"
        )
        .fillna({"platform": "none"})
    )
    medians = exact_quantiles(
        film_platforms.filter("budget > 0"),
        "budget",
        {"median_budget": 0.5},
        group=["platform"],
    )
    counts = film_platforms.groupBy("platform").agg(
        F.count("*").alias("films"),
        F.count_if("exclusive").alias("exclusive_films"),
        F.count("days_listed").alias("listed_films"),
        F.avg("days_listed").alias("mean_days"),
    )
    return counts.join(F.broadcast(medians.drop("row_count")), "platform", "left")


def budget_success_correlations(history: DataFrame, films: DataFrame) -> DataFrame:
    """Compute per-genre Spearman correlations of budget with days listed, peak popularity and latest rating."""
    observations = (
        films.filter("budget > 0")
        .join(
            views.summarize_film_history(history).filter("last_rating IS NOT NULL"),
            "movie_id",
        )
        .withColumn("genre_id", F.explode(sorted_distinct("genres.id")))
    )
    outcomes = {
        "days_corr": "days_listed",
        "popularity_corr": "peak_popularity",
        "rating_corr": "last_rating",
    }
    return spearman(
        observations, "genre_id", "movie_id", "budget", outcomes
    ).withColumnRenamed("cases", "films")
