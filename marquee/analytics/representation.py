"""Language and country representation metrics. Input DataFrames come from ``marquee.views``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import views
from marquee.analytics.charts import top_films_per_day
from marquee.functions.arrays import sorted_distinct
from marquee.functions.dates import month_start, week_start
from marquee.functions.numbers import band_index
from marquee.rules import RATING_BANDS, UNKNOWN
from marquee.runtime.workspace import materialize, materialize_measured
from marquee.schemas import SNAPSHOT_KEY


def _with_language(per_film: DataFrame, films: DataFrame) -> DataFrame:
    languages = films.selectExpr("movie_id", "original_language AS language_code")
    return per_film.join(languages, "movie_id", "left").fillna(
        {"language_code": UNKNOWN}
    )


def language_shares(
    history: DataFrame, films: DataFrame, language_codes: DataFrame, top_n: int = 20
) -> DataFrame:
    """Compute each language's monthly share of films, days listed and daily ``top_n`` chart positions."""
    snapshots = materialize(history.select(*SNAPSHOT_KEY, "popularity"))
    flagged_rows = snapshots.selectExpr(*SNAPSHOT_KEY, "false AS on_top").union(
        top_films_per_day(snapshots, top_n).selectExpr(*SNAPSHOT_KEY, "true")
    )
    per_film = flagged_rows.groupBy(
        month_start("run_date").alias("month_start"), "movie_id"
    ).agg(
        F.expr("count_if(NOT on_top) AS showings"),
        F.expr("count_if(on_top) AS top_places"),
    )

    def monthly_share(count_col: str) -> Column:
        return F.col(count_col) / F.sum(count_col).over(
            Window.partitionBy("month_start")
        )

    return (
        _with_language(per_film, films)
        .groupBy("month_start", "language_code")
        .agg(
            F.count("*").alias("films"),
            F.sum("showings").alias("showings"),
            F.sum("top_places").alias("top_places"),
        )
        .join(
            language_codes.withColumnRenamed("iso_code", "language_code"),
            "language_code",
            "left",
        )
        .select(
            "month_start",
            "language_code",
            "language_name",
            "films",
            monthly_share("films").alias("film_share"),
            monthly_share("showings").alias("showing_share"),
            monthly_share("top_places").alias("top_share"),
        )
        .withColumn("exposure_ratio", F.expr("showing_share / film_share"))
    )


def country_concentration(showings: DataFrame, films: DataFrame) -> DataFrame:
    """Compute the weekly Herfindahl-Hirschman index and the effective number of countries, exp(entropy)."""
    weekly_country_days = (
        showings.groupBy("movie_id", week_start("run_date").alias("week_start"))
        .agg(F.expr("bit_count(bit_or(shiftleft(1, weekday(run_date)))) AS days"))
        .join(films, "movie_id")
        .withColumn("country", F.explode(sorted_distinct("origin_countries")))
        .groupBy("week_start", "country")
        .agg(F.sum("days").alias("own"))
    )
    return weekly_country_days.groupBy("week_start").agg(
        F.expr("sum(own) AS credits"),
        F.expr("count(*) AS countries"),
        F.expr("sum(pow(own, 2)) / pow(sum(own), 2) AS concentration"),
        F.expr(
            "exp(ln(sum(own)) - sum(own * ln(own)) / sum(own)) AS effective_countries"
        ),
        F.expr("min_by(country, struct(-own, country)) AS top_country"),
        F.expr("max(own) / sum(own) AS top_share"),
    )


def language_rating_bias(history: DataFrame, films: DataFrame) -> DataFrame:
    """Run a chi-square test of language against latest rating band, returning one row per contingency table cell."""
    snapshots = materialize(history.select(*SNAPSHOT_KEY, "vote_average"))
    rated_snapshots = snapshots.filter("vote_average > 0")
    latest_ratings = rated_snapshots.groupBy("movie_id").agg(
        F.max_by("vote_average", "run_date").alias("rating")
    )
    contingency_table, band_totals = materialize_measured(
        _with_language(latest_ratings, films)
        .withColumn(
            "band", band_index("rating", views.compute_rating_quartiles(snapshots))
        )
        .groupBy("language_code")
        .agg(
            F.count("*").alias("films"),
            *[
                F.count_if(F.col("band") == index).alias(band)
                for index, band in enumerate(RATING_BANDS)
            ],
        ),
        **{band: F.coalesce(F.sum(band), F.lit(0)) for band in RATING_BANDS},
    )
    total_films = max(sum(band_totals.values()), 1)
    band_structs = [
        F.struct(
            F.lit(band).alias("rating_category"),
            F.col(band).alias("observed"),
            (F.col("films") * float(total) / total_films).alias("expected"),
        )
        for band, total in band_totals.items()
    ]
    cells = (
        contingency_table.select("language_code", F.inline(F.array(*band_structs)))
        .filter("expected > 0")
        .withColumn("cell_chi2", F.expr("pow(observed - expected, 2) / expected"))
    )
    return cells.withColumn("total_chi2", cells.agg(F.sum("cell_chi2")).scalar())
