"""Predictive models of a film's run, trained on earlier dates and scored on later ones alongside the actuals."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import views
from marquee.models import features
from marquee.models.training import fit_and_score
from marquee.runtime.workspace import materialize_measured
from marquee.schemas import SNAPSHOT_KEY

FOURTH_WEEK = (21, 27)
SETTLING_DAYS = 14
REMAINING_RUN_DAYS = 28
FORECAST_DAYS = 7


def _clip(col_name: str, lower: float, upper: float) -> Column:
    value = F.col(col_name)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def _build_debut_features(history: DataFrame, *outcome_exprs: str) -> DataFrame:
    """Return ``first_date``, first-day features and ``days_observed`` since then for each film with a known debut.

    ``outcome_exprs`` are SQL aggregates over the film's rows. They can reference ``age``, the days since the debut.
    """
    age = F.col("day") - F.min("day").over(Window.partitionBy("movie_id"))
    per_film, date_bounds = materialize_measured(
        features.with_daily_features(history)
        .withColumn("age", age)
        .groupBy("movie_id")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            *[
                F.expr(f"max({name}) FILTER (WHERE age = 0) AS {name}")
                for name in features.DAILY_FEATURES
            ],
            *map(F.expr, outcome_exprs),
        ),
        earliest=F.min("first_date"),
        latest=F.max("last_date"),
    )
    days_observed = F.datediff(F.lit(date_bounds["latest"]), "first_date")
    return per_film.filter(F.col("first_date") > date_bounds["earliest"]).withColumn(
        "days_observed", days_observed
    )


def _split(
    samples: DataFrame, label: Column, train_before: dt.date, score_from: dt.date
) -> DataFrame:
    debut_date = F.col("first_date")
    return samples.withColumns(
        {
            "label": label,
            "train": debut_date < train_before,
            "score": debut_date >= score_from,
        }
    )


def long_run(
    history: DataFrame, films: DataFrame, train_before: dt.date, score_from: dt.date
) -> DataFrame:
    """Predict the probability that a film is listed in its fourth week, from first-day and film features."""
    start_offset, end_offset = FOURTH_WEEK
    debuts = _build_debut_features(
        history, f"bool_or(age BETWEEN {start_offset} AND {end_offset}) AS long_run"
    ).filter(f"days_observed >= {end_offset}")
    enriched = debuts.join(features.build_film_features(films), "movie_id", "left")
    samples = _split(
        enriched, F.col("long_run").cast("double"), train_before, score_from
    )
    scored = fit_and_score(
        samples,
        [*features.DAILY_FEATURES, *features.FILM_FEATURES],
        ["movie_id", "long_run"],
        binary=True,
    )
    return scored.withColumnRenamed("prediction", "probability")


def opening_popularity(
    history: DataFrame, films: DataFrame, score_from: dt.date
) -> DataFrame:
    """Predict first-day popularity from film features alone, training on debuts before ``score_from``."""
    debuts = _build_debut_features(
        history, "max(popularity) FILTER (WHERE age = 0) AS actual_popularity"
    )
    enriched = debuts.filter("actual_popularity > 0").join(
        features.build_film_features(films), "movie_id"
    )
    samples = _split(enriched, F.col("ln_popularity"), score_from, score_from)
    scored = fit_and_score(
        samples, features.FILM_FEATURES, ["movie_id", "actual_popularity"]
    )
    return scored.selectExpr(
        "movie_id", "actual_popularity", "exp(prediction) AS predicted_popularity"
    )


def settled_rating(
    history: DataFrame, films: DataFrame, train_before: dt.date, score_from: dt.date
) -> DataFrame:
    """Predict a film's rating two weeks after its debut, from first-day and film features."""
    debuts = _build_debut_features(
        history,
        "max(rating) FILTER (WHERE age = 0) AS first_rating",
        f"max(rating) FILTER (WHERE age = {SETTLING_DAYS}) AS settled_rating",
    )
    passthrough_cols = ["movie_id", "first_rating", "settled_rating"]
    enriched = debuts.dropna(subset=passthrough_cols).join(
        features.build_film_features(films), "movie_id", "left"
    )
    samples = _split(enriched, F.col("settled_rating"), train_before, score_from)
    scored = fit_and_score(
        samples, [*features.DAILY_FEATURES, *features.FILM_FEATURES], passthrough_cols
    )
    return scored.select(
        *passthrough_cols, _clip("prediction", 0.0, 10.0).alias("predicted_rating")
    )


def remaining_run(history: DataFrame, movies: DataFrame, today: dt.date) -> DataFrame:
    """Predict days listed out of the next 28 for each film listed ``today``, using point-in-time features.

    Training uses only rows whose 28-day horizon has fully elapsed, so ongoing runs do not yield censored labels.
    """
    horizon = dt.timedelta(REMAINING_RUN_DAYS)
    run_date = F.col("run_date")
    known_films = views.films(movies.filter(F.col("load_date") <= today))
    samples = (
        features.with_history_features(
            features.with_daily_features(history.filter(run_date <= today + horizon))
        )
        .withColumn(
            "actual_days",
            features.aggregate_days_ahead(F.count("*"), 1, REMAINING_RUN_DAYS),
        )
        .withColumns(
            {
                "label": F.col("actual_days"),
                "train": run_date <= today - horizon,
                "score": run_date == today,
            }
        )
        .join(features.build_film_features(known_films), "movie_id", "left")
    )
    passthrough_cols = ["movie_id", "days_so_far", "actual_days"]
    scored = fit_and_score(
        samples,
        [*features.DAILY_FEATURES, *features.HISTORY_FEATURES, *features.FILM_FEATURES],
        passthrough_cols,
    )
    predicted_days = _clip("prediction", 0.0, float(REMAINING_RUN_DAYS)).alias(
        "predicted_days"
    )
    return scored.fillna({"prediction": REMAINING_RUN_DAYS / 2}).select(
        *passthrough_cols, predicted_days
    )


def popularity_forecast(history: DataFrame, score_from: dt.date) -> DataFrame:
    """Forecast popularity one week ahead for each row from ``score_from`` on, using the film's history to date.

    The label is the change in log popularity. Without training data, the forecast falls back to no change.
    """
    run_date = F.col("run_date")
    samples = (
        features.with_history_features(
            features.with_daily_features(history.filter("popularity > 0"))
        )
        .withColumn(
            "actual_popularity",
            features.aggregate_days_ahead(
                F.max("popularity"), FORECAST_DAYS, FORECAST_DAYS
            ),
        )
        .withColumns(
            {
                "label": F.ln("actual_popularity") - F.col("ln_popularity"),
                "train": run_date < score_from - dt.timedelta(FORECAST_DAYS),
                "score": run_date >= score_from,
            }
        )
    )
    passthrough_cols = [*SNAPSHOT_KEY, "actual_popularity"]
    scored = fit_and_score(
        samples,
        ["ln_popularity", *features.HISTORY_FEATURES],
        [*passthrough_cols, "popularity"],
    )
    return scored.selectExpr(
        *passthrough_cols,
        "popularity * exp(coalesce(prediction, 0)) AS predicted_popularity",
    )
