"""Entry points that run each model on a directory of input tables and set the train/score split dates."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee import views
from marquee.models import explanations, predictions
from marquee.sources.dataset import Dataset

TRAIN_BEFORE = dt.date(2024, 1, 1)


def _load_history_and_films(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    return views.clean_history(dataset["bronze_listings"]), views.films(
        dataset["bronze_movies"]
    )


def predict_long_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, as of a film's first day, the probability that it is still listed in its fourth week."""
    history, films = _load_history_and_films(Dataset(spark, data_dir))
    return predictions.long_run(
        history, films, TRAIN_BEFORE, score_from=dt.date(2024, 2, 1)
    )


def predict_opening_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a film's first-day popularity from its details alone."""
    history, films = _load_history_and_films(Dataset(spark, data_dir))
    return predictions.opening_popularity(history, films, score_from=TRAIN_BEFORE)


def predict_settled_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, as of a film's first day, its rating two weeks later."""
    history, films = _load_history_and_films(Dataset(spark, data_dir))
    return predictions.settled_rating(
        history, films, TRAIN_BEFORE, score_from=dt.date(2024, 1, 15)
    )


def predict_remaining_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days listed out of the next 28 for each film listed on the scoring date."""
    dataset = Dataset(spark, data_dir)
    history = views.clean_history(dataset["bronze_listings"])
    return predictions.remaining_run(
        history, dataset["bronze_movies"], today=dt.date(2024, 2, 1)
    )


def forecast_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each listed film's popularity one week ahead."""
    history = views.clean_history(Dataset(spark, data_dir)["bronze_listings"])
    return predictions.popularity_forecast(history, score_from=dt.date(2024, 3, 1))


def film_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster films into six segments by run length, popularity, votes and rating."""
    return explanations.cluster_films(
        views.clean_history(Dataset(spark, data_dir)["bronze_listings"])
    )


def tenure_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how budget, runtime, co-production and platform affiliation are associated with run length."""
    dataset = Dataset(spark, data_dir)
    return explanations.tenure_regression(
        views.showings(dataset["bronze_listings"]),
        views.films(dataset["bronze_movies"]),
    )


def adjusted_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating of each language, genre and company, adjusted for its mix of films."""
    return explanations.rating_effects(
        *_load_history_and_films(Dataset(spark, data_dir))
    )
