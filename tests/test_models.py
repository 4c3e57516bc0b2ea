"""Test the models for prediction coverage, accuracy on held-out days, and leakage of future data."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee import views
from marquee.models import explanations, predictions, queries
from marquee.operators import linear
from marquee.runtime import workspace
from marquee.sources.dataset import Dataset
from tests.support import assert_rows, day, sql_rows


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.fixture(params=["odd_dir", "supplied_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.mark.parametrize(
    "query, cases, allowed",
    [
        (queries.predict_long_run, "long_run_cases", "probability BETWEEN 0 AND 1"),
        (
            queries.predict_opening_popularity,
            "opening_cases",
            "predicted_popularity > 0",
        ),
        (
            queries.predict_settled_rating,
            "settled_rating_cases",
            "predicted_rating BETWEEN 0 AND 10",
        ),
        (
            queries.predict_remaining_run,
            "remaining_run_cases",
            "predicted_days BETWEEN 0 AND 28",
        ),
        (queries.forecast_popularity, "forecast_cases", "predicted_popularity > 0"),
    ],
)
def test_every_scoring_row_gets_a_prediction_in_range(
    spark, data_dir, query, cases, allowed
):
    result = query(spark, data_dir)
    expected = [row[1:] for row in sql_rows(cases, data_dir) if row[0] == "score"]
    assert_rows(result.where(allowed).drop(result.columns[-1]), expected)


def test_long_run_classifier_meets_auc_threshold_and_beats_base_rate(spark, large_dir):
    scored = queries.predict_long_run(spark, large_dir).toPandas()
    positives = scored.probability[scored.long_run].values
    negatives = scored.probability[~scored.long_run].values
    assert np.mean(positives[:, None] > negatives) >= 0.70
    base_rate = np.mean(
        [
            long_run
            for split, _, long_run in sql_rows("long_run_cases", large_dir)
            if split == "train"
        ]
    )
    assert rmse(scored.probability - scored.long_run) < rmse(
        base_rate - scored.long_run
    )


def test_opening_popularity_beats_training_mean_baseline(spark, large_dir):
    scored = np.log(queries.predict_opening_popularity(spark, large_dir).toPandas())
    mean = np.mean(
        [
            np.log(value)
            for split, _, value in sql_rows("opening_cases", large_dir)
            if split == "train"
        ]
    )
    assert rmse(scored.predicted_popularity - scored.actual_popularity) <= 0.95 * rmse(
        mean - scored.actual_popularity
    )


def test_settled_rating_beats_first_rating_baseline(spark, large_dir):
    scored = queries.predict_settled_rating(spark, large_dir).toPandas()
    baseline_rmse = rmse(scored.first_rating - scored.settled_rating)
    assert rmse(scored.predicted_rating - scored.settled_rating) <= 0.8 * baseline_rmse


def test_remaining_run_beats_mean_baseline(spark, large_dir):
    scored = queries.predict_remaining_run(spark, large_dir).toPandas()
    assert rmse(
        scored.predicted_days - scored.actual_days
    ) <= 0.92 * scored.actual_days.std(ddof=0)


def test_popularity_forecast_beats_last_value_baseline(spark, large_dir):
    history = views.clean_history(Dataset(spark, large_dir)["bronze_listings"])
    scored = queries.forecast_popularity(spark, large_dir).join(
        history, ["movie_id", "run_date"]
    )
    error_exprs = [
        f"avg(abs(ln({column} / actual_popularity)))"
        for column in ("predicted_popularity", "popularity")
    ]
    forecast_error, baseline_error = scored.selectExpr(*error_exprs).first()
    assert forecast_error <= 0.85 * baseline_error


def test_remaining_run_does_not_leak_future_data(odd):
    history = views.clean_history(odd["bronze_listings"])
    movies = odd["bronze_movies"]
    as_of = day(32)
    as_of_inputs = history.where(F.col("run_date") <= as_of), movies.where(
        F.col("load_date") <= as_of
    )
    expected = (
        predictions.remaining_run(*as_of_inputs, as_of).drop("actual_days").collect()
    )
    assert len({row.predicted_days for row in expected}) > 1
    assert_rows(
        predictions.remaining_run(history, movies, as_of).drop("actual_days"), expected
    )


def test_popularity_forecast_does_not_leak_future_data(odd):
    history = views.clean_history(odd["bronze_listings"])
    as_of_filter = F.col("run_date") <= day(33)
    expected = (
        predictions.popularity_forecast(history.where(as_of_filter), day(32))
        .drop("actual_popularity")
        .collect()
    )
    assert expected
    assert_rows(
        predictions.popularity_forecast(history, day(32))
        .where(as_of_filter)
        .drop("actual_popularity"),
        expected,
    )


def test_probability_is_null_without_training_data(odd):
    history = views.clean_history(odd["bronze_listings"])
    films = views.films(odd["bronze_movies"])
    start = dt.date(2000, 1, 1)
    assert {
        row.probability
        for row in predictions.long_run(history, films, start, start).collect()
    } == {None}


@pytest.mark.parametrize("folder", ["odd_dir", "large_dir"])
def test_segments_are_compact_and_stable(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points = {
        movie_id: features
        for movie_id, *features in sql_rows("segment_features", data_dir)
    }
    rows = queries.film_segments(spark, data_dir).collect()
    assert sorted(row.movie_id for row in rows) == sorted(points)
    raw = np.array([points[row.movie_id] for row in rows])
    labels = np.array([row.segment for row in rows])
    scaled = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(6)])
    assert (
        np.mean(
            np.square(scaled[:, None] - centroids).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.95
    )
    assert np.square(scaled - centroids[labels]).sum() <= 0.42 * np.square(scaled).sum()


def test_single_film_forms_one_segment(odd):
    history = views.clean_history(odd["bronze_listings"]).where("movie_id = 7")
    assert_rows(explanations.cluster_films(history), [(7, history.count(), 0)])


def test_tenure_regression_matches_dense_least_squares(spark, data_dir):
    samples = np.array(sql_rows("tenure_cases", data_dir), dtype=float)
    design, target = samples[:, :-1], samples[:, -1]
    coefficients, (rss,), *_ = np.linalg.lstsq(design, target)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * rss / (len(samples) - 5)
    )
    names = ["intercept", "ln_budget", "ln_runtime", "coproduction", "platform"]
    expected = zip(
        names, coefficients.tolist(), std_errors.tolist(), [len(samples)] * 5
    )
    assert_rows(queries.tenure_drivers(spark, data_dir), expected)


def test_rating_effects_match_dense_ridge_regression(spark, data_dir):
    samples = sql_rows("rated_levels", data_dir)
    levels = sorted({level for _, film_levels in samples for level in film_levels})
    design = np.array(
        [[level in film_levels for level in levels] for _, film_levels in samples],
        dtype=float,
    )
    ratings = np.array([rating for rating, _ in samples])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(levels)),
        design.T @ (ratings - ratings.mean()),
    )
    expected = [
        (*level, int(film_count), float(ratings.mean() + effect))
        for level, film_count, effect in zip(levels, design.sum(axis=0), effects)
    ]
    assert_rows(
        queries.adjusted_rating_effects(spark, data_dir), expected, tolerance=1e-8
    )


def test_rating_effects_avoid_broadcast_when_levels_span_all_blocks(
    spark, monkeypatch, capsys
):
    films = spark.range(200).selectExpr(
        "id AS movie_id",
        "'en' AS original_language",
        "array(named_struct('id', id % 2)) AS genres",
        "array(named_struct('id', id % 2)) AS production_companies",
    )
    history = spark.range(200).selectExpr(
        "id AS movie_id",
        "DATE '2024-01-01' AS run_date",
        "4D + 4 * (id % 2) AS vote_average",
        "1 AS vote_count",
        "1D AS popularity",
    )
    materialize = linear.materialize_measured
    monkeypatch.setattr(
        linear,
        "materialize_measured",
        lambda df, **metrics: df.explain() or materialize(df, **metrics),
    )
    monkeypatch.setattr(workspace, "TASK_ROWS", 100)
    # Each genre shares its 100 films with one company. They are rated 2 from the mean, and the ridge penalty is 10.
    effect = 100 * 2 / (2 * 100 + 10)
    level_rows = [("0", 100, 6 - effect), ("1", 100, 6 + effect)]
    expected = [
        ("language", "en", 200, 6.0),
        *[(factor, *row) for factor in ("genre", "company") for row in level_rows],
    ]
    assert_rows(explanations.rating_effects(history, films), expected)
    plans = capsys.readouterr().out
    assert plans.count("Join") > 0 and plans.count("Broadcast") == 0
