"""Test the analytics that have no SQL equivalent against brute-force results and error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from marquee.analytics import monitoring, queries
from tests import brute_force
from tests.support import assert_rows, sql_rows


@pytest.fixture(params=["odd_dir", "supplied_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_similar_films_match_brute_force_top_k(spark, data_dir):
    columns = "movie_id, genre_ids, company_ids, countries, list_distinct([original_language])"
    feature_sets = {
        movie_id: {
            (feature_type, value)
            for feature_type, values in enumerate(feature_lists)
            for value in values
        }
        for movie_id, *feature_lists in sql_rows("films", data_dir, columns)
    }
    neighbors = defaultdict(list)
    for row in queries.comparable_films(spark, data_dir).collect():
        neighbors[row.movie_id].append(row[1:])
    brute_force.assert_top_k_matches(neighbors, feature_sets, partners=5)


def test_company_influence_matches_brute_force_pagerank(spark, data_dir):
    groups = [companies for (companies,) in sql_rows("films", data_dir, "company_ids")]
    assert_rows(
        queries.company_influence(spark, data_dir), brute_force.page_rank(groups)
    )


def test_approx_quartiles_rank_error_is_within_half_a_percent(spark, data_dir):
    values = defaultdict(list)
    for run_date, *measure_values in sql_rows(
        "listings", data_dir, "run_date, vote_average, popularity"
    ):
        for measure, value in zip(("vote_average", "popularity"), measure_values):
            if run_date and value is not None:
                values[f"{run_date:%Y-%m}", measure].append(value)
                values["all", measure].append(value)
    rows = queries.approx_quartiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, quartile) for key in values for quartile in (1, 2, 3)
    )
    for period, measure, quartile, value_count, estimate in rows:
        sample = np.array(values[period, measure])
        assert value_count == len(sample) and sample.min() <= estimate <= sample.max()
        assert (
            np.mean(sample < estimate) - 0.005
            <= quartile / 4
            <= np.mean(sample <= estimate) + 0.005
        )


def test_approx_distinct_films_is_within_tolerance_for_every_window(spark, data_dir):
    ids_by_date = defaultdict(list)
    for movie_id, run_date in sql_rows("listings", data_dir, "movie_id, run_date"):
        if movie_id is not None and run_date:
            ids_by_date[run_date].append(movie_id)
    rows = queries.approx_distinct_films(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (end, window_days) for end in ids_by_date for window_days in (1, 7, 28)
    )
    for end, window_days, row_count, estimate in rows:
        window_ids = [
            movie_id
            for run_date, ids in ids_by_date.items()
            if 0 <= (end - run_date).days < window_days
            for movie_id in ids
        ]
        assert row_count == len(window_ids) and estimate == pytest.approx(
            len(set(window_ids)), rel=0.05
        )


def test_large_sketches_have_bounded_size_and_ignore_duplicates_and_order(spark):
    listings = spark.range(200_000).selectExpr(
        "id * 7919 AS movie_id", "date_from_unix_date(int(id % 2)) AS run_date"
    )

    def collect_estimates(df):
        return sorted(
            monitoring.approx_rolling_film_counts(
                monitoring.daily_summaries(df), [1, 7]
            )
            .drop("row_count")
            .collect()
        )

    baseline = collect_estimates(listings)
    assert [row.films_estimate for row in baseline] == pytest.approx(
        [100_000] * 3 + [200_000], rel=0.03
    )
    assert collect_estimates(listings.union(listings).repartition(5)) == baseline
    assert all(
        len(row.films) < 140_000
        for row in monitoring.daily_summaries(listings).collect()
    )
