"""Query tests on small synthetic datasets with hand-calculated results, covering ties, gaps and nulls."""

import math

import pytest

from marquee import catalog
from tests import odd_tables
from tests.support import assert_rows, day


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: catalog.queries()[query_name](
        spark, odd_tables.write(tmp_path, tables)
    )


def listed(
    film_id,
    day_number,
    rating=5.0,
    votes=1,
    popularity=1.0,
    title="A",
    load=1,
    position=None,
) -> tuple:
    """Build a bronze listing row for ``day_number``. Defaults to load 1 and a distinct position per film and day."""
    listing_date = None if day_number is None else day(day_number)
    return (
        film_id,
        title,
        rating,
        votes,
        popularity,
        listing_date,
        load,
        position or 1000 * (film_id or 0) + (day_number or 0),
    )


def make_listing_rows(days_by_film: dict[int, list[int]]) -> list[tuple]:
    return [
        listed(film_id, day_number)
        for film_id, day_numbers in days_by_film.items()
        for day_number in day_numbers
    ]


def make_movie_row(
    load_order,
    film_id,
    budget=None,
    runtime=None,
    genre_ids=(),
    language=None,
    release_date=None,
) -> tuple:
    genres = [{"id": genre_id, "name": "G"} for genre_id in genre_ids]
    return (
        load_order,
        film_id,
        "A",
        runtime,
        budget,
        genres,
        None,
        None,
        [],
        language,
        [],
        release_date,
        day(1),
    )


def test_survival_curve(run):
    rows = make_listing_rows(
        {
            1: [1, 3],
            2: [2, 3],
            3: [2, 2, 3],
            4: [8, 9],
            5: [2, 6],
            6: [4],
            7: [9],
            8: [5],
            None: [20],
        }
    )
    budgets = {
        1: 9_000_000,
        2: 5_000_000,
        3: 6_000_000,
        4: 7_000_000,
        5: 8_000_000,
        6: 4_999_999,
        7: 0,
    }
    movies = [
        *(
            make_movie_row(film_id, film_id, budget)
            for film_id, budget in budgets.items()
        ),
        make_movie_row(99, 6, 9_000_000),
    ]
    assert_rows(
        run("survival_curve", bronze_listings=rows, bronze_movies=movies),
        [
            ("high", 2, 4, 2, 1, 0.5),
            ("high", 5, 1, 1, 0, 0.0),
            ("low", 1, 1, 1, 0, 0.0),
            ("unknown", 1, 2, 1, 1, 0.5),
        ],
    )


def test_daily_top_films(run):
    rows = [listed(film_id, 1, popularity=3.0) for film_id in range(1, 12)]
    rows += [
        listed(11, 4, popularity=9.0, title=None),
        listed(2, 4, popularity=math.nan),
    ]
    rows += [
        listed(12, 4, popularity=0.0),
        listed(2, 4, popularity=99.0, load=2),
        listed(1, 5),
        listed(2, 5),
    ]
    assert_rows(
        run("daily_top_films", bronze_listings=rows),
        [
            *[
                (day(1), film_id, film_id, "A", 3.0, None, 1)
                for film_id in range(1, 11)
            ],
            (day(4), 1, 11, "Sin título", 9.0, 11, 1),
            (day(4), 2, 2, "A", 0.0, 2, 2),
            (day(4), 3, 12, "A", 0.0, None, 1),
            (day(5), 1, 1, "A", 1.0, None, 2),
            (day(5), 2, 2, "A", 1.0, 2, 3),
        ],
    )


def test_vote_anomalies(run):
    # Vote deltas are 2, 4, 100 and -32 for film 1; 20, 20 and 100 for film 2; -10 and -9 for film 3. Film 4 has none.
    votes_by_film = {
        1: [54, 56, 60, 160, 128],
        2: [10, 30, 50, 150],
        3: [50, 40, 31],
        4: [5, None, 900],
    }
    rows = [
        listed(
            film_id,
            day_number,
            rating=0.0 if day_number == 5 else day_number / 2,
            votes=vote_count,
        )
        for film_id, vote_counts in votes_by_film.items()
        for day_number, vote_count in enumerate(vote_counts, 1)
    ]
    assert_rows(
        run("vote_anomalies", bronze_listings=rows),
        [
            (1, day(4), "surge", 100, 3.0, 0.5),
            (1, day(5), "purge", -32, 3.0, None),
            (3, day(2), "purge", -10, -9.5, 0.5),
        ],
    )


def test_catalogue_cube(run):
    movies = [
        make_movie_row(1, 1, 10, 100, [7, 8, 7, None], "aa", "1999-12-31"),
        make_movie_row(2, 2, 0, 50, [], "aa", "2001-02-30"),
        make_movie_row(3, 1, 999, 999, [9], "bb", "2020-01-01"),
        make_movie_row(4, None, 5, 5),
    ]
    film_1_metrics = (1, 10, 100.0)
    film_2_metrics = (1, None, 50.0)
    combined_metrics = (2, 10, 75.0)
    per_language_rows = [
        (0, 1990, 7, *film_1_metrics),
        (0, 1990, 8, *film_1_metrics),
        (0, None, None, *film_2_metrics),
        (1, 1990, None, *film_1_metrics),
        (1, None, None, *film_2_metrics),
        (2, None, 7, *film_1_metrics),
        (2, None, 8, *film_1_metrics),
        (2, None, None, *film_2_metrics),
        (3, None, None, *combined_metrics),
    ]
    expected = [(grouping_id, "aa", *rest) for grouping_id, *rest in per_language_rows]
    expected += [
        (grouping_id + 4, None, *rest) for grouping_id, *rest in per_language_rows
    ]
    assert_rows(run("catalogue_cube", bronze_movies=movies), expected)


def test_filled_daily_series(run):
    rows = [
        listed(1, 1, None, 4, None),
        listed(1, 2, 6.0, None, 10.0),
        listed(1, 2, 9.0, 9, 9.0, load=2),
        listed(1, 4, math.nan, 0, math.nan),
        listed(1, 5, 0.0, 7, 4.0),
        listed(1, 6, None, None, None),
    ]
    assert_rows(
        run("filled_daily_series", bronze_listings=rows),
        [
            (1, day(1), True, None, 4, None),
            (1, day(2), True, 6.0, 4, 10.0),
            (1, day(3), False, 6.0, 4, 8.0),
            (1, day(4), True, 6.0, 0, 6.0),
            (1, day(5), True, 0.0, 7, 4.0),
            (1, day(6), True, 0.0, 7, None),
        ],
    )


def test_listing_spells(run):
    # Nothing was loaded on day 3, and the only row on day 6 has a null film ID.
    rows = make_listing_rows({1: [1, 2, 2, 4, 7, 8], 2: [5, 7], None: [6]})
    assert_rows(
        run("listing_spells", bronze_listings=rows),
        [
            (1, 1, day(1), day(4), 3, None),
            (1, 2, day(7), day(8), 2, 2),
            (2, 1, day(5), day(7), 2, None),
        ],
    )


def test_load_calendar_audit(run):
    loads = {
        1: (1, math.nan),
        2: (3, 5.0),
        3: (1, math.nan),
        4: (1, None),
        5: (None, 5.0),
        6: (3, 5.0),
    }
    rows = [
        listed(None, day_number, rating, load=load_id, position=1)
        for load_id, (day_number, rating) in loads.items()
    ]
    rows += [rows[2], listed(1, 3, load=6, position=2)]
    assert_rows(
        run("load_calendar_audit", bronze_listings=rows),
        [(day(1), 4, 3, 2, 1), (day(2), 0, 0, 0, 0), (day(3), 3, 2, 0, 0)],
    )


def test_feed_coverage(run):
    deliveries = [
        (1, 1, "[]"),
        (1, 3, "["),
        (1, 5, "[]"),
        (1, 6, "[]"),
        (2, 2, "[]"),
        (3, 5, "{}"),
        (4, 32, "[]"),
    ]
    files = [
        (i, feed_id, f"now_playing_202401{day_number:02}.json", payload)
        for i, (feed_id, day_number, payload) in enumerate(deliveries)
    ]
    assert_rows(
        run("feed_coverage", listing_files=files),
        [
            (1, day(1), day(6), 3, 1, 2, 3),
            (2, day(2), day(2), 1, 0, 4, 4),
            (3, day(5), None, 0, 1, 1, 2),
        ],
    )
