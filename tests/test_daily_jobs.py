"""Test what the daily jobs write, reject and report. All films, documents and malformed files are synthetic."""

import datetime as dt
import http.client
import json
import math
import os
from pathlib import Path

import pytest

from marquee import schemas
from marquee.plans import bronze, dimensions, extract, silver
from marquee.sources.dataset import Dataset
from tests.support import assert_rows, day, snapshot_files, make_df, sql_rows


def record(movie_id, rating=5.0) -> dict:
    return {
        "id": movie_id,
        "title": "A",
        "vote_average": rating,
        "vote_count": 1,
        "popularity": 2.0,
    }


def make_ratings_df(spark, *ratings, votes=1):
    """Build bronze listings with one film per rating, each on a different run date."""
    rows = [
        (movie_id, "A", rating, votes, 1.0, day(movie_id + 1), 1, movie_id)
        for movie_id, rating in enumerate(ratings)
    ]
    return make_df(spark, rows, schemas.BRONZE_LISTINGS)


def documents(spark, **contents):
    rows = [
        (f"{name}.json", body if isinstance(body, str) else json.dumps(body))
        for name, body in contents.items()
    ]
    return make_df(spark, rows, "file_name string, content string")


def test_land_listings_writes_once_preserves_fields_and_reports_problems(spark, lake):
    first_results = [{"z": {"id": 9}, "id": 1, "vote_count": 3.0}, None]
    pages = [
        (1, 1, day(1), 1, 200, json.dumps({"results": first_results})),
        (2, 1, day(1), 2, 200, "{}"),
        (8, 1, day(1), 3, 200, '{"results": [ ]}'),
        (3, 1, day(1), 10, 200, '{"results": [{"id": 2}]}'),
        (9, 1, day(1), 10, 200, '{"results": [{"id": 8}]}'),
        (4, 1, day(1), 11, 500, None),
        (5, 1, day(1), 12, 200, "<html>"),
        (6, 2, day(1), 1, None, None),
        (7, 3, day(1), 1, 200, '{"results": null}'),
    ]
    assert (
        extract.land_listings(lake, make_df(spark, pages, schemas.LISTING_PAGES)) == 2
    )
    stored = {
        row.feed_id: json.dumps(json.loads(row.content))
        for row in lake.raw_listings.read().collect()
    }
    assert stored == {1: json.dumps([*first_results, {"id": 2}]), 2: "[]"}
    problems = [
        (1, "landed", 11, 500, None),
        (2, "landed", 1, None, None),
        (3, "failed", None, None, 1),
    ]
    assert_rows(lake.listing_problems.read().drop("run_date"), problems)

    before = snapshot_files(lake.root)
    retried = [*pages, (0, 2, day(1), 1, 200, '{"results": [{"id": 5}]}')]
    assert (
        extract.land_listings(lake, make_df(spark, retried, schemas.LISTING_PAGES)) == 0
    )
    assert snapshot_files(lake.root) == before


def test_only_pending_films_are_retried(spark, lake):
    films = make_df(spark, zip([1, 1, 2, None]), "movie_id long")
    assert (
        extract.fetch_details(
            lake,
            films,
            lambda movie_id: (200 if movie_id == 1 else 429, "first"),
            day(1),
        )
        == 1
    )
    assert_rows(lake.pending_films.read(), [(2, 1, 429, day(1))])
    assert (
        extract.fetch_details(
            lake, films, lambda movie_id: {2: (200, "second")}[movie_id], day(2)
        )
        == 1
    )
    landed = [("movie_1.json", "first"), ("movie_2.json", "second")]
    assert_rows(lake.raw_details.read().select("file_name", "content"), landed)


def test_truncated_response_leaves_only_that_film_pending(spark, lake):
    def fetch(movie_id):
        if movie_id == 3:
            raise http.client.IncompleteRead(b"{")
        return 200, "{}"

    assert (
        extract.fetch_details(
            lake, make_df(spark, zip(range(10)), "movie_id long"), fetch, day(1), 2
        )
        == 9
    )
    assert_rows(lake.pending_films.read(), [(3, 1, None, day(1))])


def test_valid_json_exceeding_parser_limits_is_rejected_as_too_large(spark, lake):
    nested_json = '{"id": 1, "x": %s}' % ("[" * 1100 + "]" * 1100)
    oversized = [
        nested_json,
        '{"x": "%s"}' % ("a" * 21_000_000),
        '{"x": %s}' % ("1" * 1200),
        '{"%s": "]"}' % ("k" * 60_000),
    ]
    files = documents(
        spark,
        **{
            f"movie_{index}": text
            for index, text in enumerate([*oversized, nested_json[:-1], "{}"])
        },
    )
    assert bronze.load_detail_files(lake, files, day(1)) == 1
    assert_rows(
        lake.rejected_details.read().select("name_id", "reason"),
        enumerate(["too_large"] * 4 + ["bad_json"]),
    )
    listing = make_df(
        spark,
        [(1, 1, "now_playing_20240101.json", f"[{nested_json}]")],
        schemas.LISTING_FILES,
    )
    assert_rows(
        bronze.validate_listing_files(listing).select("reason"), [("too_large",)]
    )
    with pytest.raises(Exception, match="past the limits"):
        extract.sightings(listing).collect()


def test_single_day_load_follows_feed_order_and_quarantines_invalid_files(
    lake, tmp_path
):
    contents = {
        "10": [record(1, 9.0)],
        "2": [record(1, 3.0), record(None)],
        "3": [record(4), {"id": 5}],
        "4": [],
    }
    for feed, records in contents.items():
        (tmp_path / "raw" / feed).mkdir(parents=True)
        (tmp_path / "raw" / feed / "now_playing_20240101.json").write_text(
            json.dumps(records)
        )
    (tmp_path / "raw/2/now_playing_20240102.json").write_text(json.dumps([record(6)]))
    raw_dir = str(tmp_path / "raw")

    assert [bronze.load_listing_files(lake, raw_dir, day(1)) for _ in range(2)] == [
        3,
        3,
    ]
    loaded = lake.bronze_listings.read().orderBy(*schemas.LOAD_ORDER).collect()
    assert [row.vote_average for row in loaded] == [3.0, 5.0, 9.0] * 2
    rejected = lake.rejected_listings.read().select(
        "feed_id", "reason", "first_bad", "content"
    )
    assert_rows(rejected, [(3, "bad_record", 2, json.dumps(contents["3"]))])
    with pytest.raises(FileNotFoundError):
        bronze.load_listing_files(lake, raw_dir, day(3))


def test_stages_without_input_write_nothing(spark, lake, tmp_path):
    missing_dir = str(tmp_path / "absent")
    assert (
        bronze.load_listing_files(lake, missing_dir)
        == bronze.load_detail_files(lake, missing_dir, day(1))
        == 0
    )
    assert silver.build_snapshots(lake, lake.bronze_listings.read()) == 0
    assert silver.build_details(lake, lake.bronze_movies.read()) == 0
    assert (
        dimensions.update_genres(lake, lake.bronze_movies.read(), lake.ledger.read())
        == 0
    )
    assert not os.path.exists(lake.root)


def test_bronze_skips_already_loaded_films_by_payload_id(spark, lake):
    first_batch = documents(
        spark,
        movie_1={"id": 1},
        movie_2={"id": 1},
        movie_3={},
        movie_4="[{}]",
        movie_x={"id": 9},
    )
    assert bronze.load_detail_files(lake, first_batch, day(1)) == 3
    before = snapshot_files(lake.root)
    assert bronze.load_detail_files(lake, first_batch, day(2)) == 0
    assert snapshot_files(lake.root) == before
    second_batch = documents(
        spark, movie_01_copy={"id": 7}, movie_5={"id": None}, movie_6={"id": 6}
    )
    assert bronze.load_detail_files(lake, second_batch, day(2)) == 1
    assert [
        row.movie_id for row in lake.bronze_movies.read().orderBy("load_seq").collect()
    ] == [1, 1, None, 6]
    rejected = [
        ("movie_4.json", 4, "not_object", "[{}]"),
        ("movie_x.json", None, "bad_name", '{"id": 9}'),
    ]
    assert_rows(lake.rejected_details.read(), rejected)


def test_rebuild_relabels_existing_rows_and_drops_stale_partitions(spark, lake):
    def read_labels():
        return [
            row.rating_category
            for row in lake.silver_snapshots.read().orderBy("movie_id").collect()
        ]

    silver.build_snapshots(
        lake, make_ratings_df(spark, 8.0, 6.0, math.nan, 7.0, 4.0, 9.0, 10.0)
    )
    assert read_labels() == [
        "Buena",
        "Regular",
        "Mala",
        "Regular",
        "Mala",
        "Excelente",
        "Excelente",
    ]
    silver.build_snapshots(lake, make_ratings_df(spark, 8.0, 6.0, None, 7.0, 4.0))
    assert read_labels() == ["Excelente", "Regular", "Mala", "Buena", "Mala"]


def test_silver_ignores_row_order_and_replayed_batches(spark, lake, odd_dir):
    listings = Dataset(spark, odd_dir)["bronze_listings"]
    replayed = listings.withColumn("batch_seq", listings.batch_seq + 10_000)
    silver.build_snapshots(lake, replayed.union(listings).repartition(7))
    assert_rows(lake.silver_snapshots.read(), sql_rows("silver_snapshots", odd_dir))


def test_equal_quartiles_and_vote_count_overflow_leave_silver_unchanged(spark, lake):
    silver.build_snapshots(lake, make_ratings_df(spark, 1.0, 2.0))
    before = snapshot_files(lake.root)
    with pytest.raises(silver.EqualQuartilesError):
        silver.build_snapshots(lake, make_ratings_df(spark, 5.0, 5.0, 5.0, 9.0))
    with pytest.raises(Exception, match="vote_count does not fit int"):
        silver.build_snapshots(lake, make_ratings_df(spark, 1.0, 2.0, votes=2**31))
    assert snapshot_files(lake.root) == before


def test_missing_detail_fields_get_defaults(spark, lake):
    bronze.load_detail_files(lake, documents(spark, movie_2={"id": 2}), day(1))
    silver.build_details(lake, lake.bronze_movies.read())
    defaults = (
        "Sin título",
        0,
        0,
        "unknown",
        "unknown",
        "unknown",
        dt.datetime(1900, 1, 1),
        [],
        "[]",
        False,
    )
    assert_rows(lake.silver_details.read(), [(2, *defaults)])
    assert [part.read_text() for part in Path(lake.ledger.path).glob("*.csv")] == [
        "movie_id\n2\n"
    ]


def test_runtime_overflow_fails_before_writing_ledger_or_details(spark, lake):
    bronze.load_detail_files(
        lake,
        documents(spark, movie_1={"id": 1}, movie_2={"id": 2, "runtime": 2**31}),
        day(1),
    )
    with pytest.raises(Exception, match="runtime does not fit int"):
        silver.build_details(lake, lake.bronze_movies.read())
    assert not lake.ledger.exists() and not lake.silver_details.exists()


def test_dimensions_from_csv_insert_only_new_codes(spark, lake, tmp_path):
    ledger, countries, languages = (
        tmp_path / name for name in ("ledger.csv", "countries.csv", "languages.csv")
    )
    ledger.write_text("movie_id\n1\n2\n3\n")
    countries.write_bytes(
        "iso2,country_common\r\nNA,Námia\r\nCI,Côte\r\n".encode("latin-1")
    )
    languages.write_text("ISO_code,Language\r\nna,Naese\r\n")
    first_film = {
        "id": 1,
        "origin_country": ["NA"],
        "original_language": "na",
        "genres": [{"id": 5, "name": "Drama"}],
    }
    later_film = first_film | {
        "id": 3,
        "origin_country": ["NA", "CI"],
        "genres": [{"id": 5, "name": "Renamed"}, {"id": 6}],
    }
    not_in_ledger = {"id": 4, "original_language": "xx"}
    for files in (
        {"movie_1": first_film, "movie_2": {"id": 2}},
        {"movie_3": later_film, "movie_4": not_in_ledger},
    ):
        bronze.load_detail_files(lake, documents(spark, **files), day(1))
        movies = lake.bronze_movies.read()
        dimensions.update_countries(lake, movies, str(ledger), str(countries))
        dimensions.update_languages(lake, movies, str(ledger), str(languages))
        dimensions.update_genres(lake, movies, str(ledger))
    assert_rows(
        lake.dim_countries.read(),
        [(1, "NA", "Námia"), (2, None, None), (3, "CI", "Côte")],
    )
    assert_rows(lake.dim_languages.read(), [(1, "na", "Naese"), (2, None, None)])
    assert_rows(lake.dim_genres.read(), [(5, "Drama")])
