"""Test the maintenance job invariants: jobs are idempotent and earlier table versions stay readable."""

import pytest

from marquee import schemas, views
from marquee.maintenance import film_table, queries, storage
from marquee.maintenance.increments import (
    CurrentListing,
    LabelledHistory,
    RatingChanges,
)
from marquee.operators.keys import split_by_range
from marquee.sources.dataset import Dataset
from marquee.sources.versioned import VersionedTable
from tests.support import assert_rows, day, make_df, sql_rows


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.mark.parametrize(
    "kind, sql",
    [(CurrentListing, "current_listing_upsert"), (RatingChanges, "rating_changes")],
)
def test_applying_increments_is_idempotent(spark, data, tmp_path, kind, sql):
    first, second = split_by_range(data["bronze_listings"], "batch_seq", 2)
    for increment in (first, second, second, first):
        kind(spark, str(tmp_path)).apply(increment)
    assert_rows(kind(spark, str(tmp_path)).read(), sql_rows(sql, data.folder))


def test_upsert_writes_only_films_in_increment(spark, tmp_path):
    current = CurrentListing(spark, str(tmp_path))
    increments = [
        [
            (movie_id, "A", 5.0, 1, 1.0, day(batch), batch, movie_id)
            for movie_id in range(50 // batch**5)
        ]
        for batch in (1, 2)
    ]
    assert [
        current.apply(make_df(spark, rows, schemas.BRONZE_LISTINGS))
        for rows in increments
    ] == [50, 1]
    assert_rows(
        current.read().groupBy("first_date", "last_date").count(),
        [(day(1), day(1), 49), (day(1), day(2), 1)],
    )


def test_late_arriving_row_writes_only_itself_and_corrected_next_row(spark, tmp_path):
    def make_batch(batch, *rows):
        listings = [
            (1, "A", rating, 10, 1.0, day(day_number), batch, day_number)
            for day_number, rating in rows
        ]
        return make_df(spark, listings, schemas.BRONZE_LISTINGS)

    changes = RatingChanges(spark, str(tmp_path))
    changes.apply(make_batch(1, (1, 5.0), (41, 0.0), (70, 8.0)))
    assert changes.apply(make_batch(2, (40, 6.0), (41, 9.0))) == 2
    expected = [(day(1), None, None), (day(40), day(1), 1.0), (day(70), day(40), 2.0)]
    assert_rows(
        changes.read().select("run_date", "previous_date", "rating_change"), expected
    )
    assert [changes.apply(make_batch(3, (50, 7.5))) for _ in range(2)] == [2, 0]
    expected[2:] = [(day(50), day(40), 1.5), (day(70), day(50), 0.5)]
    assert_rows(
        changes.read().select("run_date", "previous_date", "rating_change"), expected
    )


def test_applying_change_feed_to_old_labels_yields_new_labels(spark, data, tmp_path):
    history = LabelledHistory(spark, str(tmp_path))
    listings = data["bronze_listings"]
    history.publish(split_by_range(listings, "batch_seq", 5)[0], version=1)
    history.publish(listings, version=2)

    def collect_labels(df, column):
        return {(row.movie_id, row.run_date): row[column] for row in df.collect()}

    old, new = (
        collect_labels(history.versions.read(version), "rating_category")
        for version in (1, 2)
    )
    changes = collect_labels(history.changes(2), "new_category")
    assert old | changes == new and not old.items() & changes.items()


def test_upsert_is_idempotent_and_backfill_preserves_existing_columns(
    spark, data, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), schemas.BRONZE_MOVIES)
    table.publish(views.films(data["bronze_movies"]))
    film_table.upsert_details(table, data["detail_files"])
    upserted = table.read().collect()
    film_table.upsert_details(table, data["detail_files"])
    backfilled = film_table.backfill_fields(
        table, data["detail_files"], data["detail_responses"]
    )
    assert_rows(backfilled.read().select(*table.schema.names), upserted)
    assert_rows(table.read(version=0), views.films(data["bronze_movies"]).collect())


def test_compaction_preserves_cleaned_history(data, tmp_path):
    compacted = storage.compact_listings(data["bronze_listings"], str(tmp_path))
    assert_rows(
        views.clean_history(compacted.read()),
        views.clean_history(data["bronze_listings"]).collect(),
    )


def test_compaction_writes_one_file_per_small_partition(spark, odd_dir):
    expected = [(*row, 1) for row in sql_rows("compacted_days", odd_dir)]
    assert_rows(queries.bronze_compaction(spark, odd_dir), expected)


def test_every_archived_file_is_restored_byte_for_byte(spark, data, tmp_path):
    files = storage.union_raw_files(data["listing_files"], data["detail_files"])
    archive = storage.RawArchive(spark, str(tmp_path / "archive"))
    assert [archive.add(files), archive.add(files)] == [files.count(), 0]
    assert len(list((tmp_path / "archive").glob("*.parquet"))) == 1
    assert archive.restore(str(tmp_path / "restored")) == files.count()
    for raw_path, content in files.collect():
        assert (tmp_path / "restored" / raw_path).read_bytes() == content.encode()
