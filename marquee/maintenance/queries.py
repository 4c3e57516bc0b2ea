"""Maintenance jobs that read a directory of input tables, write new tables and return the stored results."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas, views
from marquee.maintenance import film_table, storage
from marquee.maintenance.increments import (
    CurrentListing,
    LabelledHistory,
    RatingChanges,
)
from marquee.operators.keys import split_by_range
from marquee.runtime.workspace import finer_splits, new_folder_path
from marquee.sources.dataset import Dataset
from marquee.sources.versioned import VersionedTable

NUM_INCREMENTS = 3

# Version 1 of the rating history covers the batches before this date's first load.
RELABEL_DAY = dt.date(2024, 3, 1)


def _apply_in_increments(
    table: CurrentListing | RatingChanges, listings: DataFrame
) -> DataFrame:
    with finer_splits(listings.sparkSession, NUM_INCREMENTS):
        for increment in split_by_range(listings, "batch_seq", NUM_INCREMENTS):
            table.apply(increment)
    return table.read()


def current_listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert and return each film's latest rating, votes and popularity."""
    table = CurrentListing(spark, new_folder_path(spark, "current_listing"))
    return _apply_in_increments(table, Dataset(spark, data_dir)["bronze_listings"])


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's day-to-day change in rating and votes, correcting for late-arriving data."""
    table = RatingChanges(spark, new_folder_path(spark, "rating_changes"))
    return _apply_in_increments(table, Dataset(spark, data_dir)["bronze_listings"])


def rating_relabels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two versions of the rating history and return the rows added or relabelled in the second."""
    listings = Dataset(spark, data_dir)["bronze_listings"]
    cutoff_batch = (
        listings.filter(F.col("run_date") >= RELABEL_DAY)
        .agg(F.min("batch_seq"))
        .first()[0]
    )
    history = LabelledHistory(spark, new_folder_path(spark, "labelled_history"))
    is_before_cutoff = (
        F.lit(True) if cutoff_batch is None else F.col("batch_seq") < cutoff_batch
    )
    history.publish(listings.filter(is_before_cutoff), version=1)
    with finer_splits(spark, NUM_INCREMENTS):
        history.publish(listings.filter(~is_before_cutoff), version=2)
    return history.changes(version=2)


def _create_film_table(dataset: Dataset) -> VersionedTable:
    table = VersionedTable(
        dataset.spark, new_folder_path(dataset.spark, "films"), schemas.BRONZE_MOVIES
    )
    table.publish(views.films(dataset["bronze_movies"]))
    return table


def details_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newer raw documents into the film table and report the action taken for each film."""
    dataset = Dataset(spark, data_dir)
    table = _create_film_table(dataset)
    before = table.read()
    film_table.upsert_details(table, dataset["detail_files"])
    return film_table.diff_film_versions(before, table.read())


def details_field_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill revenue and tagline in the film table from the retained raw documents."""
    dataset = Dataset(spark, data_dir)
    files = dataset["detail_files"]
    responses = dataset["detail_responses"]
    extended_table = film_table.backfill_fields(
        _create_film_table(dataset), files, responses
    )
    return extended_table.read().select(
        "movie_id", "origin", "revenue", "tagline", "return_ratio"
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze, removing duplicates appended by reruns, and report daily counts before and after."""
    listings = Dataset(spark, data_dir)["bronze_listings"]
    compacted = storage.compact_listings(listings, new_folder_path(spark, "compacted"))
    return storage.compaction_report(listings, compacted.read())


def raw_file_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all raw files and return each file's size and digest as read back from the archive."""
    dataset = Dataset(spark, data_dir)
    archive = storage.RawArchive(spark, new_folder_path(spark, "archive"))
    archive.add(
        storage.union_raw_files(dataset["listing_files"], dataset["detail_files"])
    )
    return archive.manifest()
