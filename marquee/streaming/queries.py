"""Queries that replay a directory of input tables through each streaming job, restarting it between batches."""

from pyspark.sql import DataFrame, SparkSession

from marquee import views
from marquee.operators.keys import split_by_range
from marquee.runtime.workspace import new_folder_path
from marquee.sources.dataset import Dataset
from marquee.streaming import activity, ingest, listings
from marquee.streaming.job import replay

DELIVERIES = 3


def _split_bronze_listings(data: Dataset) -> list[DataFrame]:
    return split_by_range(data["bronze_listings"], "batch_seq", DELIVERIES)


def _split_listing_files(data: Dataset) -> list[DataFrame]:
    return split_by_range(data["listing_files"], "file_id", DELIVERIES)


def _split_detail_responses(data: Dataset) -> list[DataFrame]:
    return split_by_range(data["detail_responses"], "response_id", DELIVERIES)


def stream_bronze_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest listing files as they arrive, and count files, rows and films per day."""
    return replay(
        ingest.BronzeListings(spark, new_folder_path(spark, "stream")),
        _split_listing_files(Dataset(spark, data_dir)),
    )


def stream_details_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean each film's first valid response as it arrives."""
    return replay(
        ingest.FilmDetails(spark, new_folder_path(spark, "stream")),
        _split_detail_responses(Dataset(spark, data_dir)),
    )


def stream_fetch_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the listing and response streams to measure the delay in fetching film details."""
    data = Dataset(spark, data_dir)
    return replay(
        ingest.FetchMatching(spark, new_folder_path(spark, "stream")),
        _split_listing_files(data),
        _split_detail_responses(data),
    )


def stream_snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the first row per film and day exactly once."""
    return replay(
        listings.FirstSnapshots(spark, new_folder_path(spark, "stream")),
        _split_bronze_listings(Dataset(spark, data_dir)),
    )


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows by lateness, and count them per day and route."""
    return replay(
        listings.LateRouting(spark, new_folder_path(spark, "stream")),
        _split_bronze_listings(Dataset(spark, data_dir)),
    )


def stream_vote_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once when a film first reaches 100, 1,000 or 10,000 votes."""
    return replay(
        listings.VoteMilestones(spark, new_folder_path(spark, "stream")),
        _split_bronze_listings(Dataset(spark, data_dir)),
    )


def stream_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly rating and popularity metrics per film."""
    return replay(
        activity.WeeklyActivity(spark, new_folder_path(spark, "stream")),
        _split_bronze_listings(Dataset(spark, data_dir)),
    )


def stream_genre_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily metrics per genre by joining the listing stream to the static films table."""
    data = Dataset(spark, data_dir)
    job = activity.GenreActivity(
        spark, new_folder_path(spark, "stream"), views.films(data["bronze_movies"])
    )
    return replay(job, _split_bronze_listings(data))


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain rolling 1-, 7- and 28-day row counts and approximate distinct film counts as loads arrive."""
    return replay(
        activity.DailyVolume(spark, new_folder_path(spark, "stream")),
        _split_bronze_listings(Dataset(spark, data_dir)),
    )


def stream_listing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each film's listings into runs, merging two runs when a late row closes the gap."""
    return replay(
        activity.ListingRuns(spark, new_folder_path(spark, "stream")),
        _split_bronze_listings(Dataset(spark, data_dir)),
    )
