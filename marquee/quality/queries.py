"""Profiling and audit queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas, views
from marquee.operators import profiling
from marquee.operators.cleaning import nans_to_nulls
from marquee.operators.quantiles import QUARTILES, exact_quantiles
from marquee.plans import bronze, silver
from marquee.plans.lake import Lake
from marquee.quality import freshness, integrity, loads, payloads, profiles
from marquee.runtime.workspace import run_concurrently
from marquee.sources.dataset import Dataset


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the bronze tables: data types, missing values, duplicates and the listing date range."""
    dataset = Dataset(spark, data_dir)
    return profiles.bronze_profile(dataset["bronze_listings"], dataset["bronze_movies"])


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from all of bronze, and count its rows per rating band and per platform flag."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    run_concurrently(
        spark,
        lambda: silver.build_snapshots(lake, dataset["bronze_listings"]),
        lambda: silver.build_details(lake, dataset["bronze_movies"]),
    )
    return profiles.silver_profile(lake)


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze film rows with missing values, along with the affected column names."""
    incomplete = profiling.rows_with_missing(
        Dataset(spark, data_dir)["bronze_movies"], schemas.FILM_DETAILS.names
    )
    return incomplete.select("load_seq", "movie_id", "title", "missing_columns")


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate ``(movie_id, run_date)`` keys in the bronze history."""
    return profiling.duplicate_groups(
        Dataset(spark, data_dir)["bronze_listings"], schemas.SNAPSHOT_KEY
    )


def head_tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five rows of the bronze history in load order."""
    head = head_rows(spark, data_dir).select(F.lit("head").alias("side"), "*")
    return head.union(tail_rows(spark, data_dir).select(F.lit("tail"), "*"))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the bronze history in load order."""
    return nans_to_nulls(
        profiling.head(Dataset(spark, data_dir)["bronze_listings"], schemas.LOAD_ORDER)
    )


def tail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five rows of the bronze history in load order."""
    return nans_to_nulls(
        profiling.tail(Dataset(spark, data_dir)["bronze_listings"], schemas.LOAD_ORDER)
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and missing value count for each column of the bronze history."""
    return profiling.null_profile(Dataset(spark, data_dir)["bronze_listings"])


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze history rows that duplicate an earlier row, ignoring load metadata."""
    return profiling.duplicate_count(
        Dataset(spark, data_dir)["bronze_listings"], schemas.SNAPSHOT.names
    )


def duplicate_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze film rows that duplicate an earlier ``movie_id``."""
    return profiling.duplicate_count(
        Dataset(spark, data_dir)["bronze_movies"], ["movie_id"]
    )


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest ``run_date`` in the bronze history."""
    listings = Dataset(spark, data_dir)["bronze_listings"]
    return profiling.value_range(listings, "run_date").toDF("first_date", "last_date")


def category_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily ratings in each rating band."""
    ratings = views.clean_history(Dataset(spark, data_dir)["bronze_listings"]).select(
        "vote_average"
    )
    return profiling.value_counts(
        views.with_rating_category(ratings), "rating_category"
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count film rows by streaming platform availability."""
    movies = Dataset(spark, data_dir)["bronze_movies"].filter("movie_id IS NOT NULL")
    return profiling.value_counts(
        silver.with_platform_flag(movies), "available_on_platform"
    )


def exact_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of rating, vote count and popularity over the cleaned history."""
    measures = ["vote_average", "vote_count", "popularity"]
    unpivoted = views.clean_history(
        Dataset(spark, data_dir)["bronze_listings"]
    ).unpivot([], measures, "measure", "value")
    quartiles = exact_quantiles(unpivoted, "value", QUARTILES, group=["measure"])
    measures_df = spark.tvf.explode(F.lit(measures)).toDF("measure")
    return measures_df.join(F.broadcast(quartiles), "measure", "left").fillna(
        {"row_count": 0}
    )


def listing_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine listing files that fail bronze validation and return their rejection reasons."""
    lake = Lake.scratch(spark)
    validated = bronze.validate_listing_files(Dataset(spark, data_dir)["listing_files"])
    bronze.quarantine_listing_files(lake, validated)
    return lake.rejected_listings.read().drop("content", "run_date")


def skip_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine film detail files that cannot be loaded and return their rejection reasons."""
    lake = Lake.scratch(spark)
    files_with_ids = bronze.extract_detail_file_ids(
        Dataset(spark, data_dir)["detail_files"]
    )
    _, rejected = bronze.split_detail_files(bronze.parse_detail_files(files_with_ids))
    lake.rejected_details.insert_new(rejected, ["file_name"])
    return lake.rejected_details.read().drop("content")


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find film IDs and codes that have no match in a related table."""
    dataset = Dataset(spark, data_dir)
    table_names = (
        "bronze_listings",
        "bronze_movies",
        "movie_ledger",
        "country_codes",
        "language_codes",
    )
    return integrity.find_violations(*[dataset[name] for name in table_names])


def load_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, late and replayed loads per calendar day, including days with no loads."""
    return loads.load_calendar(Dataset(spark, data_dir)["bronze_listings"])


def snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize conflicts between duplicate film snapshots for each day."""
    return loads.snapshot_conflicts(Dataset(spark, data_dir)["bronze_listings"])


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's days with a loadable, rejected or missing file, and compute its longest outage."""
    return freshness.feed_coverage(Dataset(spark, data_dir)["listing_files"])


def details_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per debut week, the lag between a film's first listing and its details reaching bronze."""
    dataset = Dataset(spark, data_dir)
    return freshness.details_lag(
        views.showings(dataset["bronze_listings"]), dataset["bronze_movies"]
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count request outcomes per endpoint and day."""
    dataset = Dataset(spark, data_dir)
    return payloads.fetch_health(dataset["listing_pages"], dataset["detail_responses"])


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in the raw payloads, with the dates they were first and last seen."""
    dataset = Dataset(spark, data_dir)
    return payloads.schema_drift(dataset["listing_files"], dataset["detail_responses"])
