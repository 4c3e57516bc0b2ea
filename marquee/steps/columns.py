"""Steps that select, impute, cast and derive columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas, views
from marquee.functions import arrays, dates, file_names, text
from marquee.operators import cleaning
from marquee.plans import bronze, dimensions
from marquee.rules import DETAIL_DEFAULTS, PLATFORMS, SNAPSHOT_DEFAULTS, UNKNOWN
from marquee.sources.dataset import Dataset


def _select_film_columns(dataset: Dataset, **derived_columns: Column) -> DataFrame:
    return dataset["bronze_movies"].select(
        "load_seq", *[column.alias(name) for name, column in derived_columns.items()]
    )


def _parse_listing_records(dataset: Dataset) -> DataFrame:
    return bronze.parse_listing_files(dataset["listing_files"]).filter(
        "ingest_seq IS NOT NULL"
    )


def project_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five required fields of each listing record. A file with a missing field yields no rows."""
    return (
        _parse_listing_records(Dataset(spark, data_dir))
        .select(*schemas.BRONZE_LISTINGS.names)
        .drop("run_date")
    )


def project_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eleven fields of each film document, with null for a field that is missing or has the wrong type."""
    files_with_ids = bronze.extract_detail_file_ids(
        Dataset(spark, data_dir)["detail_files"]
    )
    valid_df, _ = bronze.split_detail_files(bronze.parse_detail_files(files_with_ids))
    return valid_df


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the bronze film columns that are also in the silver schema."""
    movies = Dataset(spark, data_dir)["bronze_movies"]
    return movies.select(
        *[name for name in schemas.SILVER_DETAILS.names if name in movies.columns]
    )


def stamp_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing record with its source file's date, formatted as a partition value."""
    records = _parse_listing_records(Dataset(spark, data_dir))
    return records.select(
        *schemas.LOAD_ORDER, "movie_id", dates.format_iso_date("run_date").alias("date")
    )


def impute_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls and NaNs in the bronze listings with the silver defaults."""
    return Dataset(spark, data_dir)["bronze_listings"].fillna(SNAPSHOT_DEFAULTS)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the bronze listings' vote counts and run dates to their silver types. Fails on 32-bit overflow."""
    listings = Dataset(spark, data_dir)["bronze_listings"].select(
        *schemas.LOAD_ORDER, "vote_count", "run_date"
    )
    return cleaning.cast_columns(
        listings, {"vote_count": schemas.INT, "run_date": schemas.STRING}
    )


def enforce_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the bronze films to the silver schema, limited to the columns that need no other transformation."""
    target_schema = schemas.SILVER_DETAILS[
        : schemas.SILVER_DETAILS.names.index("release_date")
    ]
    return cleaning.enforce_schema(
        Dataset(spark, data_dir)["bronze_movies"], target_schema
    )


def id_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the film ID from the name of each landed file."""
    files = Dataset(spark, data_dir)["detail_files"]
    return files.select(
        "file_name", file_names.detail_file_id("file_name").alias("name_id")
    )


def format_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the raw file name and partition value from each logged page's run date."""
    return Dataset(spark, data_dir)["listing_pages"].select(
        "response_id",
        file_names.listing_file_name("run_date").alias("file_name"),
        dates.format_iso_date("run_date").alias("date"),
    )


def blank_to_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film row's homepage, defaulting to 'unknown' if it is null or empty."""
    return _select_film_columns(
        Dataset(spark, data_dir), homepage=text.default_if_empty("homepage", UNKNOWN)
    )


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each film row's release date. Nulls get the default date; unparseable values become null."""
    date_string = F.coalesce("release_date", F.lit(DETAIL_DEFAULTS["release_date"]))
    return _select_film_columns(
        Dataset(spark, data_dir),
        release_date=dates.parse_iso_date(date_string).cast("timestamp_ntz"),
    )


def keyword_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag film rows whose homepage contains the name of a streaming platform."""
    return _select_film_columns(
        Dataset(spark, data_dir),
        available_on_platform=text.contains_any("homepage", PLATFORMS),
    )


def quartile_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a rating category to each film and date."""
    history = views.clean_history(Dataset(spark, data_dir)["bronze_listings"])
    return views.with_rating_category(
        history.select(*schemas.SNAPSHOT_KEY, "vote_average")
    )


def array_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three array fields of each film document. Missing, null or non-array values become empty arrays."""
    return project_lenient(spark, data_dir).select(
        "file_name", "genres", "origin_countries", "production_companies"
    )


def array_pluck_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each film row's genre IDs, preserving their order."""
    return _select_film_columns(
        Dataset(spark, data_dir), genre_ids=arrays.pluck("genres", "id")
    )


def array_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each film row's country codes to the string format stored in silver."""
    return _select_film_columns(
        Dataset(spark, data_dir),
        origin_countries=arrays.format_quoted_list("origin_countries"),
    )


def struct_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each film row's genres into ID and name columns, with one row per genre."""
    genres = dimensions.explode_genres(Dataset(spark, data_dir)["bronze_movies"])
    return genres.select("load_seq", "genre_id", "genre_name")
