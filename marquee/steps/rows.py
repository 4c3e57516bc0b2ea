"""Steps that filter, join and deduplicate rows."""

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas, views
from marquee.operators.cleaning import nans_to_nulls
from marquee.operators.keys import null_safe_anti_join
from marquee.plans import bronze, dimensions, extract
from marquee.sources.dataset import Dataset


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop bronze listing rows with a null film ID or date."""
    return nans_to_nulls(
        views.filter_non_null_keys(Dataset(spark, data_dir)["bronze_listings"])
    )


def drop_null_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop bronze listing rows with a null or NaN in any column."""
    return Dataset(spark, data_dir)["bronze_listings"].dropna()


def fetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed films whose details are in neither bronze nor the landed files."""
    dataset = Dataset(spark, data_dir)
    return extract.fetch_worklist(
        dataset["listing_files"], dataset["bronze_movies"], dataset["detail_files"]
    )


def new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail files whose name does not match a film ID in bronze."""
    dataset = Dataset(spark, data_dir)
    files_with_ids = bronze.extract_detail_file_ids(dataset["detail_files"])
    return bronze.filter_new_detail_files(
        files_with_ids, dataset["bronze_movies"]
    ).select("file_name", "name_id")


def new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze film rows not yet loaded into silver, according to the ledger."""
    dataset = Dataset(spark, data_dir)
    return null_safe_anti_join(
        dataset["bronze_movies"].filter("movie_id IS NOT NULL"),
        dataset["movie_ledger"],
        ["movie_id"],
    )


def ledger_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi-join the bronze films with the ledger to get the rows eligible for the dimension tables."""
    dataset = Dataset(spark, data_dir)
    return dimensions.filter_by_ledger(
        dataset["bronze_movies"], dataset["movie_ledger"]
    ).select(*schemas.BRONZE_MOVIES.names)


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the names for each film's country codes."""
    dataset = Dataset(spark, data_dir)
    return dimensions.lookup_country_names(
        dataset["bronze_movies"], dataset["country_codes"]
    )


def language_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the name for each film's language code."""
    dataset = Dataset(spark, data_dir)
    return dimensions.lookup_language_names(
        dataset["bronze_movies"], dataset["language_codes"]
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct film IDs in the bronze listings."""
    return Dataset(spark, data_dir)["bronze_listings"].select("movie_id").distinct()


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct rows of ``country_lookup``, which are the input to the country dimension."""
    return country_lookup(spark, data_dir).distinct()


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bronze listings by film and date, keeping the first row loaded. No defaults are imputed."""
    return nans_to_nulls(
        views.deduplicate_listings(Dataset(spark, data_dir)["bronze_listings"])
    )


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct film IDs found in the ledger or in bronze."""
    dataset = Dataset(spark, data_dir)
    return (
        dataset["movie_ledger"]
        .union(dataset["bronze_movies"].select("movie_id").dropna())
        .distinct()
    )


def explode_keep_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each film row's country codes, emitting one row with a null code if it has none."""
    return dimensions.film_countries(Dataset(spark, data_dir)["bronze_movies"]).select(
        "load_seq", "origin_countries"
    )


def explode_drop_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each film row's genres, dropping nulls."""
    return dimensions.explode_genres(Dataset(spark, data_dir)["bronze_movies"]).select(
        "load_seq", "genre"
    )
