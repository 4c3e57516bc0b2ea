"""Steps that read and write tables. Steps that write use a new scratch location and read the result back."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marquee import schemas, views
from marquee.functions.json_values import cast_variant
from marquee.operators.keys import split_by_range
from marquee.operators.parsing import with_parsed_json
from marquee.plans import bronze, extract, silver
from marquee.plans.lake import Lake
from marquee.plans.queries import build_incremental_inputs
from marquee.runtime.workspace import new_folder_path
from marquee.sources import tables
from marquee.sources.dataset import Dataset
from marquee.sources.tables import Table
from marquee.sources.versioned import VersionedTable


def paged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's records in page order, up to the first failed page request."""
    listings = extract.assemble_listings(
        Dataset(spark, data_dir)["listing_pages"]
    ).filter("outcome = 'landed'")
    parsed_df = with_parsed_json(listings, "content", ArrayType(bronze.LISTING_RECORD))
    return parsed_df.select(*schemas.LISTING_KEY, F.posexplode("payload")).select(
        *schemas.LISTING_KEY,
        F.expr("pos + 1 AS place"),
        cast_variant("col.id", schemas.LONG).alias("movie_id"),
        cast_variant("col.title", schemas.STRING).alias("title"),
    )


def land_raw_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each logged listing to the raw layer once, as JSON, and return the record count per listing."""
    lake = Lake.scratch(spark)
    extract.land_listings(lake, Dataset(spark, data_dir)["listing_pages"])
    return lake.raw_listings.read().selectExpr(
        "feed_id", "file_name", "json_array_length(content) AS records"
    )


def land_raw_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first successful response for each requested film to the raw layer once."""
    lake = Lake.scratch(spark)
    responses = Dataset(spark, data_dir)["detail_responses"]
    extract.land_details(
        lake, extract.find_unlanded_films(lake, responses), responses, dt.date.today()
    )
    return lake.raw_details.read().select("movie_id", "file_name", "content")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze films after validating their stored types against the declared schema."""
    table = Table(
        spark, Dataset(spark, data_dir).path("bronze_movies"), schemas.BRONZE_MOVIES
    )
    table.check_types()
    return table.read()


def scan_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct film IDs in bronze and in a new lake's silver table, which is missing and reads as empty."""
    movies_table = Table(
        spark, Dataset(spark, data_dir).path("bronze_movies"), schemas.BRONZE_MOVIES
    )
    bronze_ids = movies_table.read().selectExpr("'bronze' AS layer", "movie_id")
    silver_ids = (
        Lake.scratch(spark)
        .silver_details.read()
        .selectExpr("'silver' AS layer", "movie_id")
    )
    return bronze_ids.union(silver_ids).distinct()


def snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the bronze listings in two batches. Late-arriving rows go to the partition for their own date."""
    lake = Lake.scratch(spark)
    for batch_df in split_by_range(
        Dataset(spark, data_dir)["bronze_listings"], "batch_seq", 2
    ):
        lake.bronze_listings.append(batch_df)
    return lake.bronze_listings.read()


def partitioned_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a partitioned copy of the bronze films, then fully overwrite it with its own first row per film."""
    table = VersionedTable(
        spark,
        new_folder_path(spark, "films_by_day"),
        schemas.BRONZE_MOVIES,
        ["load_date"],
    )
    table.publish(Dataset(spark, data_dir)["bronze_movies"])
    table.publish(views.films(table.read()))
    return table.read()


def merge_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bronze films with two insert-only merges on ``movie_id``. Updates to existing films are ignored."""
    path = new_folder_path(spark, "films")
    for movies in build_incremental_inputs(Dataset(spark, data_dir)["bronze_movies"]):
        tables.merge_insert(movies, path, ["movie_id"])
    return Table(spark, path, schemas.BRONZE_MOVIES).read()


def merge_insert_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same merges as ``merge_insert`` on cleaned rows, enforcing the declared silver schema."""
    path = new_folder_path(spark, "films")
    for movies in build_incremental_inputs(Dataset(spark, data_dir)["bronze_movies"]):
        tables.merge_insert(
            silver.clean_details(movies), path, ["movie_id"], schemas.SILVER_DETAILS
        )
    return Table(spark, path, schemas.SILVER_DETAILS).read()


def id_ledger_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all bronze film IDs to the CSV ledger and return the updated ledger."""
    dataset = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.ledger.append(dataset["movie_ledger"])
    silver.update_ledger(lake, dataset["bronze_movies"])
    return lake.ledger.read()
