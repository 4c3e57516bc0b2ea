"""Daily job entry points. Each reads a directory of input tables, writes to a new lake and returns the output."""

import datetime as dt
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.file_names import listing_file_date, listing_file_name
from marquee.operators.calendar import distinct_days
from marquee.plans import bronze, dimensions, extract, silver
from marquee.plans.lake import Lake
from marquee.plans.refresh import StageError, refresh
from marquee.plans.services import LoggedService
from marquee.runtime.workspace import materialize, new_folder_path, run_concurrently
from marquee.schemas import INT, LISTING_KEY, LONG, STRING, struct
from marquee.sources.csv_files import read_csv, write_csv
from marquee.sources.dataset import Dataset
from marquee.sources.tables import Table, merge_insert

# Incremental jobs run twice: first on the films loaded before this date, then on all films.
SECOND_RUN_DATE = dt.date(2024, 1, 1)

FILM_COUNTRIES = struct(movie_id=LONG, country_code=STRING, load_seq=LONG, merge_no=INT)


class SimulatedFailure(Exception):
    """A failure injected into a job to test recovery."""


def build_incremental_inputs(movies: DataFrame) -> list[DataFrame]:
    """Return the bronze inputs for the first and second runs of an incremental job."""
    return [movies.filter(F.col("load_date") < SECOND_RUN_DATE), movies]


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land one raw listing per feed and day; report whether each already existed, failed or landed."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    join_keys = list(LISTING_KEY)
    pages = data["listing_pages"]
    files = data["listing_files"].select(
        "feed_id", listing_file_date("file_name").alias("run_date")
    )
    extract.land_listings(lake, pages.join(files, join_keys, "left_anti"))
    outcomes = [
        pages.select(*join_keys)
        .distinct()
        .join(files, join_keys, "left_semi")
        .withColumn("outcome", F.lit("exists")),
        lake.listing_problems.read().filter("outcome = 'failed'"),
        extract.with_listed_ids(lake.raw_listings.read()).withColumn(
            "outcome", F.lit("landed")
        ),
    ]
    listings = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), outcomes
    )
    return listings.select(
        *join_keys,
        listing_file_name("run_date").alias("file_name"),
        "outcome",
        "page_count",
        "movie_ids",
    )


def extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the document of each listed film not yet loaded or landed; report unsuccessful ones as pending."""
    data = Dataset(
        spark, data_dir, optional=("listing_files", "bronze_movies", "detail_files")
    )
    lake = Lake.scratch(spark)
    worklist = materialize(
        extract.fetch_worklist(
            data["listing_files"], data["bronze_movies"], data["detail_files"]
        )
    )
    extract.land_details(lake, worklist, data["detail_responses"], dt.date.today())
    landed = lake.raw_details.read().selectExpr(
        "movie_id", "'landed' AS outcome", "failed_tries", "content AS body"
    )
    pending = lake.pending_films.read().selectExpr(
        "movie_id", "'pending' AS outcome", "failed_tries", "NULL AS body"
    )
    return worklist.join(landed.unionByName(pending), "movie_id")


def bronze_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw listing files into a date-partitioned bronze history."""
    lake = Lake.scratch(spark)
    bronze.load_listing_files(lake, Dataset(spark, data_dir)["listing_files"])
    return lake.bronze_listings.read()


def bronze_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw film documents into the existing bronze films; return the inserted rows."""
    data = Dataset(spark, data_dir, optional=("bronze_movies", "detail_files"))
    lake = Lake.scratch(spark)
    data["bronze_movies"].write.parquet(lake.bronze_movies.path)
    bronze.load_detail_files(lake, data["detail_files"], dt.date.today())
    return (
        lake.bronze_movies.read()
        .filter("file_name IS NOT NULL")
        .select("file_name", *schemas.FILM_DETAILS.names)
    )


def silver_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the listing history and label each rating by its quartile."""
    lake = Lake.scratch(spark)
    silver.build_snapshots(lake, Dataset(spark, data_dir)["bronze_listings"])
    return lake.silver_snapshots.read()


def silver_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich the bronze films in two incremental runs."""
    lake = Lake.scratch(spark)
    for movies in build_incremental_inputs(Dataset(spark, data_dir)["bronze_movies"]):
        silver.build_details(lake, movies)
    return lake.silver_details.read()


def silver_details_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: inject a failure between the ledger and silver writes, restart, and compare the two tables."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    lake.ledger.append(data["movie_ledger"])

    def inject_failure() -> None:
        raise SimulatedFailure

    with suppress(SimulatedFailure):
        silver.build_details(lake, data["bronze_movies"], between_writes=inject_failure)
    silver.build_details(Lake(spark, lake.root), data["bronze_movies"])
    return (
        lake.ledger.read()
        .join(data["movie_ledger"].withColumn("known", F.lit(True)), "movie_id", "left")
        .join(
            lake.silver_details.read().groupBy("movie_id").count(), "movie_id", "left"
        )
        .selectExpr(
            "movie_id", "known IS NULL AS added", "coalesce(count, 0) AS silver_rows"
        )
    )


def dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension in two incremental runs."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    for movies in build_incremental_inputs(data["bronze_movies"]):
        dimensions.update_countries(
            lake, movies, data["movie_ledger"], data["country_codes"]
        )
    return lake.dim_countries.read()


def dim_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the language dimension in two incremental runs."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    for movies in build_incremental_inputs(data["bronze_movies"]):
        dimensions.update_languages(
            lake, movies, data["movie_ledger"], data["language_codes"]
        )
    return lake.dim_languages.read()


def dim_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre dimension in two incremental runs."""
    data = Dataset(spark, data_dir)
    lake = Lake.scratch(spark)
    for movies in build_incremental_inputs(data["bronze_movies"]):
        dimensions.update_genres(lake, movies, data["movie_ledger"])
    return lake.dim_genres.read()


def _prepare_refresh_from_logs(data: Dataset) -> tuple[partial, list[dt.date]]:
    """Return :func:`refresh` bound to a new lake and the request logs, along with the dates the logs cover."""
    run_refresh = partial(
        refresh,
        data.spark,
        new_folder_path(data.spark, "lake"),
        service=LoggedService(data["listing_pages"], data["detail_responses"]),
        country_codes=data["country_codes"],
        language_codes=data["language_codes"],
    )
    return run_refresh, distinct_days(data["listing_pages"], "run_date")


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages for every logged date; return the silver history joined to each film's details."""
    run_refresh, run_dates = _prepare_refresh_from_logs(Dataset(spark, data_dir))
    lake = run_refresh(run_dates)
    snapshots = lake.silver_snapshots.read().select(
        "movie_id",
        "date",
        "title",
        "vote_average",
        "vote_count",
        "popularity",
        "rating_category",
    )
    details = lake.silver_details.read().select(
        "movie_id", "runtime", "original_language", "available_on_platform"
    )
    return snapshots.join(details, "movie_id", "left")


def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery: fail the last day's run after bronze, resume it, replay it, and return row and key counts."""
    run_refresh, run_dates = _prepare_refresh_from_logs(Dataset(spark, data_dir))

    def fail_after_bronze(run_date: dt.date, stage: str) -> None:
        if run_date == run_dates[-1] and stage.startswith("silver"):
            raise SimulatedFailure

    try:
        run_refresh(run_dates, before_stage=fail_after_bronze)
    except StageError as error:
        if not isinstance(error.__cause__, SimulatedFailure):
            raise
    run_refresh(run_dates[-1:])
    lake = run_refresh(run_dates[-1:])
    table_keys = {
        "silver_snapshots": "movie_id",
        "silver_details": "movie_id",
        "ledger": "movie_id",
        "dim_countries": "origin_countries",
        "dim_languages": "original_language",
        "dim_genres": "genre_id",
    }
    counts = [
        getattr(lake, name)
        .read()
        .selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {key}) AS key_count",
        )
        for name, key in table_keys.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both lookup tables as Latin-1 CSV and read them back."""
    data = Dataset(spark, data_dir)
    output_dir = new_folder_path(spark, "lookups")

    def round_trip(lookup: str) -> DataFrame:
        codes = data[f"{lookup}_codes"]
        write_csv(codes, f"{output_dir}/{lookup}")
        reloaded = read_csv(spark, f"{output_dir}/{lookup}", codes.schema)
        return reloaded.toDF("code", "label").select(F.lit(lookup).alias("lookup"), "*")

    countries, languages = run_concurrently(
        spark, partial(round_trip, "country"), partial(round_trip, "language")
    )
    return countries.unionByName(languages)


def merge_insert_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a complete film-to-country table by merging on its composite key. The third merge is a replay."""
    movies = Dataset(spark, data_dir)["bronze_movies"]
    path = new_folder_path(spark, "film_countries")
    for merge_no, batch in enumerate(
        [*build_incremental_inputs(movies), movies], start=1
    ):
        pairs = dimensions.film_countries(batch).withColumnRenamed(
            "origin_countries", "country_code"
        )
        merge_insert(
            pairs.withColumn("merge_no", F.lit(merge_no)),
            path,
            ["movie_id", "country_code"],
            FILM_COUNTRIES,
        )
    return Table(spark, path, FILM_COUNTRIES).read()
