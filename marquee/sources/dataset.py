"""Read input tables stored as ``<name>.parquet`` in a directory, or as bronze tables under a lake root."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.runtime import filesystem
from marquee.sources.tables import Table
from marquee.sources.versioned import RewritableTable

INPUT_TABLES = {
    "listing_pages": schemas.LISTING_PAGES,
    "detail_responses": schemas.DETAIL_RESPONSES,
    "listing_files": schemas.LISTING_FILES,
    "detail_files": schemas.DETAIL_FILES,
    "bronze_listings": schemas.BRONZE_LISTINGS,
    "bronze_movies": schemas.BRONZE_MOVIES,
    "movie_ledger": schemas.LEDGER,
    "country_codes": schemas.COUNTRY_CODES,
    "language_codes": schemas.LANGUAGE_CODES,
}

# Paths, relative to the lake root, of the input tables that the daily run writes.
STORE_FOLDERS = {"bronze_listings": "bronze/listings", "bronze_movies": "bronze/movies"}


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables with their declared schemas. Tables in ``optional`` are read as empty if missing."""

    spark: SparkSession
    folder: str
    optional: Collection[str] = ()

    def __getitem__(self, name: str) -> DataFrame:
        schema = INPUT_TABLES[name]
        if name in self.optional:
            return Table(self.spark, self.path(name), schema).read()
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def path(self, name: str) -> str:
        """Return a table's path, which may be a single file or a directory."""
        if name in STORE_FOLDERS and filesystem.exists(
            self.spark, f"{self.folder}/bronze"
        ):
            table = RewritableTable(
                self.spark, f"{self.folder}/{STORE_FOLDERS[name]}", INPUT_TABLES[name]
            )
            if table.exists():
                return table.folder()
        return f"{self.folder}/{name}.parquet"
