"""Table locations under the data lake root."""

import datetime as dt
import json
import uuid

from pyspark.sql import SparkSession

from marquee import schemas
from marquee.runtime import filesystem
from marquee.runtime.workspace import new_folder_path
from marquee.sources.csv_files import ledger_table
from marquee.sources.markers import MarkerStore
from marquee.sources.tables import Table
from marquee.sources.versioned import RewritableTable, VersionedTable


class Lake:
    """The raw, bronze, silver, quarantine and report tables of a data lake."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        by_day, by_reason = ["run_date"], ["reason"]

        self.raw_listings = Table(
            spark, f"{root}/raw/listings", schemas.RAW_LISTINGS, by_day, format="json"
        )
        self.raw_details = Table(
            spark, f"{root}/raw/details", schemas.RAW_DETAILS, by_day
        )

        self.bronze_listings = RewritableTable(
            spark, f"{root}/bronze/listings", schemas.BRONZE_LISTINGS, by_day
        )
        self.bronze_movies = RewritableTable(
            spark, f"{root}/bronze/movies", schemas.BRONZE_MOVIES_WITH_SOURCE
        )
        # Load markers: the max batch_seq of each listing load, and the raw partition sizes at each detail load.
        self.listing_loads = MarkerStore(spark, f"{root}/reports/listing_loads")
        self.detail_loads = MarkerStore(spark, f"{root}/reports/detail_loads")

        self.silver_snapshots = VersionedTable(
            spark, f"{root}/silver/snapshots", schemas.SILVER_SNAPSHOTS, ["date"]
        )
        self.silver_details = RewritableTable(
            spark, f"{root}/silver/details", schemas.SILVER_DETAILS
        )
        self.ledger = ledger_table(spark, f"{root}/silver/ledger")
        self.dim_countries = Table(
            spark, f"{root}/silver/dim_countries", schemas.DIM_COUNTRIES
        )
        self.dim_languages = Table(
            spark, f"{root}/silver/dim_languages", schemas.DIM_LANGUAGES
        )
        self.dim_genres = Table(spark, f"{root}/silver/dim_genres", schemas.DIM_GENRES)

        self.rejected_listings = Table(
            spark,
            f"{root}/quarantine/listings",
            schemas.REJECTED_LISTING_FILES,
            by_reason,
        )
        self.rejected_details = Table(
            spark,
            f"{root}/quarantine/details",
            schemas.REJECTED_DETAIL_FILES,
            by_reason,
        )
        self.listing_problems = Table(
            spark, f"{root}/reports/listing_problems", schemas.LISTING_PROBLEMS, by_day
        )
        self.pending_films = Table(
            spark, f"{root}/reports/pending_films", schemas.PENDING_FILMS, by_day
        )
        self.stage_log = Table(
            spark, f"{root}/reports/stages", schemas.STAGE_LOG, format="json"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared directory."""
        return cls(spark, new_folder_path(spark, "lake"))

    def log_stage(
        self,
        run_date: dt.date,
        stage: str,
        row_count: int | None = None,
        error: str | None = None,
    ) -> None:
        """Append a stage's outcome to ``stage_log``. Runs no Spark job, so it still works when jobs are failing."""
        entry = {
            "run_date": run_date.isoformat(),
            "stage": stage,
            "outcome": "completed" if error is None else "failed",
            "rows_written": row_count,
            "error": error,
            "finished_at": dt.datetime.now(dt.UTC).isoformat(),
        }
        path = f"{self.stage_log.path}/{run_date}-{stage}-{uuid.uuid4().hex[:12]}.json"
        filesystem.create_file(self.spark, path, json.dumps(entry) + "\n")
