"""Streaming ingestion of raw files and API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.json_values import cast_variant
from marquee.operators.calendar import days_around, distinct_days, date_filter
from marquee.operators.keys import first_per_key, null_safe_anti_join
from marquee.operators.parsing import with_parsed_json
from marquee.plans import bronze, extract, silver
from marquee.rules import DETAIL_DEFAULTS
from marquee.runtime.workspace import persisted, run_concurrently
from marquee.schemas import BOOLEAN, DATE, INT, LONG, STRING, struct
from marquee.sources.versioned import BatchTable
from marquee.streaming.job import StreamJob


class BronzeListings(StreamJob):
    """Load each listing file into bronze exactly once, and quarantine invalid files."""

    inputs = (schemas.LISTING_FILES,)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.bronze = BatchTable(
            spark, f"{path}/bronze", schemas.BRONZE_LISTINGS, ["run_date"]
        )
        self.accepted = BatchTable(
            spark, f"{path}/accepted", struct(file_id=LONG, run_date=DATE)
        )
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", schemas.REJECTED_LISTING_FILES
        )

    def prepare(self, files: DataFrame) -> DataFrame:
        return bronze.parse_listing_files(files)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(batch) as parsed:
            run_concurrently(
                self.spark,
                lambda: self.bronze.publish(
                    parsed.filter("ingest_seq IS NOT NULL"), batch_id
                ),
                lambda: self.accepted.publish(
                    parsed.filter("reason IS NULL AND coalesce(ingest_seq, 1) = 1"),
                    batch_id,
                ),
                lambda: self.quarantine.publish(
                    parsed.filter("reason IS NOT NULL"), batch_id
                ),
            )

    def read(self) -> DataFrame:
        """Return daily counts of accepted files, rejected files, ingested rows and distinct films."""
        file_counts = (
            self.accepted.read()
            .unionByName(
                self.quarantine.read().filter("run_date IS NOT NULL"),
                allowMissingColumns=True,
            )
            .groupBy("run_date")
            .agg(
                F.expr("count_if(reason IS NULL) AS accepted_files"),
                F.expr("count(reason) AS rejected_files"),
            )
        )
        row_counts = (
            self.bronze.read()
            .groupBy("run_date")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("movie_id").alias("films"),
            )
        )
        return file_counts.join(F.broadcast(row_counts), "run_date", "left").fillna(0)


class FilmDetails(StreamJob):
    """Store a cleaned row from each film's first valid response, and record invalid responses."""

    inputs = (schemas.DETAIL_RESPONSES,)
    members = struct(title=STRING, runtime=LONG, budget=LONG, homepage=STRING)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        key_schema = struct(movie_id=LONG, response_id=LONG)
        self.films = BatchTable(
            spark,
            f"{path}/films",
            struct(key_schema, self.members, available_on_platform=BOOLEAN),
        )
        self.unusable = BatchTable(
            spark,
            f"{path}/unusable",
            struct(key_schema, run_date=DATE, http_status=INT),
        )

    def prepare(self, responses: DataFrame) -> DataFrame:
        return with_parsed_json(responses, "body", self.members).select(
            *self.unusable.schema.names,
            F.expr("http_status <=> 200 AND payload IS NOT NULL AS usable"),
            *[
                cast_variant(f"payload.{field.name}", field.dataType).alias(field.name)
                for field in self.members
            ],
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        defaults = {name: DETAIL_DEFAULTS[name] for name in self.members.names}
        with persisted(batch) as responses:
            first_valid = first_per_key(
                responses.filter("usable"), ["movie_id"], ["response_id"]
            )
            new_films = null_safe_anti_join(
                first_valid, self.films.read(batch_id - 1), ["movie_id"]
            )
            invalid = null_safe_anti_join(
                responses.filter("NOT usable").distinct(),
                self.unusable.read(batch_id - 1),
                ["response_id"],
            )
            run_concurrently(
                self.spark,
                lambda: self.films.publish(
                    silver.with_platform_flag(new_films.fillna(defaults)), batch_id
                ),
                lambda: self.unusable.publish(invalid, batch_id),
            )

    def read(self) -> DataFrame:
        """Return one row per film."""
        return self.films.read()


class FetchMatching(StreamJob):
    """Join each film's listing dates to its successful responses from the same day or the next two days."""

    inputs = (
        schemas.LISTING_FILES,
        struct(response_id=LONG, movie_id=LONG, run_date=DATE, http_status=INT),
    )
    longest_wait = 2

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        # Buffer both sides of the join in one table. A null ``response_id`` marks a listing event.
        event_schema = struct(movie_id=LONG, response_id=LONG, batch_id=LONG, day=DATE)
        self.events = BatchTable(spark, f"{path}/events", event_schema, ["day"])
        pair_schema = struct(
            movie_id=LONG, listed_date=DATE, response_id=LONG, wait_days=INT
        )
        self.pairs = BatchTable(spark, f"{path}/pairs", pair_schema)

    def prepare(self, files: DataFrame, responses: DataFrame) -> DataFrame:
        response_events = responses.filter("http_status = 200").selectExpr(
            "movie_id", "run_date AS day", "response_id"
        )
        return response_events.union(
            extract.sightings(files).selectExpr("movie_id", "listed_date", "NULL")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with persisted(batch.distinct()) as incoming:
            day_filter = date_filter(
                "day", days_around(distinct_days(incoming, "day"), self.longest_wait)
            )
            new_events = null_safe_anti_join(
                incoming,
                self.events.read(batch_id - 1).filter(day_filter),
                incoming.columns,
            )
            self.events.publish(
                new_events.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                batch_id,
            )

        events = self.events.read(batch_id).filter(day_filter)
        listing_events = events.filter("response_id IS NULL")
        join_keys = ["movie_id", "listed_date"]
        pairs = (
            events.filter("response_id IS NOT NULL")
            .withColumn(
                "wait_days", F.explode(F.lit(list(range(self.longest_wait + 1))))
            )
            .withColumn("listed_date", F.date_sub("day", "wait_days"))
            .join(
                listing_events.selectExpr(
                    "movie_id", "day AS listed_date", "batch_id AS seen_in"
                ),
                join_keys,
            )
        )
        # Emit each pair only in the batch in which the later of its two events arrived.
        self.pairs.publish(
            pairs.filter(F.greatest("batch_id", "seen_in") == batch_id), batch_id
        )

    def read(self) -> DataFrame:
        """Return each matched pair once, regardless of which side arrived first."""
        return self.pairs.read()
