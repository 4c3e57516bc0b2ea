"""Incrementally maintained tables derived from the listing history.

An increment contains the bronze rows loaded since the previous one. It may include late-arriving rows and
duplicates, and applying it is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import views
from marquee.functions.numbers import band_label
from marquee.operators.calendar import distinct_days, date_filter
from marquee.operators.keys import first_per_key
from marquee.rules import RATING_BANDS, SNAPSHOT_DEFAULTS
from marquee.runtime.workspace import materialize, run_concurrently
from marquee.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LOAD_ORDER,
    LONG,
    SNAPSHOT,
    SNAPSHOT_KEY,
    STRING,
    struct,
)
from marquee.sources.versioned import BatchTable, KeyedTable, VersionedTable

CURRENT_LISTING_SCHEMA = struct(
    movie_id=LONG,
    first_date=DATE,
    last_date=DATE,
    title=STRING,
    vote_average=DOUBLE,
    vote_count=LONG,
    popularity=DOUBLE,
)
RATING_SCHEMA = struct(
    movie_id=LONG, run_date=DATE, vote_average=DOUBLE, vote_count=LONG
)
RATING_CHANGES_SCHEMA = struct(
    RATING_SCHEMA,
    previous_date=DATE,
    rating_change=DOUBLE,
    vote_change=LONG,
    votes_per_day=DOUBLE,
)
RELABELS_SCHEMA = struct(
    movie_id=LONG,
    run_date=DATE,
    vote_average=DOUBLE,
    old_category=STRING,
    new_category=STRING,
)


def _merge_film_spans(spans: DataFrame) -> DataFrame:
    """Merge each film's date ranges, keeping the earliest date and the first-loaded values of the latest date."""
    values = F.struct(*spans.drop("movie_id", "first_date").columns)
    latest = F.min_by(values, F.struct(-F.unix_date("last_date"), *LOAD_ORDER))
    merged = spans.groupBy("movie_id").agg(
        F.min("first_date").alias("first_date"), latest.alias("latest")
    )
    return merged.select("movie_id", "first_date", "latest.*")


class CurrentListing:
    """Current-state table of each film's first and last listing dates and its latest values."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            struct(CURRENT_LISTING_SCHEMA, batch_seq=LONG, ingest_seq=LONG),
            key="movie_id",
        )

    def apply(self, increment: DataFrame) -> int:
        """Upsert only the films in the increment and return their count.

        Stored rows retain their load order, so they take precedence over duplicates loaded later.
        """
        incoming = views.filter_non_null_keys(increment).fillna(SNAPSHOT_DEFAULTS)
        spans = incoming.withColumns(
            {"first_date": F.col("run_date"), "last_date": F.col("run_date")}
        )
        updates = materialize(_merge_film_spans(spans.drop("run_date")))
        return self.table.publish(
            _merge_film_spans(self.table.read_for(updates).unionByName(updates))
        )

    def read(self) -> DataFrame:
        """Return one row per film."""
        return self.table.read().select(*CURRENT_LISTING_SCHEMA.names)


class RatingChanges:
    """Append-only table of each film's change in rating and votes since its previous rated day.

    An increment appends its new rows, plus a correction for each stored row whose predecessor arrived late.
    Nothing is rewritten, so write volume does not grow with the history. Unrated rows are hidden from
    readers but still stored, because later copies must be deduplicated against them.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = struct(RATING_CHANGES_SCHEMA, rated=BOOLEAN, is_correction=BOOLEAN)
        self.table = BatchTable(spark, path, schema, ["is_correction"], rebalance=False)

    def apply(self, increment: DataFrame) -> int:
        """Append the increment's new rows and any resulting corrections. Return the number of rows written."""
        existing = self.table.read().filter("NOT is_correction")
        existing_on_dates = existing.filter(
            date_filter("run_date", distinct_days(increment, "run_date"))
        )
        new_rows = views.clean_history(increment).join(
            existing_on_dates, list(SNAPSHOT_KEY), "left_anti"
        )
        existing_for_films = existing.filter("rated").join(
            increment.select("movie_id").distinct(), "movie_id", "left_semi"
        )
        timeline = new_rows.selectExpr(
            *RATING_SCHEMA.names, "false AS is_correction"
        ).union(existing_for_films.selectExpr(*RATING_SCHEMA.names, "true"))
        film_window = Window.partitionBy("movie_id", "rated").orderBy("run_date")
        deltas = timeline.withColumn(
            "rated", F.expr("vote_average > 0 AND vote_count > 0")
        ).withColumns(
            {
                "follows_arrival": ~F.lag("is_correction").over(film_window),
                "previous_date": F.lag("run_date").over(film_window),
                "rating_change": F.col("vote_average")
                - F.lag("vote_average").over(film_window),
                "vote_change": F.try_subtract(
                    "vote_count", F.lag("vote_count").over(film_window)
                ),
            }
        )
        rows_to_append = deltas.filter("NOT is_correction OR follows_arrival")
        votes_per_day = F.expr("vote_change / datediff(run_date, previous_date)")
        return self.table.publish(
            rows_to_append.withColumn("votes_per_day", votes_per_day)
        )

    def read(self) -> DataFrame:
        """Return one row per film and rated day, preferring the correction with the latest ``previous_date``."""
        rated_rows = self.table.read().filter("rated")
        corrections = rated_rows.filter("is_correction")
        uncorrected = rated_rows.filter("NOT is_correction").join(
            corrections, list(SNAPSHOT_KEY), "left_anti"
        )
        latest_corrections = first_per_key(
            corrections, SNAPSHOT_KEY, [F.desc("previous_date")]
        )
        return uncorrected.unionByName(latest_corrections).select(
            *RATING_CHANGES_SCHEMA.names
        )


class LabelledHistory:
    """Versioned rating history with a change feed of the labels added or changed in each version."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedTable(
            spark, f"{path}/history", struct(SNAPSHOT, rating_category=STRING)
        )
        self.feed = BatchTable(
            spark, f"{path}/changes", struct(RELABELS_SCHEMA, to_version=INT)
        )

    def publish(self, increment: DataFrame, version: int) -> None:
        """Build ``version`` from the previous version and an increment. Rerun to recover from an interruption.

        Existing rows retain their old label, so the change feed does not need to diff the two versions.
        The first version has no change feed.
        """
        previous = self.versions.read(version - 1).withColumnRenamed(
            "rating_category", "old_category"
        )
        existing_on_dates = previous.filter(
            date_filter("run_date", distinct_days(increment, "run_date"))
        )
        new_rows = materialize(
            views.clean_history(increment).join(
                existing_on_dates, list(SNAPSHOT_KEY), "left_anti"
            )
        )
        history = previous.unionByName(new_rows, allowMissingColumns=True)
        label = band_label(
            "vote_average", views.compute_rating_quartiles(history), RATING_BANDS
        )
        history = history.withColumns(
            {
                "rating_category": label,
                "new_category": label,
                "to_version": F.lit(version),
            }
        )
        writes = [lambda: self.versions.publish(history, version)]
        if self.versions.folders(version - 1):
            writes.append(
                lambda: self.feed.publish(
                    history.filter("old_category IS DISTINCT FROM new_category"),
                    version,
                )
            )
        run_concurrently(history.sparkSession, *writes)

    def changes(self, version: int) -> DataFrame:
        """Return the rows added or relabelled between the previous version and ``version``."""
        return (
            self.feed.read()
            .filter(F.col("to_version") == version)
            .select(*RELABELS_SCHEMA.names)
        )
