"""Streaming aggregates that are updated by late-arriving rows. Batches may arrive in any order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming import StreamingQuery

from marquee import views
from marquee.analytics import monitoring
from marquee.functions.arrays import sorted_distinct
from marquee.functions.dates import week_start
from marquee.functions.numbers import positive_or_null
from marquee.operators.calendar import date_filter
from marquee.operators.cleaning import nans_to_nulls
from marquee.runtime.workspace import materialize, persisted, setting, run_concurrently
from marquee.schemas import BINARY, DATE, DOUBLE, LOAD_ORDER, LONG, SNAPSHOT_KEY, struct
from marquee.sources.versioned import (
    BatchTable,
    KeyedTable,
    PartitionTable,
    VersionedTable,
)
from marquee.streaming.job import StreamJob


def _merge_aggregates(
    existing: DataFrame, updates: DataFrame, keys: list[str], **agg_funcs: str
) -> DataFrame:
    """Merge a batch into existing aggregates, summing each metric unless ``agg_funcs`` overrides the function."""
    agg_exprs = [
        F.expr(f"{agg_funcs.get(name, 'sum')}({name}) AS {name}")
        for name in existing.drop(*keys).columns
    ]
    return (
        existing.unionByName(updates.select(*existing.columns))
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


class WeeklyActivity(StreamJob):
    """Aggregate listing count, mean popularity and min/max rating per film and week, ignoring redelivered rows."""

    inputs = (
        struct(
            movie_id=LONG,
            run_date=DATE,
            vote_average=DOUBLE,
            vote_count=LONG,
            popularity=DOUBLE,
            batch_seq=LONG,
            ingest_seq=LONG,
        ),
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        metrics_schema = struct(
            movie_id=LONG,
            week_start=DATE,
            sightings=LONG,
            popularity_sum=DOUBLE,
            popularity_count=LONG,
            min_rating=DOUBLE,
            max_rating=DOUBLE,
            max_votes=LONG,
        )
        self.figures = PartitionTable(
            spark, f"{path}/figures", metrics_schema, ["week_start"]
        )
        seen_keys_schema = struct(batch_seq=LONG, ingest_seq=LONG, week_start=DATE)
        self.counted = BatchTable(
            spark, f"{path}/counted", seen_keys_schema, ["week_start"], rebalance=False
        )

    def prepare(self, listings: DataFrame) -> DataFrame:
        cleaned = nans_to_nulls(
            views.filter_non_null_keys(listings).select(*self.inputs[0].names)
        )
        return cleaned.withColumn("week_start", week_start("run_date")).drop("run_date")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        weeks, min_seq, max_seq = batch.agg(
            F.collect_set("week_start"), F.min("batch_seq"), F.max("batch_seq")
        ).first()
        week_filter = date_filter("week_start", weeks)
        seen_keys = self.counted.read(batch_id - 1).filter(
            week_filter & F.col("batch_seq").between(min_seq, max_seq)
        )
        with persisted(
            batch.dropDuplicates(list(LOAD_ORDER)).join(
                seen_keys, list(LOAD_ORDER), "left_anti"
            )
        ) as new_rows:
            updates = new_rows.selectExpr(
                "*",
                "1L AS sightings",
                "popularity AS popularity_sum",
                "if(popularity IS NULL, 0L, 1L) AS popularity_count",
                "vote_average AS min_rating",
                "vote_average AS max_rating",
                "vote_count AS max_votes",
            )
            existing = self.figures.read(batch_id - 1).filter(week_filter)
            agg_funcs = {"min_rating": "min", "max_rating": "max", "max_votes": "max"}
            merged = _merge_aggregates(
                existing, updates, ["movie_id", "week_start"], **agg_funcs
            )
            run_concurrently(
                self.spark,
                lambda: self.figures.publish(merged, batch_id),
                lambda: self.counted.publish(new_rows, batch_id),
            )

    def read(self) -> DataFrame:
        """Return one row per film and week."""
        mean_expr = "try_divide(popularity_sum, popularity_count) AS mean_popularity"
        return self.figures.read().selectExpr(
            "movie_id",
            "week_start",
            "sightings",
            mean_expr,
            "min_rating",
            "max_rating",
            "max_votes",
        )


class GenreActivity(StreamJob):
    """Aggregate listing count, mean rating and total popularity per day and genre, looking up genres in ``films``."""

    inputs = (
        struct(movie_id=LONG, run_date=DATE, vote_average=DOUBLE, popularity=DOUBLE),
    )

    def __init__(self, spark: SparkSession, path: str, films: DataFrame):
        super().__init__(spark, path)
        self.genres = materialize(
            films.select("movie_id", sorted_distinct("genres.id").alias("genre_ids"))
        )
        metrics_schema = struct(
            run_date=DATE,
            genre_id=LONG,
            sightings=LONG,
            rated=LONG,
            rating_sum=DOUBLE,
            total_popularity=DOUBLE,
        )
        self.figures = VersionedTable(spark, f"{path}/figures", metrics_schema)

    def prepare(self, listings: DataFrame) -> DataFrame:
        return nans_to_nulls(
            views.filter_non_null_keys(listings).select(*self.inputs[0].names)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate to limit join skew: a film that appears in every listing is reduced to one row per day.
        per_film = batch.groupBy(*SNAPSHOT_KEY).agg(
            F.count("*").alias("sightings"),
            F.count(positive_or_null("vote_average")).alias("rated"),
            F.sum(positive_or_null("vote_average")).alias("rating_sum"),
            F.expr("coalesce(sum(popularity), 0) AS total_popularity"),
        )
        updates = per_film.join(self.genres, "movie_id", "left").withColumn(
            "genre_id", F.explode_outer("genre_ids")
        )
        self.figures.publish(
            _merge_aggregates(
                self.figures.read(batch_id - 1), updates, ["run_date", "genre_id"]
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per day and genre. Films without a genre are grouped under a null ``genre_id``."""
        mean_expr = "try_divide(rating_sum, rated) AS mean_rating"
        return self.figures.read().selectExpr(
            "run_date", "genre_id", "sightings", "rated", mean_expr, "total_popularity"
        )


class DailyVolume(StreamJob):
    """Track daily row counts and approximate distinct film counts to detect incomplete or duplicated loads.

    Each day has one summary of bounded size, so the state fits in Spark's state store without a watermark.
    """

    inputs = (struct(movie_id=LONG, run_date=DATE),)
    output_mode = "complete"
    state_partitions = 8

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.summaries = VersionedTable(
            spark,
            f"{path}/summaries",
            struct(run_date=DATE, row_count=LONG, films=BINARY),
        )

    def prepare(self, listings: DataFrame) -> DataFrame:
        return monitoring.daily_summaries(listings)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        with setting(
            self.spark, "spark.sql.shuffle.partitions", str(self.state_partitions)
        ):
            return super().start(*streams, every=every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.summaries.versions:
            # The batch is already published, but Spark only commits its state if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            self.summaries.publish(batch, batch_id)

    def read(self) -> DataFrame:
        """Return rolling 1-, 7- and 28-day row counts and approximate film counts for each day."""
        return monitoring.approx_rolling_film_counts(self.summaries.read())


class ListingRuns(StreamJob):
    """Sessionize each film's listings into runs of dates at most three days apart. Late rows can merge runs."""

    inputs = (struct(movie_id=LONG, run_date=DATE, popularity=DOUBLE),)
    longest_gap = 3

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        run_schema = struct(
            movie_id=LONG,
            start_date=DATE,
            end_date=DATE,
            days=ArrayType(DATE),
            peak_popularity=DOUBLE,
        )
        self.runs = KeyedTable(spark, f"{path}/runs", run_schema, key="movie_id")

    def prepare(self, listings: DataFrame) -> DataFrame:
        return nans_to_nulls(
            views.filter_non_null_keys(listings).select(*self.inputs[0].names)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        per_day = materialize(
            batch.groupBy(*SNAPSHOT_KEY).agg(
                F.max("popularity").alias("peak_popularity")
            )
        )
        one_day_runs = per_day.selectExpr(
            "movie_id", "run_date", "run_date", "array(run_date)", "peak_popularity"
        )
        film_window = Window.partitionBy("movie_id").orderBy("start_date")
        previous_max_end = F.max("end_date").over(
            film_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        runs = (
            self.runs.read_for(per_day, batch_id - 1)
            .union(one_day_runs)
            .withColumn(
                "after_gap",
                F.datediff("start_date", previous_max_end) > self.longest_gap,
            )
            .withColumn("run_no", F.count_if("after_gap").over(film_window))
            .groupBy("movie_id", "run_no")
            .agg(
                F.min("start_date").alias("start_date"),
                F.max("end_date").alias("end_date"),
                F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"),
                F.max("peak_popularity").alias("peak_popularity"),
            )
        )
        self.runs.publish(runs, batch_id)

    def read(self) -> DataFrame:
        """Return one row per run, including runs that are still open."""
        days_listed = "bigint(size(days)) AS days_listed"
        return self.runs.read().selectExpr(
            "movie_id", "start_date", "end_date", days_listed, "peak_popularity"
        )
