"""Streaming jobs that deduplicate, route or alert on listing rows. Batches must arrive in load order."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import schemas, views
from marquee.functions.dates import month_start
from marquee.operators.calendar import distinct_days, date_filter
from marquee.operators.columns import literal_array, with_bucket_index
from marquee.operators.keys import first_per_key
from marquee.quality.loads import first_loads
from marquee.runtime.workspace import materialize
from marquee.schemas import DATE, INT, LOAD_ORDER, LONG, SNAPSHOT_KEY, STRING, struct
from marquee.sources.versioned import BatchTable, KeyedTable, VersionedTable
from marquee.streaming.job import StreamJob


class FirstSnapshots(StreamJob):
    """Clean and emit the first row per film and day exactly once, no matter how late duplicates arrive."""

    inputs = (schemas.BRONZE_LISTINGS,)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = struct(schemas.SNAPSHOT, month=DATE)
        self.snapshots = BatchTable(
            spark, f"{path}/snapshots", schema, ["month"], rebalance=False
        )

    def prepare(self, listings: DataFrame) -> DataFrame:
        return views.filter_non_null_keys(listings).withColumn(
            "month", month_start("run_date")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        days = distinct_days(batch, "run_date")
        months = sorted({day.replace(day=1) for day in days})
        emitted = self.snapshots.read(batch_id - 1).filter(
            date_filter("month", months) & date_filter("run_date", days)
        )
        self.snapshots.publish(
            views.clean_history(batch).join(emitted, list(SNAPSHOT_KEY), "left_anti"),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the deduplicated snapshots."""
        return self.snapshots.read().select(
            *SNAPSHOT_KEY, "title", "vote_average", "vote_count", "popularity"
        )


class LateRouting(StreamJob):
    """Route each row by how many days it lags the latest date in any earlier load.

    Rows up to a week late go to the 'current' partition, older rows to 'backfill', and rows with a null
    ``movie_id`` or ``run_date`` to 'invalid'.
    """

    inputs = (schemas.BRONZE_LISTINGS,)
    open_days = 7

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = struct(schemas.BRONZE_LISTINGS, route=STRING, delay=INT, folder=STRING)
        self.routed = BatchTable(
            spark, f"{path}/routed", schema, ["folder"], rebalance=False
        )
        self.first_loads = VersionedTable(
            spark, f"{path}/first_loads", struct(run_date=DATE, batch_seq=LONG)
        )

    def prepare(self, listings: DataFrame) -> DataFrame:
        return listings

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_loads = self.first_loads.read(batch_id - 1)
        self.first_loads.publish(
            first_loads(previous_loads.union(batch.select(*previous_loads.columns))),
            batch_id,
        )
        routed = self._with_route(batch, self.first_loads.read(batch_id))
        folder = F.expr("if(route IN ('on_time', 'late'), 'current', route)")
        self.routed.publish(routed.withColumn("folder", folder), batch_id)

    def _with_route(self, batch: DataFrame, daily_first_loads: DataFrame) -> DataFrame:
        """Add ``delay`` and ``route``. The max date only advances on a day's first load, so one row per day suffices."""
        loads = sorted(daily_first_loads.select("batch_seq", "run_date").collect())
        running_max_dates = literal_array(
            list(accumulate((day for _, day in loads), max)), "date"
        )
        bucketed = with_bucket_index(
            batch, "days_begun", "batch_seq", [batch_seq for batch_seq, _ in loads]
        )
        delay = F.greatest(
            F.datediff(F.get(running_max_dates, F.col("days_begun") - 1), "run_date"),
            F.lit(0),
        )
        route = f"""CASE WHEN delay IS NULL THEN 'invalid' WHEN delay = 0 THEN 'on_time'
                         WHEN delay <= {self.open_days} THEN 'late' ELSE 'backfill' END"""
        is_valid = F.expr("movie_id IS NOT NULL AND run_date IS NOT NULL")
        return bucketed.withColumn("delay", F.when(is_valid, delay)).withColumn(
            "route", F.expr(route)
        )

    def rows(self, folder: str) -> DataFrame:
        """Return the listing rows in the 'current', 'backfill' or 'invalid' partition."""
        return (
            self.routed.read()
            .filter(F.col("folder") == folder)
            .select(*schemas.BRONZE_LISTINGS.names)
        )

    def read(self) -> DataFrame:
        """Return the row count and maximum delay per day and route."""
        per_route = self.routed.read().groupBy("run_date", "route")
        return per_route.agg(
            F.count("*").alias("row_count"), F.max("delay").alias("max_delay")
        )


class VoteMilestones(StreamJob):
    """Alert once when a film's vote count first reaches each milestone."""

    inputs = (
        struct(
            movie_id=LONG,
            run_date=DATE,
            vote_count=LONG,
            batch_seq=LONG,
            ingest_seq=LONG,
        ),
    )
    milestones = (100, 1_000, 10_000)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        alert_schema = struct(
            movie_id=LONG,
            milestone=INT,
            run_date=DATE,
            vote_count=LONG,
            previous_high=LONG,
        )
        self.alerts = BatchTable(spark, f"{path}/alerts", alert_schema)
        self.highs = KeyedTable(
            spark,
            f"{path}/highs",
            struct(movie_id=LONG, vote_count=LONG),
            key="movie_id",
        )

    def prepare(self, listings: DataFrame) -> DataFrame:
        return listings.select(*self.inputs[0].names).dropna()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_max = materialize(
            batch.groupBy("movie_id").agg(F.max("vote_count").alias("vote_count"))
        )
        stored_max = self.highs.read_for(batch_max, batch_id - 1).withColumnRenamed(
            "vote_count", "earlier"
        )
        increased = materialize(
            batch_max.join(stored_max, "movie_id", "left").filter(
                "earlier IS NULL OR vote_count > earlier"
            )
        )
        self.highs.publish(increased, batch_id)
        # Only sort the rows of films that crossed a milestone in this batch.
        conditions = (
            f"{milestone} BETWEEN coalesce(earlier, 0) + 1 AND vote_count"
            for milestone in self.milestones
        )
        milestone_films = increased.filter(" OR ".join(conditions))
        previous_max = milestone_films.selectExpr(
            "movie_id", "earlier AS vote_count"
        ).dropna()
        self.alerts.publish(
            self._alerts(
                batch.join(milestone_films, "movie_id", "left_semi"), previous_max
            ),
            batch_id,
        )

    def _alerts(self, listings: DataFrame, previous_max: DataFrame) -> DataFrame:
        # Only the first row with a given count can set a new maximum, and only the first row at or above the
        # last milestone matters. Deduplicating on the capped count bounds the rows per film.
        deduped = first_per_key(
            listings,
            ["movie_id", F.least("vote_count", F.lit(max(self.milestones)))],
            LOAD_ORDER,
        )
        # A stored maximum has null load-order columns, so it sorts before the batch rows.
        timeline = deduped.unionByName(previous_max, allowMissingColumns=True)
        prior_window = (
            Window.partitionBy("movie_id")
            .orderBy(*LOAD_ORDER)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        candidates = self._reached(
            timeline.withColumn("previous_high", F.max("vote_count").over(prior_window))
        )
        return candidates.filter(
            "batch_seq IS NOT NULL AND coalesce(previous_high, 0) < milestone"
        )

    def _reached(self, counts: DataFrame) -> DataFrame:
        """Explode each row into one row per ``milestone`` that its vote count reaches."""
        return counts.withColumn(
            "milestone", F.explode(F.lit(list(self.milestones)))
        ).filter("vote_count >= milestone")

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.alerts.read()
