"""Freshness checks: daily file delivery per feed and the arrival of details for each listed film."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import views
from marquee.functions.dates import week_start
from marquee.plans import bronze
from marquee.runtime.workspace import materialize_measured


def feed_coverage(listing_files: DataFrame) -> DataFrame:
    """Count each feed's days with a loadable, rejected or missing file, and compute its longest outage.

    A feed is expected daily from its first file to the latest file of any feed. An outage is a sequence of
    consecutive expected days with no loadable file, so it keeps growing for a feed that stops delivering.
    """
    daily_status, bounds = materialize_measured(
        bronze.validate_listing_files(listing_files)
        .filter("run_date IS NOT NULL")
        .groupBy("feed_id", "run_date")
        .agg(F.expr("bool_or(reason IS NULL) AS loadable")),
        latest=F.max("run_date"),
    )
    prior_days_window = (
        Window.partitionBy("feed_id")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_status.withColumn("good_day", F.expr("if(loadable, run_date, NULL)"))
        .withColumn("good_before", F.max("good_day").over(prior_days_window))
        .groupBy("feed_id")
        .agg(
            F.expr("min(run_date) AS first_date"),
            F.expr("min(good_day) AS first_good"),
            F.expr("max(good_day) AS last_good_date"),
            F.expr("count_if(loadable) AS good_days"),
            F.expr("count_if(NOT loadable) AS rejected_days"),
            F.expr("max(datediff(good_day, good_before) - 1) AS inner_outage"),
        )
        .withColumn("latest", F.lit(bounds["latest"]).cast("date"))
        .selectExpr(
            "feed_id",
            "first_date",
            "last_good_date",
            "good_days",
            "rejected_days",
            "datediff(latest, first_date) + 1 - good_days - rejected_days AS missing_days",
            """greatest(
                datediff(first_good, first_date),
                inner_outage,
                datediff(latest, coalesce(last_good_date, first_date - 1))
            ) AS longest_outage""",
        )
    )


def details_lag(showings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count films per debut week whose details arrived by their first listing date, late, or not at all.

    The median and maximum lag are in days and cover only the late films.
    """
    first_load_dates = movies.groupBy("movie_id").agg(
        F.min("load_date").alias("load_date")
    )
    return (
        views.spans(showings)
        .join(first_load_dates, "movie_id", "left")
        .withColumn("wait", F.datediff("load_date", "first_date"))
        .groupBy(week_start("first_date").alias("debut_week"))
        .agg(
            F.expr("count(*) AS films"),
            F.expr("count_if(wait <= 0) AS on_time"),
            F.expr("count_if(wait > 0) AS late"),
            F.expr("count_if(wait IS NULL) AS without_details"),
            F.expr("median(if(wait > 0, wait, NULL)) AS median_wait"),
            F.expr("max(if(wait > 0, wait, NULL)) AS longest_wait"),
        )
    )
