"""Metrics on how long films stay in cinemas. Input DataFrames come from ``marquee.views``.

A load date is a day on which any film was listed. Days without a load count as missing data, not as absences.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee import views
from marquee.functions.arrays import sorted_distinct
from marquee.functions.dates import week_start
from marquee.operators.calendar import day_bounds, numbered_days

HIGH_BUDGET = 5_000_000


def _with_day_numbers(showings: DataFrame) -> DataFrame:
    return views.repartition_by_film(showings).join(
        F.broadcast(numbered_days(showings, "run_date")), "run_date"
    )


def time_in_cinemas(showings: DataFrame) -> DataFrame:
    """Return each film's listing span, the number of load dates it missed within it, and censoring flags."""
    calendar = F.broadcast(numbered_days(showings, "run_date"))
    spans = views.spans(showings)
    return (
        spans.join(calendar.alias("opening"), F.expr("opening.run_date = first_date"))
        .join(calendar.alias("closing"), F.expr("closing.run_date = last_date"))
        .selectExpr(
            *spans.columns,
            "closing.day_no - opening.day_no + 1 - days_listed AS days_absent",
            "opening.previous_day IS NULL AS from_start",
            "closing.next_day IS NULL AS still_showing",
        )
    )


def listing_streaks(showings: DataFrame) -> DataFrame:
    """Find each film's streaks of consecutive load dates, with the gap in calendar days since the previous streak."""
    film_window = Window.partitionBy("movie_id")
    days_missed = F.col("day_no") - F.row_number().over(film_window.orderBy("day_no"))
    streak_window = film_window.orderBy("start_date")
    return (
        _with_day_numbers(showings)
        .withColumn("days_missed", days_missed)
        .groupBy("movie_id", "days_missed")
        .agg(
            F.min("run_date").alias("start_date"),
            F.max("run_date").alias("end_date"),
            F.count("*").alias("days_listed"),
        )
        .select(
            "movie_id",
            F.row_number().over(streak_window).alias("spell_no"),
            "start_date",
            "end_date",
            "days_listed",
            (F.datediff("start_date", F.lag("end_date").over(streak_window)) - 1).alias(
                "gap_days"
            ),
        )
    )


def turnover(showings: DataFrame) -> DataFrame:
    """Count debuts, holdovers, comebacks and exits on each load date, relative to the previous load date."""
    film_window = Window.partitionBy("movie_id").orderBy("run_date")
    adjacent_dates = {
        "shown_before": F.lag("run_date").over(film_window),
        "shown_next": F.lead("run_date").over(film_window),
    }
    daily_counts = (
        _with_day_numbers(showings)
        .withColumns(adjacent_dates)
        .groupBy("run_date", "next_day")
        .agg(
            F.expr("count(*) AS showing"),
            F.expr("count_if(shown_before IS NULL) AS debuts"),
            F.expr("count_if(shown_before = previous_day) AS holdovers"),
            F.expr("count_if(shown_before < previous_day) AS comebacks"),
            F.expr("count_if(shown_next IS DISTINCT FROM next_day) AS leaving"),
        )
    )
    count_cols = ["showing", "debuts", "holdovers", "comebacks", "exits"]
    # Films that leave after a given day count as exits on the next load date.
    stacked_counts = daily_counts.selectExpr(
        """stack(2, run_date, showing, debuts, holdovers, comebacks, 0L,
                    next_day, 0L, 0L, 0L, 0L, leaving)"""
    ).toDF("run_date", *count_cols)
    return (
        stacked_counts.filter("run_date IS NOT NULL")
        .groupBy("run_date")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )


def by_genre(showings: DataFrame, films: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of days listed per genre, over complete runs."""
    film_genres = (
        views.get_complete_runs(showings)
        .join(films, "movie_id")
        .selectExpr(
            "movie_id", "days_listed", "inline(genres) AS (genre_id, genre_name)"
        )
        .filter("genre_id IS NOT NULL")
        .groupBy("movie_id", "genre_id", "days_listed")
        .agg(F.min("genre_name").alias("genre_name"))
    )
    # Exact ``percentile`` keeps one count per distinct value, so its state is bounded by the number of days.
    return film_genres.groupBy("genre_id").agg(
        F.min("genre_name").alias("genre_name"),
        F.count("*").alias("films"),
        F.avg("days_listed").alias("mean_days"),
        F.percentile("days_listed", 0.5).alias("median_days"),
        F.percentile("days_listed", 0.9).alias("p90_days"),
    )


def by_country(
    showings: DataFrame, films: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Compute mean days listed per country over complete runs, splitting each co-production's weight equally."""
    country_names = (
        country_codes.groupBy("iso2")
        .agg(F.min("country_common"))
        .toDF("country_code", "country_name")
    )
    totals = (
        views.get_complete_runs(showings)
        .join(
            films.select(
                "movie_id", sorted_distinct("origin_countries").alias("codes")
            ),
            "movie_id",
        )
        .selectExpr(
            "days_listed", "size(codes) AS sharers", "explode(codes) AS country_code"
        )
        .groupBy("country_code")
        .agg(
            F.expr("count(*) AS films"),
            F.expr("count_if(sharers > 1) AS coproductions"),
            F.expr("sum(1 / sharers) AS film_weight"),
            F.expr("sum(days_listed / sharers) / sum(1 / sharers) AS mean_days"),
        )
    )
    return totals.join(country_names, "country_code", "left").select(
        "country_code", "country_name", *totals.columns[1:]
    )


def cohort_retention(showings: DataFrame) -> DataFrame:
    """Compute the share of each debut-week cohort that is listed in that week and every later week."""
    min_date, max_date = day_bounds(showings, "run_date")
    per_film = showings.groupBy("movie_id").agg(
        F.min("run_date").alias("first_date"),
        F.collect_set(week_start("run_date")).alias("weeks"),
    )
    cohorts = (
        per_film.filter(F.col("first_date") > min_date)
        .select(
            week_start("first_date").alias("cohort_week"),
            F.explode("weeks").alias("week"),
        )
        .groupBy(
            "cohort_week", F.expr("int(datediff(week, cohort_week) / 7) AS week_no")
        )
        .count()
        .groupBy("cohort_week")
        .agg(F.expr("map_from_entries(collect_list(struct(week_no, count))) AS listed"))
        .withColumn("latest", max_date)
    )
    cohort_weeks = cohorts.selectExpr(
        "*", "explode(sequence(0, int(datediff(latest, cohort_week) / 7))) AS week_no"
    )
    return cohort_weeks.selectExpr(
        "cohort_week",
        "week_no",
        "listed[0] AS cohort_films",
        "coalesce(listed[week_no], 0) AS retained",
    ).withColumn("retention", F.expr("retained / cohort_films"))


def survival(showings: DataFrame, films: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier curve of run length per budget tier. Ongoing runs are right-censored."""
    tier = (
        F.when(F.col("budget") >= HIGH_BUDGET, "high")
        .when(F.col("budget") > 0, "low")
        .otherwise("unknown")
    )
    event_counts = (
        views.runs(showings)
        .filter("NOT from_start")
        .join(films, "movie_id", "left")
        .groupBy(tier.alias("budget_tier"), F.col("span_days").alias("run_days"))
        .agg(
            F.expr("count_if(NOT still_showing) AS ended"),
            F.expr("count_if(still_showing) AS censored"),
        )
    )
    tier_window = Window.partitionBy("budget_tier")
    at_risk = F.sum(F.expr("ended + censored")).over(
        tier_window.orderBy(F.desc("run_days"))
    )
    return event_counts.select(
        "budget_tier", "run_days", at_risk.alias("at_risk"), "ended", "censored"
    ).withColumn(
        "survival",
        F.product(F.expr("1 - ended / at_risk")).over(tier_window.orderBy("run_days")),
    )
