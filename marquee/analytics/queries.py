"""Entry points that run each analysis on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from marquee import views
from marquee.analytics import (
    catalogue,
    charts,
    monitoring,
    networks,
    representation,
    tenure,
    trends,
)
from marquee.runtime.workspace import new_folder_path
from marquee.sources.dataset import Dataset
from marquee.sources.versioned import replace_table


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.clean_history(Dataset(spark, data_dir)["bronze_listings"])


def _load_showings(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.showings(Dataset(spark, data_dir)["bronze_listings"])


def _load_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.films(Dataset(spark, data_dir)["bronze_movies"])


def time_in_cinemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each film has been listed and whether its run is censored."""
    return tenure.time_in_cinemas(_load_showings(spark, data_dir))


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each film's listings into consecutive streaks to distinguish returns and re-releases."""
    return tenure.listing_streaks(_load_showings(spark, data_dir))


def daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count debuts, holdovers, comebacks and exits per day."""
    return tenure.turnover(_load_showings(spark, data_dir))


def tenure_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of days listed per genre."""
    return tenure.by_genre(
        _load_showings(spark, data_dir), _load_films(spark, data_dir)
    )


def tenure_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean days listed per country of origin."""
    country_codes = Dataset(spark, data_dir)["country_codes"]
    return tenure.by_country(
        _load_showings(spark, data_dir), _load_films(spark, data_dir), country_codes
    )


def debut_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for each debut-week cohort."""
    return tenure.cohort_retention(_load_showings(spark, data_dir))


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of run length per budget tier."""
    return tenure.survival(
        _load_showings(spark, data_dir), _load_films(spark, data_dir)
    )


def vote_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a film's vote count spiked or dropped."""
    return trends.vote_anomalies(_load_history(spark, data_dir))


def rating_curve_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical rating and popularity trends by days since debut."""
    return trends.curve_by_age(_load_history(spark, data_dir))


def rolling_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's seven-day rolling mean popularity and its momentum."""
    return trends.rolling_popularity(_load_history(spark, data_dir))


def rating_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition frequencies between rating bands."""
    return trends.band_transitions(_load_history(spark, data_dir))


def film_attribute_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table with one validity period per change of a film's title or rating band."""
    return replace_table(
        trends.attribute_validity_periods(_load_history(spark, data_dir)),
        new_folder_path(spark, "film_periods"),
    )


def quartile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating quartiles as of each day and count that day's labels that have since changed."""
    return trends.quartile_history(_load_history(spark, data_dir))


def filled_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per film, treating placeholder zeros as missing."""
    return trends.fill_daily_gaps(
        views.deduplicate_listings(Dataset(spark, data_dir)["bronze_listings"])
    )


def daily_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular films of each day, with their previous rank."""
    return charts.daily_chart(_load_history(spark, data_dir))


def genre_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty films per genre by Bayesian average, which damps ratings with few votes."""
    return charts.top_rated_by_genre(
        _load_history(spark, data_dir), _load_films(spark, data_dir)
    )


def opening_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the competitors that share a genre with each film on its debut date."""
    return charts.opening_competition(
        _load_history(spark, data_dir), _load_films(spark, data_dir)
    )


def film_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the film mart, with one denormalized row per film."""
    dataset = Dataset(spark, data_dir)
    lookups = dataset["country_codes"], dataset["language_codes"]
    mart = catalogue.film_mart(
        _load_history(spark, data_dir), _load_films(spark, data_dir), *lookups
    )
    return replace_table(mart, new_folder_path(spark, "film_mart"))


def catalogue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film counts, budgets and runtimes by language, decade and genre, with all subtotals."""
    return catalogue.film_stats_cube(_load_films(spark, data_dir))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence lift for each genre pair."""
    return catalogue.genre_pair_lift(
        _load_showings(spark, data_dir), _load_films(spark, data_dir)
    )


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each production company's film count, budget share, days listed and rating."""
    return catalogue.company_scorecard(
        _load_history(spark, data_dir), _load_films(spark, data_dir)
    )


def platform_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare budgets and days listed across streaming platforms."""
    return catalogue.platform_comparison(
        _load_showings(spark, data_dir), _load_films(spark, data_dir)
    )


def budget_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate budget with days listed, popularity and rating, per genre."""
    return catalogue.budget_success_correlations(
        _load_history(spark, data_dir), _load_films(spark, data_dir)
    )


def language_representation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's monthly share of films, days listed and top chart positions."""
    language_codes = Dataset(spark, data_dir)["language_codes"]
    return representation.language_shares(
        _load_history(spark, data_dir), _load_films(spark, data_dir), language_codes
    )


def country_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly concentration of listings by country of origin."""
    return representation.country_concentration(
        _load_showings(spark, data_dir), _load_films(spark, data_dir)
    )


def language_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between language and rating band."""
    return representation.language_rating_bias(
        _load_history(spark, data_dir), _load_films(spark, data_dir)
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall quartiles of the raw ratings and popularity."""
    return monitoring.approximate_quartiles(Dataset(spark, data_dir)["bronze_listings"])


def approx_distinct_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct film counts over the trailing 1, 7 and 28 days from stored daily sketches."""
    summaries = monitoring.daily_summaries(Dataset(spark, data_dir)["bronze_listings"])
    return monitoring.approx_rolling_film_counts(
        replace_table(summaries, new_folder_path(spark, "daily_summaries"))
    )


def frequent_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most frequently listed films, which are the history's hot keys."""
    return monitoring.frequent_films(Dataset(spark, data_dir)["bronze_listings"])


def comparable_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each film's five nearest neighbours by genres, companies, countries and language."""
    return networks.find_similar_films(_load_films(spark, data_dir))


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that refer to the same film (entity resolution)."""
    return networks.identity_clusters(_load_films(spark, data_dir))


def company_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's centrality in the co-production graph."""
    return networks.company_influence(_load_films(spark, data_dir))
