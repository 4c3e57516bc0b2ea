"""Referential integrity checks across listings, details, the ledger and the lookup tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import sorted_distinct

# Maps each rule to (table containing the film, table it is missing from).
_FILM_RULES = {
    "listing_without_details": ("listings", "details"),
    "details_never_listed": ("details", "listings"),
    "details_not_in_ledger": ("details", "ledger"),
    "ledger_without_details": ("ledger", "details"),
}


def _find_unmatched_films(**tables: DataFrame) -> DataFrame:
    """Evaluate all film rules from a single aggregation that counts each ID in each table."""
    tagged = [
        table.select("movie_id", F.lit(name).alias("source"))
        for name, table in tables.items()
    ]
    counts = (
        reduce(DataFrame.union, tagged)
        .filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(*[F.expr(f"count_if(source = '{name}') AS {name}") for name in tables])
    )
    checks = [
        F.expr(
            f"struct('{rule}' AS rule, {source_table} AS row_count, {reference_table} AS matches)"
        )
        for rule, (source_table, reference_table) in _FILM_RULES.items()
    ]
    return (
        counts.select("movie_id", F.inline(F.array(*checks)))
        .filter("row_count > 0 AND matches = 0")
        .selectExpr("rule", "CAST(movie_id AS STRING) AS offender", "row_count")
    )


def _find_unknown_codes(rule: str, codes: DataFrame, lookup: DataFrame) -> DataFrame:
    counts = (
        codes.toDF("offender")
        .dropna()
        .groupBy("offender")
        .agg(F.count("*").alias("row_count"))
    )
    return counts.join(lookup.toDF("offender"), "offender", "left_anti").select(
        F.lit(rule).alias("rule"), "*"
    )


def find_violations(
    listings: DataFrame,
    movies: DataFrame,
    ledger: DataFrame,
    country_codes: DataFrame,
    language_codes: DataFrame,
) -> DataFrame:
    """Return the number of violating rows per ``rule`` and ``offender`` value. Nulls are ignored."""
    countries = movies.select(F.explode(sorted_distinct("origin_countries")))
    languages = movies.select("original_language")
    return (
        _find_unmatched_films(listings=listings, details=movies, ledger=ledger)
        .union(
            _find_unknown_codes(
                "unknown_country", countries, country_codes.select("iso2")
            )
        )
        .union(
            _find_unknown_codes(
                "unknown_language", languages, language_codes.select("iso_code")
            )
        )
    )
