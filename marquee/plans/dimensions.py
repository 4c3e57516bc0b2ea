"""Maintain the country, language and genre dimensions from the films in the ledger.

The dimensions are insert-only and skip existing codes. A country or language therefore has one row per film
from the run in which it first appeared, and none from later runs: deduplicate on code and name before joining.
The ledger and the lookup tables may each be a DataFrame or a path to CSV files.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee import schemas
from marquee.operators.keys import lookup_join, skew_safe_anti_join
from marquee.plans.lake import Lake
from marquee.runtime.workspace import materialize_measured
from marquee.sources.csv_files import read_csv

Source = DataFrame | str

# Header names used in the common ISO 639 CSV file.
_HEADER_ALIASES = {"ISO_code": "iso_code", "Language": "language_name"}


class _DimensionSpec(NamedTuple):
    """A dimension's ``key`` column, with SQL for a film's ``values`` array and each value's ``entry`` (code, name)."""

    key: str
    values: str
    entry: str = "used AS code, string(NULL) AS name"


_DIMENSION_SPECS = {
    "dim_countries": _DimensionSpec(
        "origin_countries",
        "if(size(origin_countries) > 0, origin_countries, array(NULL))",
    ),
    "dim_languages": _DimensionSpec("original_language", "array(original_language)"),
    "dim_genres": _DimensionSpec(
        "genre_id",
        "filter(coalesce(genres, array()), genre -> genre.id IS NOT NULL AND genre.name IS NOT NULL)",
        "string(used.id) AS code, used.name AS name",
    ),
}


def _resolve_source(df: DataFrame, source: Source, schema: StructType) -> DataFrame:
    return (
        read_csv(df.sparkSession, source, schema, _HEADER_ALIASES)
        if isinstance(source, str)
        else source
    )


def filter_by_ledger(movies: DataFrame, ledger: Source) -> DataFrame:
    """Return the film rows whose id is in the ledger."""
    return movies.join(
        _resolve_source(movies, ledger, schemas.LEDGER), "movie_id", "left_semi"
    )


def film_countries(movies: DataFrame) -> DataFrame:
    """Explode ``origin_countries`` into one row per element. An empty array yields one row with a null code."""
    return movies.withColumn("origin_countries", F.explode_outer("origin_countries"))


def _with_country_names(codes: DataFrame, country_codes: Source) -> DataFrame:
    lookup = _resolve_source(
        codes, country_codes, schemas.COUNTRY_CODES
    ).withColumnRenamed("iso2", "origin_countries")
    joined = lookup_join(
        codes, lookup.distinct(), "origin_countries", spread_by="movie_id"
    )
    return joined.select(*schemas.DIM_COUNTRIES.names)


def lookup_country_names(movies: DataFrame, country_codes: Source) -> DataFrame:
    """Join each film's country codes to all their lookup names by exact match. Unmatched codes get a null name."""
    return _with_country_names(film_countries(movies), country_codes)


def lookup_language_names(movies: DataFrame, language_codes: Source) -> DataFrame:
    """Join each film's language code to its lookup name by exact match. Unmatched codes get a null name."""
    lookup = _resolve_source(movies, language_codes, schemas.LANGUAGE_CODES).selectExpr(
        "iso_code AS original_language", "language_name AS language"
    )
    return lookup_join(
        movies, lookup, "original_language", spread_by="movie_id"
    ).select(*schemas.DIM_LANGUAGES.names)


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per non-null element of ``genres``, with its ``genre_id`` and ``genre_name``."""
    genres = movies.withColumn("genre", F.explode("genres")).filter("genre IS NOT NULL")
    return genres.selectExpr("*", "genre.id AS genre_id", "genre.name AS genre_name")


def find_new_codes(
    lake: Lake, movies: DataFrame, ledger: Source, dimensions: Collection[str]
) -> DataFrame:
    """Return distinct (``movie_id``, ``dimension``, ``code``, ``name``) rows for the new codes of ledger films.

    All ``dimensions`` share one scan of the films. Codes already in their dimension are filtered out during that
    scan, so no film rows are shuffled when there are no new codes.
    """
    entry_exprs = [
        f"transform({_DIMENSION_SPECS[name].values}, used -> struct('{name}' AS dimension, {_DIMENSION_SPECS[name].entry}))"
        for name in dimensions
    ]
    codes = movies.selectExpr("movie_id", f"inline(concat({', '.join(entry_exprs)}))")
    existing = [
        table.settled()
        .read()
        .selectExpr(
            f"'{name}' AS dimension", f"string({_DIMENSION_SPECS[name].key}) AS code"
        )
        for name in dimensions
        if (table := getattr(lake, name)).exists()
    ]
    new_codes = (
        skew_safe_anti_join(
            codes, reduce(DataFrame.union, existing), spread_by="movie_id"
        )
        if existing
        else codes
    )
    return filter_by_ledger(new_codes.distinct(), ledger)


@dataclass(frozen=True)
class NewCodes:
    """The materialized result of :func:`find_new_codes`, with row counts per dimension."""

    lake: Lake
    rows: DataFrame
    counts: Mapping[str, int]

    @classmethod
    def find(
        cls,
        lake: Lake,
        movies: DataFrame,
        ledger: Source,
        dimensions: Collection[str] = tuple(_DIMENSION_SPECS),
    ) -> Self:
        """Find new codes for the given dimensions (all by default)."""
        count_exprs = {
            name: F.count_if(F.col("dimension") == name) for name in dimensions
        }
        return cls(
            lake,
            *materialize_measured(
                find_new_codes(lake, movies, ledger, dimensions), **count_exprs
            ),
        )

    def _insert(
        self, dimension: str, transform: Callable[[DataFrame], DataFrame]
    ) -> int:
        if not self.counts[dimension]:
            return 0
        codes = self.rows.filter(F.col("dimension") == dimension).withColumnRenamed(
            "code", _DIMENSION_SPECS[dimension].key
        )
        return getattr(self.lake, dimension).append_counted(
            transform(codes), self.counts[dimension]
        )

    def insert_countries(self, country_codes: Source) -> int:
        """Insert rows for new country codes; return the row count."""
        return self._insert(
            "dim_countries", lambda codes: _with_country_names(codes, country_codes)
        )

    def insert_languages(self, language_codes: Source) -> int:
        """Insert rows for new language codes; return the row count."""
        return self._insert(
            "dim_languages",
            lambda codes: lookup_language_names(codes, language_codes).distinct(),
        )

    def insert_genres(self) -> int:
        """Insert new genre ids with their names; return the row count. Later name changes are ignored."""
        select_exprs = "bigint(genre_id) AS genre_id", "name AS genre_name"
        return self._insert(
            "dim_genres", lambda codes: codes.selectExpr(*select_exprs).distinct()
        )


def update_countries(
    lake: Lake, movies: DataFrame, ledger: Source, country_codes: Source
) -> int:
    """Update only the country dimension; return the number of rows inserted."""
    return NewCodes.find(lake, movies, ledger, ["dim_countries"]).insert_countries(
        country_codes
    )


def update_languages(
    lake: Lake, movies: DataFrame, ledger: Source, language_codes: Source
) -> int:
    """Update only the language dimension; return the number of rows inserted."""
    return NewCodes.find(lake, movies, ledger, ["dim_languages"]).insert_languages(
        language_codes
    )


def update_genres(lake: Lake, movies: DataFrame, ledger: Source) -> int:
    """Update only the genre dimension; return the number of rows inserted."""
    return NewCodes.find(lake, movies, ledger, ["dim_genres"]).insert_genres()
