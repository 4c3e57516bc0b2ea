"""Build the silver layer: listing history with rating categories, cleaned film details and the film ID ledger."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import schemas, views
from marquee.functions.arrays import null_to_empty, pluck, format_quoted_list
from marquee.functions.dates import parse_iso_date
from marquee.functions.numbers import band_label
from marquee.functions.text import default_if_empty, contains_any
from marquee.operators.cleaning import cast_columns, enforce_schema
from marquee.operators.keys import null_safe_anti_join
from marquee.plans.lake import Lake
from marquee.rules import DETAIL_DEFAULTS, PLATFORMS, RATING_BANDS, UNKNOWN
from marquee.runtime.workspace import materialize_with_count, persisted

# Schema enforced on write. ``date`` is only a partition column and is read back as a string. It is
# written as a date because the writer sorts dates much faster.
_SNAPSHOT_WRITE_SCHEMA = schemas.struct(
    schemas.SILVER_SNAPSHOTS[:-1], date=schemas.DATE
)


class EqualQuartilesError(ValueError):
    """Raised when the rating quartiles are not distinct and cannot define four bands."""


def build_snapshots(lake: Lake, listings: DataFrame) -> int:
    """Overwrite the silver history with the cleaned and labelled ``listings`` and return the row count.

    Rating bands are quartiles of the full history, so a new day can relabel old rows and every partition is
    rewritten. Equal quartiles or a vote count that overflows 32 bits fail the job before anything is written.
    """
    with persisted(
        cast_columns(views.clean_history(listings), {"vote_count": schemas.INT})
    ) as history:
        quartiles = views.compute_rating_quartiles(history)
        if len(set(quartiles)) < len(quartiles):
            raise EqualQuartilesError(
                f"the rating quartiles {quartiles} are not distinct"
            )
        if not quartiles and not lake.silver_snapshots.folders():
            return 0
        new_columns = {
            "rating_category": band_label("vote_average", quartiles, RATING_BANDS),
            "date": F.col("run_date"),
        }
        return replace(lake.silver_snapshots, schema=_SNAPSHOT_WRITE_SCHEMA).publish(
            history.withColumns(new_columns)
        )


def with_platform_flag(films: DataFrame) -> DataFrame:
    """Default empty homepages to unknown and flag homepages that match a streaming platform."""
    return films.withColumns(
        {
            "homepage": default_if_empty("homepage", UNKNOWN),
            "available_on_platform": contains_any("homepage", PLATFORMS),
        }
    )


def clean_details(movies: DataFrame) -> DataFrame:
    """Convert bronze film rows to silver. Null release dates get the default; unparseable ones become null."""
    enriched = with_platform_flag(movies.fillna(DETAIL_DEFAULTS)).withColumns(
        {
            "release_date": parse_iso_date("release_date").cast("timestamp_ntz"),
            "genre_ids": pluck("genres", "id"),
            "origin_countries": format_quoted_list(null_to_empty("origin_countries")),
        }
    )
    return enforce_schema(enriched, schemas.SILVER_DETAILS)


def build_details(
    lake: Lake, movies: DataFrame, between_writes: Callable[[], None] | None = None
) -> int:
    """Insert new films into silver, record their IDs in the ledger and return the inserted row count.

    The ledger is written first, so a job that fails between the writes picks up the same films on restart.
    Writing silver first would leave them permanently missing from the dimension tables. ``between_writes``
    is a hook called between the two writes to test failure recovery.
    """
    new_movies = null_safe_anti_join(
        movies.filter("movie_id IS NOT NULL"),
        lake.silver_details.settled().read(),
        ["movie_id"],
    )
    films, row_count = materialize_with_count(
        clean_details(new_movies).hint("rebalance")
    )
    if row_count:
        update_ledger(lake, films)
    if between_writes:
        between_writes()
    return lake.silver_details.append_counted(films, row_count)


def update_ledger(lake: Lake, films: DataFrame) -> int:
    """Insert the distinct film IDs not yet in the ledger and return the inserted row count."""
    return lake.ledger.insert_new(
        films.select("movie_id").dropna().distinct(), ["movie_id"]
    )
