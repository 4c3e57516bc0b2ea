"""Build and parse raw file names: ``now_playing_YYYYMMDD.json`` for listings, ``movie_<id>.json`` for films."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.dates import format_compact_date, parse_iso_date

_LISTING_FILE_PATTERN = r"\Anow_playing_(\d{4})(\d{2})(\d{2})\.json\z"
_DETAIL_ID_PATTERN = r"\A[^_]*_(\d+)(?:[_.]|\z)"


def listing_file_name(date_col: str) -> Column:
    """Build the listing file name from a date column."""
    return F.concat(
        F.lit("now_playing_"), format_compact_date(date_col), F.lit(".json")
    )


def listing_file_date(name_col: str) -> Column:
    """Parse the date from a listing file name, returning null for other names and invalid dates."""
    return F.when(
        F.col(name_col).rlike(_LISTING_FILE_PATTERN),
        parse_iso_date(F.regexp_replace(name_col, _LISTING_FILE_PATTERN, "$1-$2-$3")),
    )


def detail_file_name(movie_id_col: str) -> Column:
    """Build the detail file name from a film ID column."""
    return F.concat(F.lit("movie_"), F.col(movie_id_col).cast("string"), F.lit(".json"))


def detail_file_id(name_col: str) -> Column:
    """Extract the ID between the first underscore and the next underscore or dot; null unless it fits a bigint."""
    return F.regexp_extract(name_col, _DETAIL_ID_PATTERN, 1).try_cast("bigint")
