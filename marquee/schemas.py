"""Declared schemas and keys of the input, raw, bronze and silver tables. Every field is nullable."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def struct(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the named ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


SNAPSHOT_KEY = ("movie_id", "run_date")
LOAD_ORDER = ("batch_seq", "ingest_seq")
LISTING_KEY = ("feed_id", "run_date")

# API responses and lookup tables

LISTING_PAGES = struct(
    response_id=LONG,
    feed_id=LONG,
    run_date=DATE,
    page_no=INT,
    http_status=INT,
    body=STRING,
)
DETAIL_RESPONSES = struct(
    response_id=LONG, movie_id=LONG, run_date=DATE, http_status=INT, body=STRING
)
COUNTRY_CODES = struct(iso2=STRING, country_common=STRING)
LANGUAGE_CODES = struct(iso_code=STRING, language_name=STRING)

# Raw layer: one row per file

LISTING_FILES = struct(file_id=LONG, feed_id=LONG, file_name=STRING, content=STRING)
DETAIL_FILES = struct(file_name=STRING, landed_at=TIMESTAMP_NTZ, content=STRING)
RAW_LISTINGS = struct(
    feed_id=LONG, file_name=STRING, page_count=INT, content=STRING, run_date=DATE
)
RAW_DETAILS = struct(
    movie_id=LONG, file_name=STRING, failed_tries=LONG, content=STRING, run_date=DATE
)

# Fetch and load failure reports

LISTING_PROBLEMS = struct(
    feed_id=LONG,
    run_date=DATE,
    outcome=STRING,
    stopped_page=INT,
    stopped_status=INT,
    broken_page=INT,
)
PENDING_FILMS = struct(movie_id=LONG, failed_tries=LONG, last_status=INT, run_date=DATE)
REJECTED_LISTING_FILES = struct(
    LISTING_FILES,
    run_date=DATE,
    reason=STRING,
    bad_records=INT,
    first_bad=INT,
    missing_keys=ArrayType(STRING),
)
REJECTED_DETAIL_FILES = struct(
    file_name=STRING, name_id=LONG, reason=STRING, content=STRING
)
STAGE_LOG = struct(
    run_date=DATE,
    stage=STRING,
    outcome=STRING,
    rows_written=LONG,
    error=STRING,
    finished_at=TimestampType(),
)

# Bronze layer

GENRE = struct(id=LONG, name=STRING)
COMPANY = struct(id=LONG, name=STRING, origin_country=STRING)
SNAPSHOT = struct(
    movie_id=LONG,
    title=STRING,
    vote_average=DOUBLE,
    vote_count=LONG,
    popularity=DOUBLE,
    run_date=DATE,
)
FILM_DETAILS = struct(
    movie_id=LONG,
    title=STRING,
    runtime=LONG,
    budget=LONG,
    genres=ArrayType(GENRE),
    imdb_id=STRING,
    homepage=STRING,
    origin_countries=ArrayType(STRING),
    original_language=STRING,
    production_companies=ArrayType(COMPANY),
    release_date=STRING,
)
BRONZE_LISTINGS = struct(SNAPSHOT, batch_seq=LONG, ingest_seq=LONG)
BRONZE_MOVIES = struct(struct(load_seq=LONG), FILM_DETAILS, load_date=DATE)
BRONZE_MOVIES_WITH_SOURCE = struct(BRONZE_MOVIES, file_name=STRING)

# Silver layer

SILVER_SNAPSHOTS = struct(
    movie_id=LONG,
    title=STRING,
    vote_average=DOUBLE,
    vote_count=INT,
    popularity=DOUBLE,
    rating_category=STRING,
    date=STRING,
)
SILVER_DETAILS = struct(
    movie_id=LONG,
    title=STRING,
    runtime=INT,
    budget=LONG,
    imdb_id=STRING,
    homepage=STRING,
    original_language=STRING,
    release_date=TIMESTAMP_NTZ,
    genre_ids=ArrayType(LONG),
    origin_countries=STRING,
    available_on_platform=BOOLEAN,
)
LEDGER = struct(movie_id=LONG)
DIM_COUNTRIES = struct(movie_id=LONG, origin_countries=STRING, country_common=STRING)
DIM_LANGUAGES = struct(movie_id=LONG, original_language=STRING, language=STRING)
DIM_GENRES = struct(genre_id=LONG, genre_name=STRING)
