"""Load raw files into bronze. Invalid files are quarantined with a rejection reason; valid files still load."""

import datetime as dt
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from marquee import schemas
from marquee.functions.arrays import null_to_empty
from marquee.functions.file_names import detail_file_id, listing_file_date
from marquee.functions.json_values import missing_fields, cast_variant
from marquee.operators.columns import with_column_evaluated_once
from marquee.operators.keys import with_increasing_id, highest, null_safe_anti_join
from marquee.operators.parsing import with_parsed_json
from marquee.plans.lake import Lake
from marquee.runtime.workspace import materialize_measured, run_concurrently
from marquee.schemas import DOUBLE, LONG, STRING, struct
from marquee.sources.raw_files import scan_detail_files, scan_listing_files

# Required fields of every listing record.
LISTING_RECORD = struct(
    id=LONG, title=STRING, vote_average=DOUBLE, vote_count=LONG, popularity=DOUBLE
)

# Maps bronze columns to their source JSON fields where the names differ.
_COLUMN_TO_FIELD = {"movie_id": "id", "origin_countries": "origin_country"}
_FIELD_TO_COLUMN = {field: column for column, field in _COLUMN_TO_FIELD.items()}

FILM_DOCUMENT = struct(
    **{_COLUMN_TO_FIELD.get(f.name, f.name): f.dataType for f in schemas.FILM_DETAILS}
)


def _bronze_columns(struct_col: str, schema: StructType) -> list:
    """Cast a parsed record's fields to bronze columns. Missing or non-array values in array fields become empty."""
    columns = []
    for field in schema:
        value = cast_variant(f"{struct_col}.{field.name}", field.dataType)
        if isinstance(field.dataType, ArrayType):
            value = null_to_empty(value)
        columns.append(value.alias(_FIELD_TO_COLUMN.get(field.name, field.name)))
    return columns


def validate_listing_files(files: DataFrame) -> DataFrame:
    """Add each file's ``run_date``, parsed ``payload`` and first rejection ``reason``, if any.

    For a 'bad_record', ``bad_records``, ``first_bad`` and ``missing_keys`` help locate the invalid records.
    """
    dated = files.withColumn("run_date", listing_file_date("file_name"))
    has_missing_field = " OR ".join(
        f"record.{name} IS NULL" for name in LISTING_RECORD.names
    )
    parsed = with_parsed_json(
        dated, "content", ArrayType(LISTING_RECORD), report_limits=True
    )
    flagged = parsed.withColumn(
        "faults", F.expr(f"transform(payload, record -> {has_missing_field})")
    )
    reason = F.expr("""CASE WHEN run_date IS NULL THEN 'bad_name'
                WHEN is_json IS NULL THEN 'too_large'
                WHEN NOT is_json THEN 'bad_json'
                WHEN payload IS NULL THEN 'not_array'
                WHEN array_contains(faults, true) THEN 'bad_record' END""")
    first_bad_pos = "int(array_position(faults, true))"
    missing_keys = missing_fields(f"get(payload, {first_bad_pos} - 1)", LISTING_RECORD)
    return with_column_evaluated_once(flagged, "reason", reason).select(
        *dated.columns,
        "payload",
        "reason",
        F.expr(
            "if(reason = 'bad_record', size(array_remove(faults, false)), NULL) AS bad_records"
        ),
        F.expr(f"if(reason = 'bad_record', {first_bad_pos}, NULL) AS first_bad"),
        F.when(F.expr("reason = 'bad_record'"), missing_keys).alias("missing_keys"),
    )


def parse_listing_files(files: DataFrame) -> DataFrame:
    """Explode each valid file into one bronze row per record, keeping the file-level columns.

    A rejected or empty file yields one row with a null ``ingest_seq``. Only rejected files keep their content.
    """
    validated = validate_listing_files(files).withColumn(
        "content", F.when(F.isnotnull("reason"), F.col("content"))
    )
    file_columns = schemas.REJECTED_LISTING_FILES.names
    records = F.posexplode_outer(F.when(F.isnull("reason"), F.col("payload"))).alias(
        "position", "record"
    )
    return validated.select(*file_columns, records).select(
        *file_columns,
        *_bronze_columns("record", LISTING_RECORD),
        F.expr("file_id AS batch_seq"),
        F.expr("position + 1L AS ingest_seq"),
    )


def load_listing_files(
    lake: Lake, files: DataFrame | str, run_date: dt.date | None = None
) -> int:
    """Append listing files from a DataFrame or directory to the bronze history; return the number of rows added.

    If ``run_date`` is set, only that date's files are loaded, and finding none is an error. Files without a
    ``file_id`` are numbered by date and feed, continuing from the last stored batch. Reloading a file appends
    duplicates; silver deduplicates them, keeping the first copy.
    """
    if isinstance(files, str):
        files = scan_listing_files(
            lake.spark, files, f"*{run_date:%Y%m%d}*" if run_date else "*"
        )
    if run_date is not None:
        files = files.filter(listing_file_date("file_name") == run_date)
        if files.isEmpty():
            raise FileNotFoundError(f"there is no listing file for {run_date}")
    max_batch_seq = lake.listing_loads.highest()
    if max_batch_seq is None:
        max_batch_seq = (
            highest(lake.bronze_listings.read(), "batch_seq")
            if lake.bronze_listings.exists()
            else 0
        )
    if "file_id" not in files.columns:
        files = with_increasing_id(
            files, "file_id", ["file_name", "feed_id"], max_batch_seq
        )
    parsed, metrics = materialize_measured(
        parse_listing_files(files),
        records=F.count("ingest_seq"),
        rejected=F.count("reason"),
        last=F.max("batch_seq"),
    )
    # Record the high-water mark before writing, so sequence numbers are not reused after a partial load.
    if metrics["records"] and metrics["last"] > max_batch_seq:
        lake.listing_loads.add(metrics["last"])
    records = parsed.filter("ingest_seq IS NOT NULL").hint("rebalance", "run_date")
    writes = [
        lambda: lake.bronze_listings.settled().append_counted(
            records, metrics["records"]
        )
    ]
    if metrics["rejected"]:
        writes.append(lambda: quarantine_listing_files(lake, parsed))
    return run_concurrently(lake.spark, *writes)[0]


def quarantine_listing_files(lake: Lake, validated: DataFrame) -> int:
    """Quarantine rejected listing files with their content and reason, skipping those already quarantined."""
    return lake.rejected_listings.insert_new(
        validated.filter("reason IS NOT NULL"), ["feed_id", "file_name"]
    )


def extract_detail_file_ids(files: DataFrame) -> DataFrame:
    """Select the ``*.json`` files and parse ``name_id`` from each file name. Other files are not film documents."""
    return files.filter(F.col("file_name").endswith(".json")).select(
        "file_name", detail_file_id("file_name").alias("name_id"), "content"
    )


def filter_new_detail_files(files: DataFrame, movies: DataFrame) -> DataFrame:
    """Drop files whose ``name_id`` matches an existing film, to avoid parsing them."""
    return null_safe_anti_join(
        files, movies.selectExpr("movie_id AS name_id").dropna(), ["name_id"]
    )


def parse_detail_files(files: DataFrame) -> DataFrame:
    """Parse each file into film columns or its first rejection ``reason``. Only rejected files keep their content."""
    reason = F.expr("""CASE WHEN name_id IS NULL THEN 'bad_name'
                WHEN is_json IS NULL THEN 'too_large'
                WHEN NOT is_json THEN 'bad_json'
                WHEN payload IS NULL THEN 'not_object' END""")
    parsed = with_parsed_json(files, "content", FILM_DOCUMENT, report_limits=True)
    return with_column_evaluated_once(parsed, "reason", reason).select(
        "file_name",
        "name_id",
        "reason",
        F.expr("if(reason IS NULL, NULL, content) AS content"),
        *_bronze_columns("payload", FILM_DOCUMENT),
    )


def split_detail_files(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed files into accepted film rows and rejected files."""
    accepted = parsed.filter("reason IS NULL").select(
        "file_name", *schemas.FILM_DETAILS.names
    )
    return accepted, parsed.filter("reason IS NOT NULL").select(
        *schemas.REJECTED_DETAIL_FILES.names
    )


def load_detail_files(lake: Lake, files: DataFrame | str, load_date: dt.date) -> int:
    """Insert new films from a DataFrame or directory of documents; return the number of rows added.

    The film id comes from the document content, not the file name. Existing films are never updated.
    """
    if isinstance(files, str):
        files = scan_detail_files(lake.spark, files)
    existing = lake.bronze_movies.settled().read()
    parsed = parse_detail_files(
        filter_new_detail_files(extract_detail_file_ids(files), existing)
    )
    existing_ids = existing.selectExpr("movie_id AS stored_id").distinct()
    new_rows = parsed.join(
        existing_ids, F.expr("movie_id <=> stored_id AND reason IS NULL"), "left_anti"
    )
    (validated, metrics), max_seq = run_concurrently(
        lake.spark,
        lambda: materialize_measured(
            new_rows,
            accepted=F.expr("count_if(reason IS NULL)"),
            rejected=F.count("reason"),
        ),
        lambda: highest(existing, "load_seq"),
    )
    accepted, rejected = split_detail_files(validated)
    films = with_increasing_id(accepted, "load_seq", ["file_name"], max_seq).withColumn(
        "load_date", F.lit(load_date)
    )
    writes = [lambda: lake.bronze_movies.append_counted(films, metrics["accepted"])]
    if metrics["rejected"]:
        writes.append(lambda: lake.rejected_details.insert_new(rejected, ["file_name"]))
    return run_concurrently(lake.spark, *writes)[0]


def load_landed_details(lake: Lake, load_date: dt.date) -> int:
    """Load raw partitions up to ``load_date`` that have new documents; return the number of rows added.

    Documents are never refetched, so none may be skipped, even if daily runs are out of order or abandoned.
    Partitions after ``load_date`` stay pending until a run for their date or a later one.
    """
    landed_sizes = {
        day.isoformat(): size
        for day, size in lake.raw_details.day_sizes().items()
        if day <= load_date
    }
    last_load_id = lake.detail_loads.highest()
    loaded_sizes = (
        {} if last_load_id is None else json.loads(lake.detail_loads[last_load_id])
    )
    pending_dates = [
        dt.date.fromisoformat(day)
        for day in landed_sizes
        if landed_sizes[day] != loaded_sizes.get(day)
    ]
    if not pending_dates:
        return 0
    inserted_count = load_detail_files(
        lake, lake.raw_details.read(pending_dates), load_date
    )
    lake.detail_loads.add(
        0 if last_load_id is None else last_load_id + 1,
        json.dumps(loaded_sizes | landed_sizes),
    )
    return inserted_count
