"""Apply updates and backfills from raw documents to the film table, which an insert-only merge cannot do."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from marquee.functions.arrays import null_to_empty
from marquee.functions.file_names import detail_file_name
from marquee.functions.json_values import cast_variant
from marquee.functions.numbers import positive_or_null
from marquee.operators.keys import first_per_key
from marquee.operators.parsing import with_parsed_json
from marquee.plans.lake import Lake
from marquee.plans.silver import clean_details
from marquee.schemas import DOUBLE, LONG, STRING, struct
from marquee.sources.versioned import VersionedTable

EDITABLE_FIELDS = struct(title=STRING, runtime=LONG, budget=LONG, homepage=STRING)
BACKFILL_FIELDS = struct(revenue=LONG, tagline=STRING)


def _parse_json_objects(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Replace ``json_col`` with a typed ``document`` struct, dropping rows that are not JSON objects."""
    parsed = with_parsed_json(df, json_col, schema).filter("payload IS NOT NULL")
    return parsed.select(
        *df.drop(json_col).columns, cast_variant("payload", schema).alias("document")
    )


def _apply_latest_edits(
    films: DataFrame, files: DataFrame, join_type: str
) -> DataFrame:
    """Update each film from its latest document, ignoring fields that are missing, null or of the wrong type."""
    documents = _parse_json_objects(
        files.filter(F.col("file_name").endswith(".json")),
        "content",
        struct(EDITABLE_FIELDS, id=LONG),
    )
    keyed_documents = documents.withColumn("movie_id", F.col("document.id")).filter(
        "movie_id IS NOT NULL"
    )
    latest_documents = first_per_key(
        keyed_documents, ["movie_id"], [F.desc("landed_at"), F.desc("file_name")]
    )
    joined = films.join(
        latest_documents.select("movie_id", "document"), "movie_id", join_type
    )
    return joined.withColumns(
        {name: F.coalesce(f"document.{name}", name) for name in EDITABLE_FIELDS.names}
    )


def upsert_details(table: VersionedTable, files: DataFrame) -> None:
    """Upsert the editable fields of each film's latest document into the film table.

    Fields that are missing, null or of the wrong type keep their stored value.
    """
    array_defaults = {
        field.name: null_to_empty(field.name)
        for field in table.schema
        if isinstance(field.dataType, ArrayType)
    }
    table.publish(
        _apply_latest_edits(table.read(), files, "full").withColumns(array_defaults)
    )


def update_stored_films(lake: Lake, files: DataFrame) -> None:
    """Update existing films in bronze and silver from newer documents. Rerun to recover from an interruption.

    New films are left to the bronze load, which ingests all of their fields.
    """
    lake.bronze_movies.publish(
        _apply_latest_edits(lake.bronze_movies.settled().read(), files, "left")
    )
    films_in_silver = lake.bronze_movies.read().join(
        lake.silver_details.settled().read(), "movie_id", "left_semi"
    )
    lake.silver_details.publish(clean_details(films_in_silver))


def diff_film_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each film's editable fields in ``after`` with an action of 'inserted', 'updated' or 'unchanged'."""
    editable_values = F.struct(*EDITABLE_FIELDS.names)
    action = (
        F.when(F.isnull("earlier"), "inserted")
        .when(F.col("earlier") == editable_values, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(
        before.select("movie_id", editable_values.alias("earlier")), "movie_id", "left"
    )
    return joined.select("movie_id", *EDITABLE_FIELDS.names, action.alias("action"))


def backfill_fields(
    table: VersionedTable, files: DataFrame, responses: DataFrame
) -> VersionedTable:
    """Backfill revenue, tagline and return on budget, and return the table with its extended schema.

    Values come from the film's raw file, falling back to its latest valid response. ``origin`` records the source.
    """
    from_files = files.selectExpr(
        "file_name", "'file' AS origin", "NULL AS response_id", "content"
    )
    from_responses = responses.filter("http_status = 200").select(
        detail_file_name("movie_id"), F.lit("response"), "response_id", "body"
    )
    documents = _parse_json_objects(
        from_files.union(from_responses), "content", BACKFILL_FIELDS
    )
    preferred_documents = first_per_key(
        documents, ["file_name"], [F.desc_nulls_first("response_id")]
    )
    backfill_values = preferred_documents.selectExpr(
        "file_name AS document_name", "origin", "document.*"
    )
    films = table.read().join(
        backfill_values, detail_file_name("movie_id") == F.col("document_name"), "left"
    )
    extended_table = replace(
        table,
        schema=struct(
            table.schema, BACKFILL_FIELDS, origin=STRING, return_ratio=DOUBLE
        ),
    )
    return_ratio = positive_or_null("revenue") / positive_or_null("budget")
    extended_table.publish(
        films.fillna({"origin": "none"}).withColumn("return_ratio", return_ratio)
    )
    return extended_table
