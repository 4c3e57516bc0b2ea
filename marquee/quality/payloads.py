"""API response audits: request outcomes and payload schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, VariantType

from marquee.functions.file_names import listing_file_date
from marquee.functions.json_values import json_type
from marquee.operators.parsing import with_parsed_json
from marquee.runtime.workspace import materialize_measured
from marquee.schemas import LONG, STRING, struct

_OBJECT_PROBE_SCHEMA = struct(id=LONG)
_VARIANT_MAP_SCHEMA = MapType(STRING, VariantType())
_RESPONSE_OUTCOMES = ("usable", "broken", "throttled", "timeouts", "other_errors")
_ENDPOINTS = ("listing", "details")


def _summarize_endpoint_health(
    responses: DataFrame, endpoint: str, target_keys: list[str]
) -> DataFrame:
    outcome = F.expr(
        """CASE WHEN http_status = 200 THEN if(payload IS NULL, 'broken', 'usable')
                WHEN http_status = 429 THEN 'throttled'
                WHEN http_status IS NULL THEN 'timeouts'
                ELSE 'other_errors' END AS ending"""
    )
    # Classify responses before deduplicating to avoid shuffling their bodies.
    classified = (
        with_parsed_json(responses, "body", _OBJECT_PROBE_SCHEMA)
        .select("response_id", "run_date", *target_keys, outcome)
        .distinct()
    )
    target_counts = classified.groupBy("run_date", *target_keys).agg(
        F.count("*").alias("responses"),
        *[
            F.expr(f"count_if(ending = '{name}') AS {name}")
            for name in _RESPONSE_OUTCOMES
        ],
    )
    return target_counts.groupBy(F.lit(endpoint).alias("endpoint"), "run_date").agg(
        *[F.sum(name).alias(name) for name in ("responses", *_RESPONSE_OUTCOMES)],
        F.expr("count(*) AS targets"),
        F.expr("count_if(usable = 0) AS unresolved"),
    )


def fetch_health(listing_pages: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Count request outcomes, and pages or films with no usable response, per endpoint and day."""
    listing_health = _summarize_endpoint_health(
        listing_pages, "listing", ["feed_id", "page_no"]
    )
    return listing_health.unionByName(
        _summarize_endpoint_health(detail_responses, "details", ["movie_id"])
    )


def schema_drift(listing_files: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Return the record count, record share and date range per endpoint, top-level field and JSON type."""
    files = listing_files.select(
        listing_file_date("file_name").alias("run_date"), "content"
    ).dropna()
    parsed_listings = with_parsed_json(files, "content", ArrayType(_VARIANT_MAP_SCHEMA))
    responses = (
        detail_responses.filter("http_status = 200")
        .select("response_id", "run_date", "body")
        .distinct()
    )
    records = parsed_listings.selectExpr(
        "'listing' AS endpoint", "run_date", "explode(payload) AS record"
    ).unionByName(
        with_parsed_json(responses, "body", _VARIANT_MAP_SCHEMA).selectExpr(
            "'details' AS endpoint", "run_date", "explode(array(payload)) AS record"
        )
    )
    # Append a null field to every record so that the same pass also computes the record totals.
    fields = records.filter("record IS NOT NULL").selectExpr(
        "endpoint",
        "run_date",
        "inline(array_append(map_entries(record), NULL)) AS (field, value)",
    )
    counts = fields.groupBy(
        "endpoint", "field", json_type("value").alias("json_type")
    ).agg(
        F.count("*").alias("record_count"),
        F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"),
    )
    counts, totals = materialize_measured(
        counts,
        **{
            name: F.expr(
                f"max(if(endpoint = '{name}' AND field IS NULL, record_count, NULL))"
            )
            for name in _ENDPOINTS
        },
    )
    endpoint_total = F.coalesce(
        *[F.when(F.col("endpoint") == name, total) for name, total in totals.items()]
    )
    return counts.filter("field IS NOT NULL").select(
        "endpoint",
        "field",
        "json_type",
        "record_count",
        (F.col("record_count") / endpoint_total).alias("record_share"),
        "first_date",
        "last_date",
    )
