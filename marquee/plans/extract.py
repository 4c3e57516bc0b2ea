"""Land API responses in the raw layer: one listing per feed and day, one document per film."""

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marquee.functions.file_names import (
    detail_file_name,
    listing_file_date,
    listing_file_name,
)
from marquee.functions.json_values import cast_variant
from marquee.operators.calendar import distinct_days, date_filter
from marquee.operators.keys import first_per_key
from marquee.operators.parsing import with_parsed_json
from marquee.plans.lake import Lake
from marquee.runtime.workspace import (
    materialize,
    materialize_measured,
    run_concurrently,
)
from marquee.schemas import LISTING_KEY, LONG, SNAPSHOT_KEY, STRING, struct
from marquee.sources.fetch import Fetch, fetch_each

_PAGE_SCHEMA = struct(results=STRING)
_LISTED_IDS_SCHEMA = ArrayType(struct(id=LONG))


def _extract_page_records(pages: DataFrame) -> DataFrame:
    """Extract ``records`` from each page's first response as JSON text without brackets; null if malformed."""
    # Repartition by listing key so that deduplication and page aggregation share one shuffle.
    deduplicated = first_per_key(
        pages.repartition(*LISTING_KEY), [*LISTING_KEY, "page_no"], ["response_id"]
    )
    parsed = with_parsed_json(deduplicated, "body", _PAGE_SCHEMA, report_limits=True)
    # The strict parse would reorder fields and drop duplicate keys, so a second, lenient parse extracts the records.
    # It preserves all fields in order, but strips whitespace and reformats decimals as doubles.
    results = parsed.withColumn(
        "results",
        F.when(F.isnull("payload"), None)
        .when(F.isnull("payload.results"), "[]")
        .when(
            F.col("payload.results").try_cast("array<boolean>").isNotNull(),
            F.from_json("body", _PAGE_SCHEMA).results,
        ),
    )
    return results.selectExpr(
        *LISTING_KEY,
        "page_no",
        "http_status",
        "substring(results, 2, length(results) - 2) AS records",
    )


def assemble_listings(pages: DataFrame) -> DataFrame:
    """Concatenate the pages for each feed and day into one JSON array, ``content``.

    Pages are included in order until the first non-200 response, recorded in ``stopped_page`` and
    ``stopped_status``. If an included page is not a JSON object, or its ``results`` is not an array, it is
    recorded in ``broken_page`` and the ``outcome`` is 'failed' instead of 'landed'.
    """
    non_200_filter = "FILTER (WHERE http_status IS DISTINCT FROM 200)"
    listings = (
        _extract_page_records(pages)
        .groupBy(*LISTING_KEY)
        .agg(
            F.expr("sort_array(collect_list(struct(page_no, records))) AS pages"),
            F.expr(f"min(page_no) {non_200_filter} AS stopped_page"),
            F.expr(f"min_by(http_status, page_no) {non_200_filter} AS stopped_status"),
        )
        .withColumn(
            "taken",
            F.expr(
                "filter(pages, page -> stopped_page IS NULL OR page.page_no < stopped_page)"
            ),
        )
        .withColumn(
            "broken_page",
            F.expr("array_min(filter(taken, page -> page.records IS NULL).page_no)"),
        )
    )
    return listings.withColumn("file_name", listing_file_name("run_date")).selectExpr(
        *LISTING_KEY,
        "file_name",
        "if(broken_page IS NULL, 'landed', 'failed') AS outcome",
        "size(taken) AS page_count",
        "'[' || array_join(array_remove(taken.records, ''), ',') || ']' AS content",
        "stopped_page",
        "stopped_status",
        "broken_page",
    )


def land_listings(
    lake: Lake, pages: DataFrame, run_dates: list[dt.date] | None = None
) -> int:
    """Land the listings for ``run_dates`` (all dates by default); return the number of new listings.

    An existing listing for a feed and day is never overwritten, even if it is partial or empty. Failed or
    truncated listings are reported in ``lake.listing_problems``.
    """
    days = run_dates or distinct_days(pages, "run_date")
    new_pages = pages.filter(date_filter("run_date", days)).join(
        lake.raw_listings.read(days), list(LISTING_KEY), "left_anti"
    )
    is_landed = F.expr("outcome = 'landed'")
    is_problem = F.expr("outcome = 'failed' OR stopped_page IS NOT NULL")
    listings, metrics = materialize_measured(
        assemble_listings(new_pages),
        landed=F.count_if(is_landed),
        problems=F.count_if(is_problem),
    )
    rebalanced = listings.hint("rebalance", "run_date") if len(days) > 1 else listings
    writes = [
        lambda: lake.raw_listings.append_counted(
            rebalanced.filter(is_landed), metrics["landed"]
        )
    ]
    if metrics["problems"]:
        key_columns = [*LISTING_KEY, "outcome"]
        writes.append(
            lambda: lake.listing_problems.insert_new(
                listings.filter(is_problem), key_columns, days
            )
        )
    return run_concurrently(lake.spark, *writes)[0]


def with_listed_ids(files: DataFrame) -> DataFrame:
    """Add ``movie_ids``: each record's integer id or null, in order; null if the content is not a JSON array."""
    ids = cast_variant("payload.id", ArrayType(LONG))
    return with_parsed_json(files, "content", _LISTED_IDS_SCHEMA).select(
        *files.columns, ids.alias("movie_ids")
    )


def sightings(files: DataFrame) -> DataFrame:
    """Return ``movie_id`` and ``listed_date`` for each record with an integer id in a validly named listing file."""
    dated = files.select(
        listing_file_date("file_name").alias("listed_date"), "content"
    ).dropna()
    records = with_parsed_json(dated, "content", _LISTED_IDS_SCHEMA).select(
        "listed_date", F.explode("payload.id").alias("id")
    )
    return records.select(
        cast_variant("id", LONG).alias("movie_id"), "listed_date"
    ).dropna()


def fetch_worklist(
    listing_files: DataFrame, loaded: DataFrame, landed: DataFrame
) -> DataFrame:
    """Return listed films with ``first_listed``, excluding ids in ``loaded`` and file names in ``landed``."""
    return (
        sightings(listing_files)
        .groupBy("movie_id")
        .agg(F.min("listed_date").alias("first_listed"))
        .join(loaded.select("movie_id").distinct(), "movie_id", "left_anti")
        .withColumn("file_name", detail_file_name("movie_id"))
        .join(landed.select("file_name"), "file_name", "left_anti")
        .select("movie_id", "first_listed")
    )


def get_first_successful_responses(
    worklist: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each worklist film's ``outcome``, first HTTP 200 ``content`` and number of preceding ``failed_tries``.

    A film without a 200 is 'pending': all its responses count as failed attempts, and ``last_status`` is the latest
    status. Responses for other films are filtered out first, so the cost scales with the worklist, not the log.
    """
    matched = responses.join(worklist, "movie_id", "left_semi")
    successes = matched.filter("http_status = 200").selectExpr(
        "movie_id", "response_id AS success_id", "body"
    )
    failures = (
        matched.filter("http_status IS DISTINCT FROM 200")
        .selectExpr("movie_id", "response_id AS failure_id", "http_status")
        .distinct()
        .join(
            successes.groupBy("movie_id").agg(F.min("success_id").alias("first_id")),
            "movie_id",
            "left",
        )
        .filter("first_id IS NULL OR failure_id < first_id")
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [worklist, successes, failures],
    )
    return combined.groupBy("movie_id").agg(
        F.expr("if(count(success_id) = 0, 'pending', 'landed') AS outcome"),
        F.expr("count(failure_id) AS failed_tries"),
        F.expr("max_by(http_status, failure_id) AS last_status"),
        F.expr("min_by(body, success_id) AS content"),
    )


def find_unlanded_films(lake: Lake, films: DataFrame) -> DataFrame:
    """Materialize and return the distinct ``movie_id`` values of films with no document in the raw layer."""
    ids = films.select("movie_id").dropna().distinct()
    return materialize(ids.join(lake.raw_details.read(), "movie_id", "left_anti"))


def land_details(
    lake: Lake, worklist: DataFrame, responses: DataFrame, run_date: dt.date
) -> int:
    """Land each worklist film's first successful response unchanged; return the number landed.

    ``worklist`` holds films that have not landed, as returned by :func:`fetch_worklist` or :func:`find_unlanded_films`.
    Films without a successful response are reported in ``lake.pending_films`` and can be retried in a later run.
    """
    is_landed = F.expr("outcome = 'landed'")
    outcomes = get_first_successful_responses(worklist.select("movie_id"), responses)
    films, metrics = materialize_measured(
        outcomes, landed=F.count_if(is_landed), pending=F.count_if(~is_landed)
    )
    films = films.withColumns(
        {"file_name": detail_file_name("movie_id"), "run_date": F.lit(run_date)}
    )
    writes = [
        lambda: lake.raw_details.append_counted(
            films.filter(is_landed), metrics["landed"]
        )
    ]
    if metrics["pending"]:
        writes.append(
            lambda: lake.pending_films.insert_new(
                films.filter(~is_landed), SNAPSHOT_KEY, [run_date]
            )
        )
    return run_concurrently(lake.spark, *writes)[0]


def fetch_details(
    lake: Lake,
    films: DataFrame,
    fetch: Fetch,
    run_date: dt.date,
    connections: int | None = None,
) -> int:
    """Call ``fetch(movie_id)`` once for each distinct film that has not landed, and land the successful responses."""
    worklist = find_unlanded_films(lake, films)
    responses = fetch_each(worklist, fetch, connections).withColumn(
        "response_id", F.lit(0)
    )
    return land_details(lake, worklist, responses, run_date)
