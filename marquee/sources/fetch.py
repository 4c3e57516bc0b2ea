"""Call a remote service once per key, from the executors."""

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from http.client import HTTPException
from itertools import batched, count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from marquee import schemas
from marquee.runtime.workspace import materialize

# Takes the values of one key and returns the HTTP status and the response body.
Fetch = Callable[..., tuple[int | None, str | None]]

# Sentinel status for a page that was not requested because the caller's page limit was reached.
NOT_REQUESTED = 0

_RESPONSE_SCHEMA = schemas.struct(http_status=schemas.INT, body=schemas.STRING)
_RESPONSE_BATCH_SIZE = 500


def http_get(url_template: str, timeout: float = 30.0) -> Fetch:
    """Build a ``Fetch`` that requests ``url_template``, substituting the key values for ``{0}``, ``{1}``, etc."""

    def get(*key) -> tuple[int, str]:
        try:
            response = urllib.request.urlopen(
                url_template.format(*key), timeout=timeout
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status or 200, response.read().decode(errors="replace")

    return get


def _catch_connection_errors(fetch: Fetch) -> Fetch:
    """Wrap ``fetch`` so connection errors and truncated responses return a null status instead of failing the job."""

    def safe_fetch(*key) -> tuple[int | None, str | None]:
        try:
            return fetch(*key)
        except (OSError, HTTPException):
            return None, None

    return safe_fetch


def _fetch_on_executors(
    keys: DataFrame,
    fetch_rows: Callable[..., Iterable],
    response_schema: StructType,
    num_partitions: int | None,
) -> DataFrame:
    """Call ``fetch_rows`` for each distinct key and materialize the returned rows with their key columns."""
    schema = schemas.struct(keys.schema, response_schema)
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_rows = (
            key
            for batch in batches
            for key in zip(*(column.to_pylist() for column in batch.columns))
        )
        for rows in batched(
            ((*key, *response) for key in key_rows for response in fetch_rows(*key)),
            _RESPONSE_BATCH_SIZE,
        ):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    partitioned_keys = keys.distinct().repartition(
        num_partitions or keys.sparkSession.sparkContext.defaultParallelism,
        *keys.columns,
    )
    return materialize(partitioned_keys.mapInArrow(fetch_partition, schema))


def fetch_each(
    keys: DataFrame, fetch: Fetch, connections: int | None = None
) -> DataFrame:
    """Call ``fetch`` for each distinct row of ``keys`` and add the ``http_status`` and ``body`` columns.

    At most ``connections`` calls run concurrently (default: one per core). A call that raises ``OSError`` or
    ``HTTPException``, e.g. on a timeout or truncated response, yields a null status; any other error fails the job.
    Responses are materialized, so reusing the result does not fetch them again. A retried task does repeat its
    calls, so ``fetch`` must be idempotent, and executors must be able to load it.
    """
    safe_fetch = _catch_connection_errors(fetch)
    return _fetch_on_executors(
        keys, lambda *key: [safe_fetch(*key)], _RESPONSE_SCHEMA, connections
    )


def fetch_pages(
    keys: DataFrame,
    fetch: Fetch,
    limit: int | None = None,
    connections: int | None = None,
) -> DataFrame:
    """Fetch a paginated listing per key. Like :func:`fetch_each`, but ``fetch`` also takes a 1-based ``page_no``.

    Pages are requested in order until one fails, has no ``results``, duplicates the previous page, or reaches
    its reported ``total_pages`` or ``total_results``. If ``limit`` is reached first, the next page is emitted
    with the status ``NOT_REQUESTED``, so that the listing is reported as truncated.
    """
    safe_fetch = _catch_connection_errors(fetch)

    def paginate(*key) -> Iterator[tuple]:
        result_count, previous_response = 0, None
        for page_no in count(1) if limit is None else range(1, limit + 1):
            status, body = safe_fetch(*key, page_no)
            if (status, body) == previous_response:
                return
            yield page_no, *(previous_response := (status, body))
            try:
                page = json.loads(body) if status == 200 else None
            except (TypeError, ValueError, RecursionError):
                return
            if not (
                isinstance(page, dict)
                and isinstance(page.get("results"), list)
                and page["results"]
            ):
                return
            result_count += len(page["results"])
            if (
                page.get("total_pages") == page_no
                or page.get("total_results") == result_count
            ):
                return
        yield limit + 1, NOT_REQUESTED, None

    return _fetch_on_executors(
        keys,
        paginate,
        schemas.struct(schemas.struct(page_no=schemas.INT), _RESPONSE_SCHEMA),
        connections,
    )
