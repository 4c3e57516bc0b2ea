"""Response sources for a daily run: replayed request logs or live API calls."""

import datetime as dt
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.fetch import Fetch, fetch_each, fetch_pages


class Service(Protocol):
    """Interface to the listing and details APIs. Each method may return a superset of the requested rows."""

    def listing_pages(self, run_date: dt.date, landed: DataFrame) -> DataFrame:
        """Return the day's pages, as ``schemas.LISTING_PAGES``, for the feeds not in ``landed``."""

    def detail_responses(self, run_date: dt.date, worklist: DataFrame) -> DataFrame:
        """Return the responses, as ``schemas.DETAIL_RESPONSES``, for the films in ``worklist``."""


@dataclass(frozen=True)
class LoggedService:
    """Replays responses from request logs. A run sees only responses logged on or before its run date."""

    pages: DataFrame
    responses: DataFrame

    def listing_pages(self, run_date: dt.date, landed: DataFrame) -> DataFrame:
        return self.pages.filter(F.col("run_date") == run_date)

    def detail_responses(self, run_date: dt.date, worklist: DataFrame) -> DataFrame:
        return self.responses.filter(F.col("run_date") <= run_date)


@dataclass(frozen=True)
class LiveService:
    """Calls ``fetch_page(feed_id, page_no)`` and ``fetch_film(movie_id)`` from the executors.

    Listings are fetched in full unless ``page_limit`` is set, in which case truncated listings are reported.
    """

    feeds: DataFrame
    fetch_page: Fetch
    fetch_film: Fetch
    page_limit: int | None = None
    connections: int | None = None

    def listing_pages(self, run_date: dt.date, landed: DataFrame) -> DataFrame:
        feeds = self.feeds.join(landed, "feed_id", "left_anti").select("feed_id")
        return _add_response_metadata(
            fetch_pages(feeds, self.fetch_page, self.page_limit, self.connections),
            run_date,
        )

    def detail_responses(self, run_date: dt.date, worklist: DataFrame) -> DataFrame:
        return _add_response_metadata(
            fetch_each(worklist.select("movie_id"), self.fetch_film, self.connections),
            run_date,
        )


def _add_response_metadata(responses: DataFrame, run_date: dt.date) -> DataFrame:
    # Each request is made once per run, so responses need no ordering and response_id can be constant.
    return responses.withColumns(
        {"response_id": F.lit(0).cast("bigint"), "run_date": F.lit(run_date)}
    )
