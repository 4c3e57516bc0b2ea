"""Orchestrate the daily pipeline from API responses through raw, bronze and silver to the dimensions.

Stages exchange data only through persisted tables, so any stage can run on its own and a partial or completed
day can safely be rerun: only the bronze history gains duplicates, and silver removes them.
"""

import datetime as dt
import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import bronze, dimensions, extract, silver
from marquee.plans.lake import Lake
from marquee.plans.services import Service
from marquee.runtime.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

# Stages in the same layer write to different tables and run concurrently.
RAW_LAYERS = (("extract_listings",), ("extract_details",))
BRONZE_LAYERS = (("bronze_snapshots", "bronze_details"),)
SILVER_LAYERS = (
    ("silver_snapshots", "silver_details"),
    ("dim_countries", "dim_languages", "dim_genres"),
)
STAGES = tuple(
    stage for layer in RAW_LAYERS + BRONZE_LAYERS + SILVER_LAYERS for stage in layer
)


class StageError(RuntimeError):
    """Raised when a stage fails, aborting the run before the next layer."""


@dataclass
class DailyRun:
    """The pipeline stages for one run date. Each returns the number of rows written."""

    lake: Lake
    run_date: dt.date
    service: Service
    country_codes: dimensions.Source
    language_codes: dimensions.Source
    _found: dimensions.NewCodes | None = field(default=None, init=False)
    _finding: Lock = field(default_factory=Lock, init=False)

    def _listings(self) -> DataFrame:
        return self.lake.raw_listings.read([self.run_date])

    def _new_codes(self) -> dimensions.NewCodes:
        """Find and cache the new codes, so the three dimension stages share one scan of the films."""
        lake = self.lake
        with self._finding:
            if self._found is None:
                self._found = dimensions.NewCodes.find(
                    lake, lake.bronze_movies.read(), lake.ledger.read()
                )
            return self._found

    def extract_listings(self) -> int:
        pages = self.service.listing_pages(self.run_date, self._listings())
        return extract.land_listings(self.lake, pages, [self.run_date])

    def extract_details(self) -> int:
        lake = self.lake
        lazy_worklist = extract.fetch_worklist(
            self._listings(), lake.bronze_movies.read(), lake.raw_details.read()
        )
        worklist = materialize(lazy_worklist)
        return extract.land_details(
            lake,
            worklist,
            self.service.detail_responses(self.run_date, worklist),
            self.run_date,
        )

    def bronze_snapshots(self) -> int:
        return bronze.load_listing_files(self.lake, self._listings())

    def bronze_details(self) -> int:
        return bronze.load_landed_details(self.lake, self.run_date)

    def silver_snapshots(self) -> int:
        return silver.build_snapshots(self.lake, self.lake.bronze_listings.read())

    def silver_details(self) -> int:
        return silver.build_details(self.lake, self.lake.bronze_movies.settled().read())

    def dim_countries(self) -> int:
        return self._new_codes().insert_countries(self.country_codes)

    def dim_languages(self) -> int:
        return self._new_codes().insert_languages(self.language_codes)

    def dim_genres(self) -> int:
        return self._new_codes().insert_genres()


def refresh(
    spark: SparkSession,
    root: str,
    run_dates: Iterable[dt.date],
    service: Service,
    country_codes: dimensions.Source,
    language_codes: dimensions.Source,
    stages: Collection[str] = STAGES,
    before_stage: Callable[[dt.date, str], None] | None = None,
) -> Lake:
    """Run ``stages`` for each of ``run_dates``, oldest first, on the lake at ``root``.

    Every outcome is recorded in the lake's ``stage_log``, and a failure raises :class:`StageError`.
    The ``before_stage`` hook receives the run date and stage name, and can abort the run by raising.

    Extraction is API-bound and silver is cluster-bound, and neither writes what the other reads. Each day's
    extraction therefore overlaps the previous day's silver stages. Its bronze load starts only after they succeed.
    """
    unknown = set(stages) - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages {sorted(unknown)}; choose from {STAGES}")
    lake, failed_dates = Lake(spark, root), []

    def run_stage(daily_run: DailyRun, stage: str) -> None:
        try:
            if before_stage:
                before_stage(daily_run.run_date, stage)
            row_count = getattr(daily_run, stage)()
        except Exception as error:
            failed_dates.append(daily_run.run_date)
            lake.log_stage(
                daily_run.run_date, stage, error=f"{type(error).__name__}: {error}"
            )
            raise StageError(f"{stage} failed for {daily_run.run_date}") from error
        lake.log_stage(daily_run.run_date, stage, row_count)
        log.info("%s %s wrote %d rows", daily_run.run_date, stage, row_count)

    def run_layers(daily_run: DailyRun | None, layers: Sequence[Sequence[str]]) -> None:
        for layer in layers:
            if daily_run is None or any(
                run_date < daily_run.run_date for run_date in failed_dates
            ):
                return
            run_concurrently(
                spark,
                *[
                    partial(run_stage, daily_run, stage)
                    for stage in layer
                    if stage in stages
                ],
            )

    daily_runs = [
        DailyRun(lake, run_date, service, country_codes, language_codes)
        for run_date in sorted(run_dates)
    ]
    for previous, current in pairwise([None, *daily_runs, None]):
        run_concurrently(
            spark,
            partial(run_layers, previous, SILVER_LAYERS),
            partial(run_layers, current, RAW_LAYERS),
        )
        run_layers(current, BRONZE_LAYERS)
    return lake
