"""End-to-end tests for the daily refresh and the CLI, using synthetic service responses."""

import json
from threading import Event

import pytest

from marquee import cli, schemas
from marquee.plans.lake import Lake
from marquee.plans.refresh import STAGES, StageError, refresh
from marquee.plans.services import LiveService, LoggedService
from marquee.sources.dataset import Dataset
from marquee.sources.fetch import NOT_REQUESTED
from tests.support import assert_rows, day, snapshot_files, make_df

TABLES = (
    "silver_snapshots",
    "silver_details",
    "ledger",
    "dim_countries",
    "dim_languages",
    "dim_genres",
)


@pytest.fixture
def run(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    service = LoggedService(data["listing_pages"], data["detail_responses"])

    def run_refresh(root, on=day(100), **options):
        return refresh(
            spark,
            str(root),
            [on],
            service,
            data["country_codes"],
            data["language_codes"],
            **options,
        )

    return run_refresh


def test_failed_stage_aborts_run_and_restart_matches_uninterrupted_run(
    run, lake, tmp_path
):
    def inject_failure(_, stage):
        if stage == "bronze_details":
            raise OSError("disk full")

    with pytest.raises(StageError, match="bronze_details"):
        run(lake.root, before_stage=inject_failure)
    outcomes = [(stage, "completed", None) for stage in STAGES[:3]]
    outcomes.append(("bronze_details", "failed", "OSError: disk full"))
    assert_rows(lake.stage_log.read().select("stage", "outcome", "error"), outcomes)
    assert not lake.silver_snapshots.folders()

    raw_files_before = snapshot_files(f"{lake.root}/raw")
    for stage in STAGES:
        run(lake.root, stages=[stage])
    assert snapshot_files(f"{lake.root}/raw") == raw_files_before
    baseline_lake = run(tmp_path / "undisturbed")
    for name in TABLES:
        expected = getattr(baseline_lake, name).read().collect()
        assert expected
        assert_rows(getattr(lake, name).read(), expected)


def test_details_from_incomplete_run_are_loaded_by_next_run(run, lake):
    run(lake.root, stages=STAGES[:2])
    run(lake.root, on=day(101), stages=["bronze_details"])
    loaded_count = lake.bronze_movies.read().count()
    assert (
        0
        < loaded_count
        == lake.raw_details.read().count() - lake.rejected_details.read().count()
    )


def make_page_body(*movie_ids: int, **totals: int) -> str:
    records = [
        {
            "id": movie_id,
            "title": "A",
            "vote_average": movie_id,
            "vote_count": 1,
            "popularity": 1,
        }
        for movie_id in movie_ids
    ]
    return json.dumps({"results": records, **totals})


def make_replay_service(spark, movie_ids_by_day: dict[int, tuple]) -> LoggedService:
    """Build a single-feed replay service with the given daily listings and detail responses for movie IDs 0-9."""
    pages = [
        (offset, 1, day(offset), 1, 200, make_page_body(*movie_ids))
        for offset, movie_ids in movie_ids_by_day.items()
    ]
    responses = [
        (movie_id, movie_id, day(1), 200, json.dumps({"id": movie_id, "runtime": 90}))
        for movie_id in range(10)
    ]
    return LoggedService(
        make_df(spark, pages, schemas.LISTING_PAGES),
        make_df(spark, responses, schemas.DETAIL_RESPONSES),
    )


def test_details_from_incomplete_backfill_are_loaded_by_later_run(spark, lake):
    service = make_replay_service(spark, {1: (1,), 2: (2,), 3: (1, 3)})
    load_stages = [*STAGES[:2], "bronze_details"]
    for offset, stages in ((2, load_stages), (1, STAGES[:2]), (3, load_stages)):
        refresh(spark, lake.root, [day(offset)], service, "", "", stages)
    assert_rows(lake.bronze_movies.read().select("movie_id"), [(1,), (2,), (3,)])


def test_extract_overlaps_previous_day_silver_stage_but_load_waits(spark, lake):
    service = make_replay_service(spark, {1: (1,), 2: (2,)})
    fetch_started = Event()
    stages = [*STAGES[:2], "bronze_details", "silver_details"]

    def fail_during_next_fetch(run_date, stage):
        if (run_date, stage) == (day(2), "extract_details"):
            fetch_started.set()
        if stage == "silver_details" and fetch_started.wait(60):
            raise OSError("disk full")

    with pytest.raises(StageError, match=f"silver_details failed for {day(1)}"):
        refresh(
            spark,
            lake.root,
            [day(1), day(2)],
            service,
            "",
            "",
            stages,
            fail_during_next_fetch,
        )
    assert_rows(lake.raw_details.read().select("movie_id"), [(1,), (2,)])
    assert_rows(lake.bronze_movies.read().select("movie_id"), [(1,)])
    refresh(spark, lake.root, [day(1), day(2)], service, "", "", stages)
    assert_rows(
        lake.bronze_movies.read().select("movie_id", "load_date"),
        [(1, day(1)), (2, day(2))],
    )
    assert_rows(lake.silver_details.read().select("movie_id"), [(1,), (2,)])


def test_refresh_reads_and_appends_to_compacted_and_edited_tables(
    spark, lake, tmp_path
):
    service = make_replay_service(spark, {1: (1, 2, 2, 3), 2: (3, 4, 5)})
    baseline_lake = Lake(spark, str(tmp_path / "plain"))
    refresh(spark, baseline_lake.root, [day(1), day(2)], service, "", "", STAGES[0:5:2])
    refresh(spark, lake.root, [day(1)], service, "", "", STAGES[:6])
    (tmp_path / "edits").mkdir()
    (tmp_path / "edits/movie_1.json").write_text('{"id": 1, "runtime": 120}')
    cli.main(["compact", lake.root])
    cli.main(["edit", lake.root, "--details", str(tmp_path / "edits")])
    refresh(spark, lake.root, [day(2)], service, "", "", STAGES[:6])
    assert_rows(
        lake.silver_snapshots.read(), baseline_lake.silver_snapshots.read().collect()
    )
    assert_rows(
        Dataset(spark, lake.root)["bronze_listings"].select("movie_id"),
        zip([1, 2, 3, 3, 4, 5]),
    )
    assert_rows(
        lake.silver_details.read().select("movie_id", "runtime"),
        enumerate([120, 90, 90, 90, 90], start=1),
    )


@pytest.mark.parametrize("limit", [None, 4])
def test_live_pagination_stops_at_last_page_or_http_error_and_reports_truncation(
    spark, lake, tmp_path, limit
):
    page_counts = {1: 7, 2: 7, 3: 4}
    bodies = {
        (feed_id, n): make_page_body(n, total_results=last_page)
        for feed_id, last_page in page_counts.items()
        for n in range(1, last_page + 1)
    }

    def fetch_page(feed_id, page_no):
        (tmp_path / f"asked-{feed_id}-{page_no}").touch(exist_ok=False)
        return (
            (429, None)
            if (feed_id, page_no) == (2, 2)
            else (200, bodies[feed_id, page_no])
        )

    service = LiveService(
        make_df(spark, zip(page_counts), "feed_id long"),
        fetch_page,
        fetch_page,
        limit,
        connections=2,
    )
    refresh(spark, lake.root, [day(1)], service, "", "", STAGES[:1])
    assert_rows(
        lake.raw_listings.read().select("feed_id", "page_count"),
        [(1, limit or 7), (2, 1), (3, 4)],
    )
    problems_df = lake.listing_problems.read().select(
        "feed_id", "stopped_page", "stopped_status"
    )
    assert_rows(problems_df, [(2, 2, 429), *([(1, 5, NOT_REQUESTED)] if limit else [])])
    assert len(list(tmp_path.glob("asked-*"))) == (limit or 7) + 2 + 4


def test_unknown_stage_raises(run, lake):
    with pytest.raises(ValueError, match="gold"):
        run(lake.root, stages=["gold"])


def test_cli_runs_live_refresh_end_to_end(spark, tmp_path, capsys):
    for movie_id in (1, 2, 3):
        record = {
            "id": movie_id,
            "title": "A",
            "vote_average": movie_id,
            "vote_count": 1,
            "popularity": 1,
        }
        (tmp_path / f"page-{movie_id}").write_text(json.dumps({"results": [record]}))
    (tmp_path / "film-1").write_text('{"id": 1, "original_language": "na"}')
    (tmp_path / "countries.csv").write_text("iso2,country_common\n")
    (tmp_path / "languages.csv").write_text("iso_code,language_name\nna,Naese\n")
    options = {
        "listing-url": tmp_path.as_uri() + "/page-{1}",
        "details-url": tmp_path.as_uri() + "/film-{0}",
        "countries": tmp_path / "countries.csv",
        "languages": tmp_path / "languages.csv",
        "date": day(1),
    }
    lake = Lake(spark, str(tmp_path / "lake"))
    cli.main(
        [
            "refresh",
            lake.root,
            *[f"--{name}={value}" for name, value in options.items()],
        ]
    )
    categories_df = lake.silver_snapshots.read().select("movie_id", "rating_category")
    assert_rows(categories_df, [(1, "Mala"), (2, "Regular"), (3, "Excelente")])
    assert_rows(lake.dim_languages.read(), [(1, "na", "Naese")])
    assert_rows(lake.pending_films.read().select("movie_id"), [(2,), (3,)])
    cli.main(["profile", lake.root])
    output = capsys.readouterr().out
    assert "missing:vote_average" in output
    assert all(
        text in output
        for text in ("dim_genres", "dim_countries", "Naese", "Sin título")
    )
    cli.main(
        [
            "query",
            "details_lag",
            "--data-dir",
            lake.root,
            "--output",
            str(tmp_path / "lag"),
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "lag")), [(day(1), 3, 1, 0, 2, None, None)]
    )


def test_cli_lists_queries_and_writes_results(spark, tiny_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "silver_snapshots" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "date_range",
            "--data-dir",
            tiny_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
