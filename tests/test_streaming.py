"""Test that streaming results are unaffected by crashes between writes or by how the input is batched."""

import pytest
from pyspark.errors import StreamingQueryException

from marquee import views
from marquee.analytics import monitoring
from marquee.operators.keys import split_by_range
from marquee.runtime import filesystem
from marquee.sources.dataset import Dataset
from marquee.streaming import activity, ingest, listings
from marquee.streaming.job import replay
from tests.support import assert_rows, day, make_df, sql_rows

ORDER_COLUMNS = {
    "bronze_listings": "batch_seq",
    "listing_files": "file_id",
    "detail_responses": "response_id",
}

# Job name -> (job class, input tables, output table in which to inject a write failure).
JOBS = {
    "stream_bronze_snapshots": (ingest.BronzeListings, ["listing_files"], "quarantine"),
    "stream_details_merge": (ingest.FilmDetails, ["detail_responses"], "unusable"),
    "stream_fetch_matching": (
        ingest.FetchMatching,
        ["listing_files", "detail_responses"],
        "pairs",
    ),
    "stream_snapshot_dedup": (
        listings.FirstSnapshots,
        ["bronze_listings"],
        "snapshots",
    ),
    "stream_late_routing": (listings.LateRouting, ["bronze_listings"], "routed"),
    "stream_vote_milestones": (listings.VoteMilestones, ["bronze_listings"], "alerts"),
    "stream_weekly_activity": (activity.WeeklyActivity, ["bronze_listings"], "figures"),
    "stream_genre_activity": (activity.GenreActivity, ["bronze_listings"], "figures"),
    "stream_listing_sessions": (activity.ListingRuns, ["bronze_listings"], "runs"),
}


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


def make_job(name: str, data: Dataset, path):
    job_class = JOBS[name][0]
    extra_args = (
        [views.films(data["bronze_movies"])]
        if job_class is activity.GenreActivity
        else []
    )
    return job_class(data.spark, str(path), *extra_args)


@pytest.mark.parametrize("name", JOBS)
def test_mid_batch_crash_causes_no_data_loss_or_duplicates(
    data, tmp_path, monkeypatch, name
):
    _, tables, failing_table = JOBS[name]
    create_file = filesystem.create_file

    def crash_before_publishing(spark, path, *content):
        if f"/{failing_table}/_published/0/0/1." in path:
            raise OSError("lost the machine")
        create_file(spark, path, *content)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the machine"
    ):
        patch.setattr(filesystem, "create_file", crash_before_publishing)
        replay(
            make_job(name, data, tmp_path),
            *[split_by_range(data[table], ORDER_COLUMNS[table], 2) for table in tables],
        )
    restarted_job = make_job(name, data, tmp_path)
    restarted_job.catch_up(*map(str, sorted(tmp_path.glob("inbox_*"))))
    assert_rows(restarted_job.read(), sql_rows(name, data.folder))


@pytest.mark.parametrize("name", ["stream_weekly_activity", "stream_listing_sessions"])
def test_handles_overlapping_and_out_of_order_batches(data, tmp_path, name):
    listings_df = data["bronze_listings"]
    batches = [listings_df.sample(0.4, seed=1), listings_df]
    assert_rows(
        replay(make_job(name, data, tmp_path), batches), sql_rows(name, data.folder)
    )


@pytest.mark.parametrize(
    "name", ["stream_snapshot_dedup", "stream_late_routing", "stream_vote_milestones"]
)
def test_handles_load_split_across_micro_batches(data, tmp_path, name):
    rows = sorted(
        data["bronze_listings"].collect(),
        key=lambda row: (row.batch_seq, row.ingest_seq),
    )
    split_index = next(
        n
        for n in range(len(rows) // 2, len(rows))
        if rows[n - 1].batch_seq == rows[n].batch_seq
    )
    batches = [
        make_df(data.spark, chunk, data["bronze_listings"].schema)
        for chunk in (rows[:split_index], rows[split_index:])
    ]
    assert_rows(
        replay(make_job(name, data, tmp_path), batches), sql_rows(name, data.folder)
    )


def test_fetch_matching_emits_each_pair_once_when_responses_arrive_first(
    data, tmp_path
):
    files_df = data["listing_files"]
    responses_df = data["detail_responses"]
    pairs_df = replay(
        make_job("stream_fetch_matching", data, tmp_path),
        [files_df.limit(0), files_df],
        [responses_df, responses_df],
    )
    assert_rows(pairs_df, sql_rows("stream_fetch_matching", data.folder))


def test_streaming_summaries_match_batch_query_after_micro_batch_retry(
    data, tmp_path, monkeypatch
):
    listings_df = data["bronze_listings"]
    job = activity.DailyVolume(data.spark, str(tmp_path))
    first_df, second_df = split_by_range(listings_df, "batch_seq", 2)
    process = job.process

    def crash_after_publishing(batch_df, batch_id):
        process(batch_df, batch_id)
        raise OSError("lost the machine")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the machine"
    ):
        patch.setattr(job, "process", crash_after_publishing)
        replay(job, [first_df])
    assert_rows(
        replay(job, [second_df]),
        monitoring.approx_rolling_film_counts(
            monitoring.daily_summaries(listings_df)
        ).collect(),
    )


def test_late_and_invalid_rows_are_routed_to_separate_directories(spark, tmp_path):
    job = listings.LateRouting(spark, str(tmp_path))
    events = [(None, 20), (1, 13), (2, 12), (3, 21)]
    rows = [
        (movie_id, "A", 5.0, 1, 1.0, day(offset), batch_seq, 1)
        for batch_seq, (movie_id, offset) in enumerate(events)
    ]
    replay(job, [make_df(spark, rows, job.inputs[0])])
    for route, expected in (
        ("invalid", rows[:1]),
        ("backfill", rows[2:3]),
        ("current", rows[1::2]),
    ):
        assert_rows(job.rows(route), expected)


def test_late_row_merges_two_sessions(spark, tmp_path):
    job = activity.ListingRuns(spark, str(tmp_path))

    def replay_days(*offsets):
        return replay(
            job,
            [
                make_df(
                    spark,
                    [(1, day(offset), float(offset)) for offset in offsets],
                    job.inputs[0],
                )
            ],
        )

    assert_rows(
        replay_days(1, 4, 8), [(1, day(1), day(4), 2, 4.0), (1, day(8), day(8), 1, 8.0)]
    )
    assert_rows(replay_days(5), [(1, day(1), day(8), 4, 8.0)])


@pytest.mark.parametrize(
    "kind, state", [(activity.ListingRuns, "runs"), (listings.VoteMilestones, "highs")]
)
def test_batch_writes_state_only_for_updated_movie(spark, data, tmp_path, kind, state):
    initial_rows = [
        (movie_id, "A", 5.0, 10, 1.0, day(1), 1, movie_id) for movie_id in range(50)
    ]
    batches = [initial_rows, [(7, "A", 5.0, 200, 1.0, day(2), 2, 1)]]
    job = kind(spark, str(tmp_path))
    replay(
        job, [make_df(spark, rows, data["bronze_listings"].schema) for rows in batches]
    )
    assert_rows(
        spark.read.parquet(getattr(job, state).folders()[-1]).select("movie_id"), [(7,)]
    )
    assert getattr(job, state).read().count() == 50
