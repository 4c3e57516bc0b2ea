"""Test that physical query plans scale to large inputs."""

import re

import pytest

from marquee import catalog, views
from marquee.operators.keys import lookup_join
from marquee.plans import bronze, dimensions, extract
from marquee.plans.lake import Lake
from marquee.sources.dataset import Dataset

QUERIES = catalog.queries()


@pytest.fixture
def plan(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def data(spark, tiny_dir):
    """Return the dataset in a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Dataset(session, tiny_dir)


def test_clean_history_deduplicates_before_shuffle_and_prunes_columns(plan, data):
    plan_text = plan(
        views.clean_history(data["bronze_listings"]).select("vote_average")
    )
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan_text)
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(run_date)]" in plan_text
    assert "title" not in plan_text and "popularity" not in plan_text


def test_days_listed_are_counted_without_shuffling_by_run_date(plan, data):
    assert not re.search(
        r"hashpartitioning\([^)]*run_date",
        plan(views.spans(views.showings(data["bronze_listings"]))),
    )


def test_json_is_parsed_once_regardless_of_filters(plan, data):
    accepted_df, _ = bronze.split_detail_files(
        bronze.parse_detail_files(bronze.extract_detail_file_ids(data["detail_files"]))
    )
    records_df = bronze.parse_listing_files(data["listing_files"]).filter(
        "reason IS NULL AND movie_id > 0"
    )
    for parsed_df in (
        accepted_df,
        records_df,
        extract.sightings(data["listing_files"]),
    ):
        assert plan(parsed_df).count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    [
        "bronze_profile",
        "head_tail_rows",
        "fetch_health",
        "referential_integrity",
        "snapshot_conflicts",
        "time_in_cinemas",
        "listing_spells",
        "daily_turnover",
        "survival_curve",
        "daily_top_films",
        "filled_daily_series",
        "catalogue_cube",
        "company_scorecard",
    ],
)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(plan, data, name):
    plan_text = plan(QUERIES[name](data.spark, data.folder))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|rangepartitioning", plan_text
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan_text
    )


@pytest.mark.parametrize(
    "name",
    ["ledger_semi_join", "fetch_worklist", "tenure_by_country", "company_scorecard"],
)
def test_tables_of_unknown_size_have_no_broadcast_hint(plan, data, name):
    assert "Broadcast" not in plan(QUERIES[name](data.spark, data.folder))


def test_lookup_is_broadcast_only_within_size_threshold(plan, data):
    movies_df = data["bronze_movies"]
    codes_df = data["language_codes"].toDF("original_language", "name")
    assert "BroadcastHashJoin" in plan(
        lookup_join(movies_df, codes_df, "original_language", "movie_id")
    )
    assert "Broadcast" not in plan(
        lookup_join(
            movies_df, codes_df, "original_language", "movie_id", broadcast_bytes=100
        )
    )


def test_movies_with_existing_codes_are_filtered_before_shuffle(plan, data, tmp_path):
    lake = Lake(data.spark, str(tmp_path))
    movies_df = data["bronze_movies"]
    ledger_df = data["movie_ledger"]
    initial_codes = dimensions.NewCodes.find(lake, movies_df, ledger_df)
    assert initial_codes.insert_countries(
        data["country_codes"]
    ) and initial_codes.insert_languages(data["language_codes"])
    new_codes_df = dimensions.find_new_codes(
        lake, movies_df, ledger_df, ["dim_countries", "dim_languages"]
    )
    plan_text = plan(new_codes_df)
    assert new_codes_df.isEmpty() and set(
        re.findall(r"hashpartitioning\((\w+)", plan_text)
    ) == {"movie_id"}
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)
    assert plan_nodes.index("BroadcastHashJoin") < plan_nodes.index("Exchange")
