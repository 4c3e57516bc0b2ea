"""Test table storage, file I/O and HTTP fetching."""

import io
import os
import urllib.error
import urllib.request
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.cleaning import SchemaError
from marquee.runtime import filesystem, workspace
from marquee.schemas import INT, STRING, struct
from marquee.sources import versioned
from marquee.sources.csv_files import read_csv
from marquee.sources.dataset import Dataset
from marquee.sources.fetch import fetch_each, http_get
from marquee.sources.markers import MarkerStore
from marquee.sources.raw_files import scan_detail_files, scan_listing_files, write_files
from marquee.sources.tables import Table, merge_insert
from marquee.sources.versioned import (
    BatchTable,
    KeyedTable,
    PartitionTable,
    VersionedTable,
)
from tests.support import assert_rows, snapshot_files, make_df

PAIR_SCHEMA = struct(n=INT, part=STRING)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_empty_and_replayed_batches_write_no_files(spark, path, partition_by):
    table = Table(spark, path, PAIR_SCHEMA, partition_by)
    rows = [(1, "2024-01-01"), (1, "2024-01-01"), (None, None)]
    assert table.append(make_df(spark, [], PAIR_SCHEMA)) == 0
    assert not os.path.exists(path) and table.read().count() == 0
    assert table.insert_new(make_df(spark, rows, PAIR_SCHEMA), ["n"]) == 3
    files_before = snapshot_files(path)
    assert (
        table.insert_new(
            make_df(spark, [(1, "edited"), (None, "x")], PAIR_SCHEMA), ["n"]
        )
        == 0
    )
    assert snapshot_files(path) == files_before
    assert_rows(table.read(), rows)


def test_merge_insert_rejects_source_with_missing_column(spark, path):
    with pytest.raises(SchemaError):
        merge_insert(make_df(spark, [(1,)], "n int"), path, ["n"], PAIR_SCHEMA)
    assert not os.path.exists(path)


def test_corrupt_table_raises_instead_of_reading_as_empty(spark, path):
    os.mkdir(path)
    # Write a deliberately corrupt Parquet file.
    Path(path, "part-0.parquet").write_text("this is no Parquet")
    with pytest.raises(Exception, match="part-0.parquet"):
        Table(spark, path, PAIR_SCHEMA).insert_new(
            make_df(spark, [(1, "a")], PAIR_SCHEMA), ["n"]
        )


def test_only_optional_input_tables_may_be_missing(spark, path):
    data = Dataset(spark, path, optional=["listing_files"])
    assert data["listing_files"].count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        data["bronze_movies"]


def test_check_types_detects_schema_mismatch(spark, path):
    VersionedTable(spark, path, PAIR_SCHEMA, ["part"]).publish(
        make_df(spark, [(1, "a")], PAIR_SCHEMA)
    )
    VersionedTable(spark, path, PAIR_SCHEMA, ["part"]).check_types()
    with pytest.raises(SchemaError):
        VersionedTable(
            spark, path, struct(n=STRING, part=STRING), ["part"]
        ).check_types()


@pytest.mark.parametrize(
    "kind, expected",
    [
        (VersionedTable, [(3, "b")]),
        (BatchTable, [(1, "a"), (2, "b"), (0, None), (3, "b")]),
        (PartitionTable, [(1, "a"), (0, None), (3, "b")]),
    ],
)
def test_publish_is_atomic_and_idempotent(spark, path, kind, expected):
    table = kind(spark, path, PAIR_SCHEMA, ["part"])
    initial_rows = [(1, "a"), (2, "b"), (0, None)]
    assert table.publish(make_df(spark, initial_rows, PAIR_SCHEMA)) == 3
    # Simulate a write interrupted before its commit, then one that fails midway.
    make_df(spark, [(9, "a")], PAIR_SCHEMA).write.partitionBy("part").parquet(
        f"{path}/version=00000001_stopped"
    )
    with pytest.raises(Exception, match="does not fit"):
        table.publish(spark.range(3).selectExpr("id * 2000000000 AS n", "'a' AS part"))
    assert_rows(table.read(), initial_rows)
    assert table.publish(make_df(spark, [(3, "b")], PAIR_SCHEMA), version=1) == 1
    assert table.publish(make_df(spark, [(4, "b")], PAIR_SCHEMA), version=1) == 0
    assert_rows(table.read(), expected)
    assert_rows(table.read(version=0), initial_rows)


@pytest.mark.parametrize("position", ["a", "m", "z"])
def test_check_types_detects_mismatched_file_in_any_partition(spark, path, position):
    df = make_df(spark, [(1, "a"), (2, "m"), (3, "z")], PAIR_SCHEMA)
    append_table = Table(spark, f"{path}/a", PAIR_SCHEMA, ["part"])
    versioned_table = VersionedTable(spark, f"{path}/b", PAIR_SCHEMA, ["part"])
    append_table.append(df)
    versioned_table.publish(df)
    for table, data_dir in (
        (append_table, append_table.folder()),
        (versioned_table, *versioned_table.folders()),
    ):
        make_df(spark, [("text",)], "n string").write.mode("append").parquet(
            f"{data_dir}/part={position}"
        )
        with pytest.raises(SchemaError):
            table.check_types()


def test_latest_marker_is_found_in_three_directory_listings(spark, path, monkeypatch):
    markers = MarkerStore(spark, path)
    list_calls = []
    original_fn = filesystem.names_in
    assert markers.highest() is None
    for number in (3, 99, 100, 250, 9_999, 10_000, 123_456):
        markers.add(number, f"text {number}")
    assert [markers.highest(limit) for limit in (2, 99, 249, 123_455)] == [
        None,
        99,
        100,
        10_000,
    ]
    monkeypatch.setattr(
        filesystem,
        "names_in",
        lambda *args: list_calls.append(args) or original_fn(*args),
    )
    assert markers[markers.highest()] == "text 123456" and len(list_calls) == 3
    with pytest.raises(FileExistsError):
        markers.add(3)


def test_legacy_table_layout_raises_instead_of_reading_as_empty(spark, path):
    table = BatchTable(spark, path, PAIR_SCHEMA)
    Path(path, "version=00000000_a").mkdir(parents=True)
    assert table.folders() == []
    Path(path, "version=00000000_a", "_PUBLISHED").touch()
    for operation in (
        table.read,
        lambda: table.publish(make_df(spark, [(1, "a")], PAIR_SCHEMA)),
    ):
        with pytest.raises(ValueError, match="rebuild"):
            operation()
    assert os.listdir(path) == ["version=00000000_a"]


def test_batches_are_compacted_into_fewer_directories(spark, path):
    batch_table = BatchTable(
        spark, f"{path}/added", PAIR_SCHEMA, ["part"], rebalance=False, merge_after=2
    )
    keyed_table = KeyedTable(
        spark, f"{path}/keyed", PAIR_SCHEMA, merge_after=2, key="part"
    )
    batches = [[(number, "abc"[number % 3])] * 2 for number in range(5)]
    for rows in batches:
        for table in (batch_table, keyed_table):
            table.publish(make_df(spark, rows, PAIR_SCHEMA))
    assert len(batch_table.folders()) == len(keyed_table.folders()) == 2
    assert_rows(batch_table.read(), sum(batches, []))
    assert_rows(batch_table.read(version=2), sum(batches[:3], []))
    assert_rows(keyed_table.read(), sum(batches[2:], []))
    assert_rows(
        keyed_table.read_for(make_df(spark, [("b",)], "part string"), version=3),
        batches[1],
    )


@pytest.mark.parametrize("listed_keys", [versioned.LISTED_KEYS, 0])
def test_key_lookup_returns_same_rows_with_filter_or_join(
    spark, path, monkeypatch, listed_keys
):
    monkeypatch.setattr(versioned, "LISTED_KEYS", listed_keys)
    table = KeyedTable(spark, path, PAIR_SCHEMA, key="n")
    table.publish(
        make_df(
            spark,
            [(1, "old"), (2, "kept"), (2, "kept"), (3, "other"), (None, "keyless")],
            PAIR_SCHEMA,
        )
    )
    table.publish(make_df(spark, [(1, "new")], PAIR_SCHEMA))
    assert_rows(
        table.read_for(make_df(spark, zip([1, 1, 2, 9, None]), "n int")),
        [(1, "new"), (2, "kept"), (2, "kept")],
    )
    assert_rows(table.read_for(make_df(spark, [], "n int")), [])


def test_point_lookup_skips_most_stored_rows(spark, path):
    table = KeyedTable(spark, path, PAIR_SCHEMA, key="n")
    size = 300_000
    table.publish(
        spark.range(0, size, 1, 1).selectExpr(f"id * 7919 % {size} AS n", "'a' AS part")
    )
    result_df = table.read_for(make_df(spark, [(123_456,)], "n int"))
    with workspace.setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert_rows(result_df, [(123_456, "a")])
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < size / 10


def test_scan_includes_zero_byte_files(spark, tmp_path):
    files = [
        (f"movie_{movie_id}.json", "" if movie_id % 7 < 2 else "{}")
        for movie_id in range(40)
    ]
    for name, content in files:
        (tmp_path / name).write_text(content)
    assert_rows(scan_detail_files(spark, str(tmp_path)).drop("landed_at"), files)


def test_read_csv_handles_latin1_crlf_and_extra_columns(spark, tmp_path):
    csv_path = tmp_path / "codes.csv"
    csv_path.write_bytes(
        'extra,country_common,iso2\r\n1,"Île ""A"", Nord",NA\r\n2,, x \r\n'.encode(
            "latin-1"
        )
    )
    assert_rows(
        read_csv(spark, str(csv_path), schemas.COUNTRY_CODES),
        [("NA", 'Île "A", Nord'), (" x ", None)],
    )
    with pytest.raises(SchemaError, match="iso_code"):
        read_csv(spark, str(csv_path), schemas.LANGUAGE_CODES)


def test_raw_files_round_trip_unchanged(spark, path):
    files = [
        ("listings/12/a.json", "[\r\n]\n"),
        ("listings/b.json", "é"),
        ("details/movie_1 (2)+%41.json", " {} "),
    ]
    files.append(("details/movie_3 é.json", ""))
    ignored = [("details/notes.txt", "x"), ("details/older/movie_2.json", "{}")]
    assert (
        write_files(
            make_df(spark, files + ignored, "raw_path string, content string"), path
        )
        == 6
    )
    assert_rows(
        scan_listing_files(spark, f"{path}/listings"),
        [(12, "a.json", "[\r\n]\n"), (0, "b.json", "é")],
    )
    details = [("movie_1 (2)+%41.json", " {} "), ("movie_3 é.json", "")]
    assert_rows(scan_detail_files(spark, f"{path}/details").drop("landed_at"), details)
    assert scan_detail_files(spark, f"{path}/absent").count() == 0


def test_write_files_rejects_existing_directory_and_path_traversal(
    spark, path, tmp_path
):
    files_df = make_df(spark, [("../outside", "x")], "raw_path string, content string")
    with pytest.raises(FileExistsError):
        write_files(files_df, str(tmp_path))
    with pytest.raises(Exception, match="outside the folder"):
        write_files(files_df, path)


def test_each_key_is_fetched_once_across_multiple_actions(spark, tmp_path):
    def fake_fetch(key):
        with open(tmp_path / "calls", "a") as call_log:
            call_log.write(f"{key}\n")
        if key == 2:
            raise TimeoutError
        return 200, str(key)

    responses_df = fetch_each(
        make_df(spark, zip([2**62 + 1] * 50 + [2]), "key long"),
        fake_fetch,
        connections=3,
    )
    for _ in range(2):
        assert_rows(responses_df, [(2**62 + 1, 200, str(2**62 + 1)), (2, None, None)])
    assert len((tmp_path / "calls").read_text().split()) == 2


def test_http_get_formats_url_template_with_key_values(tmp_path):
    (tmp_path / "3-1.json").write_text("é", encoding="utf-8")
    assert http_get(tmp_path.as_uri() + "/{0}-{1}.json")(3, 1) == (200, "é")


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://films.example/{0}")(1) == (429, "slow down")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[4]"])
def test_checkpoint_dir_is_required_outside_local_mode(master):
    def make_session(checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert (
        workspace.get_shared_root(make_session("hdfs:///shared/")) == "hdfs:///shared"
    )
    if master == "local[4]":
        assert os.path.isdir(workspace.get_shared_root(make_session(None)))
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_shared_root(make_session(None))


def test_materialized_rows_match_reported_metrics(spark):
    materialized_df, metrics = workspace.materialize_measured(
        spark.range(50).select(F.rand().alias("x")), top=F.max("x")
    )
    assert materialized_df.agg(F.max("x")).first()[0] == metrics["top"]
