"""Tests that WARC records are indexed at exact offsets and the fixity audit reports only damaged records.

All records and corruption cases are synthetic test data.
"""

import base64
import gzip
import hashlib
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee.llm import warc
from marquee.llm.fixity import MerkleForest
from marquee.runtime.workspace import setting
from tests.support import assert_rows, make_df


def record(record_id: int, body: bytes | None = None) -> bytes:
    body = (
        b"\xff\x00\xe2 page %d\r\n\r\n" % record_id * (record_id % 7 + 1)
        if body is None
        else body
    )
    digest = base64.b32encode(hashlib.sha1(body).digest())
    header = b"WARC/1.0\r\nWARC-Target-URI: u%d\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: %d\r\n\r\n"
    return header % (record_id, digest, len(body)) + body + b"\r\n\r\n"


RECORDS = [record(record_id) for record_id in range(200)]
OFFSETS = [0, *accumulate(map(len, RECORDS))]


def replica(replica_dir: Path, archives: dict[str, list[bytes]]) -> str:
    replica_dir.mkdir()
    for name, records in archives.items():
        (replica_dir / name).parent.mkdir(exist_ok=True)
        (replica_dir / name).write_bytes(
            b"".join(map(gzip.compress, records) if name.endswith(".gz") else records)
        )
    return str(replica_dir)


def replace_record(index: int, *replacements: bytes) -> list[bytes]:
    return [*RECORDS[:index], *replacements, *RECORDS[index + 1 :]]


def test_offsets_are_exact_across_splits_and_gzip_members(spark, tmp_path):
    replica_dir = replica(
        tmp_path / "a b",
        {"plain.warc": RECORDS, "2024/packed.warc.gz": RECORDS, "empty.warc": []},
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "3001"):
        index_df = warc.record_index(spark, replica_dir)
    assert_rows(
        index_df.drop("digest"),
        [
            (name, OFFSETS[record_id], len(RECORDS[record_id]), f"u{record_id}", True)
            for name in ("plain.warc", "2024/packed.warc.gz")
            for record_id in range(200)
        ],
    )


def test_written_pages_read_back_as_intact_records(spark, tmp_path):
    rows = [
        (1, "http://a.example/é", "<p>é</p>\r\n\r\n"),
        (None, None, None),
        (3, "b\r\nc", "x" * 500_000),
    ]
    rows.append((3, "", ""))
    pages = make_df(spark, rows, "page_id long, url string, html string").coalesce(1)
    text = warc.build_resource_record(
        F.col("page_id"), F.col("url"), F.col("html"), "2024-01-01T00:00:00Z"
    )
    records = pages.withColumns(
        {
            "record": text,
            "replica": F.lit("a"),
            "position": F.monotonically_increasing_id(),
        }
    )
    warc.write_replicas(records, f"{tmp_path}/w")

    (file,) = tmp_path.glob("w/replica=a/part-*")
    remaining = gzip.decompress(file.read_bytes())
    bodies = []
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        content_length = int(header.rpartition(b"Content-Length: ")[2])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and remaining[content_length : content_length + 4] == b"\r\n\r\n"
        )
        bodies = [*bodies, remaining[:content_length].decode()]
        remaining = remaining[content_length + 4 :]
    assert bodies == [html or "" for _, _, html in rows]
    index_df = warc.record_index(spark, str(file.parent)).select("target_uri", "intact")
    assert_rows(
        index_df, [("http://a.example/é", True), ("", True), ("bc", True), ("", True)]
    )


def test_audit_inspects_only_the_corrupt_byte_range(spark, tmp_path):
    corrupted = replace_record(120, RECORDS[120].replace(b"page", b"pagE", 1))
    replica_dirs = {
        "a": replica(tmp_path / "a", {"bad.warc": RECORDS, "good.warc": RECORDS}),
        "b": replica(tmp_path / "b", {"bad.warc": corrupted, "good.warc": RECORDS}),
    }
    forest = MerkleForest.of(spark, replica_dirs, range_bytes=1024, fanout=8)
    assert len(forest.levels) == 4
    assert_rows(
        forest.roots().groupBy("archive").agg(F.count_distinct("root")),
        [("bad.warc", 2), ("good.warc", 1)],
    )
    same_range = [
        ("bad.warc", offset)
        for offset in OFFSETS
        if offset // 1024 == OFFSETS[120] // 1024
    ]
    assert_rows(forest.suspects().select("archive", "offset"), same_range * 2)
    assert_rows(
        forest.findings(),
        [("bad.warc", OFFSETS[120], "b", "corrupt", len(RECORDS[120]), "u120", "a")],
    )


def test_findings_report_damage_type_and_offset(spark, tmp_path):
    damaged = {
        "altered": replace_record(5, RECORDS[5].replace(b"u5", b"v5")),
        "cut": [*RECORDS[:198], RECORDS[198][:-9]],
        "extra": [*RECORDS, record(200)],
        "lost": replace_record(198),
        "unframed": replace_record(7, RECORDS[7].replace(b"WARC/1.0", b"WXRC/1.0")),
        "emptied": [],
    }
    intact = {
        **dict.fromkeys(damaged, RECORDS),
        "emptied": RECORDS[:1],
        "absent": RECORDS[:1],
    }
    replica_dirs = {
        name: replica(tmp_path / name, damaged if name == "c" else intact)
        for name in "abc"
    }
    findings = MerkleForest.of(spark, replica_dirs, range_bytes=2048).findings()
    expected = [
        ("altered", 5, "altered"),
        ("cut", 198, "corrupt"),
        ("cut", 199, "missing"),
        ("extra", 200, "extra"),
        ("lost", 198, "missing"),
        ("lost", 199, "moved"),
        ("unframed", 6, "corrupt"),
        ("unframed", 7, "missing"),
        ("emptied", 0, "missing"),
        ("absent", 0, "missing"),
    ]
    assert_rows(
        findings.select("archive", "offset", "finding", "replica", "repair_from"),
        [
            (archive, OFFSETS[record_id], finding, "c", "a")
            for archive, record_id, finding in expected
        ],
    )


def test_two_replicas_have_no_repair_source_unless_one_is_detectably_corrupt(
    spark, tmp_path
):
    other = {
        "tie": replace_record(3, RECORDS[3].replace(b"u3", b"v3")),
        "both": [b"junk"],
        "broken.gz": RECORDS[:3],
    }
    replica_dirs = {
        "a": replica(
            tmp_path / "a",
            {"tie": RECORDS, "both": [b"junk"], "broken.gz": RECORDS[:3]},
        ),
        "b": replica(tmp_path / "b", other),
    }
    (tmp_path / "b/broken.gz").write_bytes(b"no gzip stream")
    assert_rows(
        MerkleForest.of(spark, replica_dirs)
        .findings()
        .select("archive", "offset", "replica", "finding", "repair_from"),
        [("tie", OFFSETS[3], name, "altered", None) for name in "ab"]
        + [("broken.gz", offset, "b", "missing", "a") for offset in OFFSETS[:3]],
    )


def test_empty_replicas_have_no_findings_and_missing_replica_raises(spark, tmp_path):
    replica_dirs = {name: replica(tmp_path / name, {}) for name in "ab"}
    assert_rows(MerkleForest.of(spark, replica_dirs).findings(), [])
    with pytest.raises(FileNotFoundError):
        MerkleForest.of(spark, {"a": str(tmp_path / "nowhere")})
