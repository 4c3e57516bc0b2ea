"""Tests that stored token IDs match the tokenizer and the ORC files support split reads and pruning."""

import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import queries
from marquee.llm.token_store import (
    TextEncoder,
    read_tokens,
    token_manifest,
    write_tokens,
)
from marquee.llm.vocabularies import read_vocabulary
from marquee.runtime.workspace import setting
from tests.llm.corpus import documents, edge_case_rows, read_supplied_rows
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "　",
    "a",
    "the",
    "'s",
    "'",
    "1",
    "é",
    "à",
]
TEXT_FRAGMENTS += ["…", "🙂", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def definition() -> str:
    return read_vocabulary(None, "byte_bpe_50k.json").decode()


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition) -> TextEncoder:
    return TextEncoder(definition)


def expected_manifest(token_rows):
    offsets = accumulate((len(ids) for _, ids in token_rows), initial=0)
    return [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), offset in zip(token_rows, offsets)
    ]


def rows_scanned(df) -> int:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@settings(deadline=None, database=None, max_examples=400)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(ids_of, texts)
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    definition = read_vocabulary(None, "word_bpe_49k.json").decode()
    text = "Some  Words, here."
    expected = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert TextEncoder(definition).encode(pa.array([text])).to_pylist() == [expected]


def test_read_vocabulary_requires_path_or_env_var(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.delenv("TOKENIZER_DIR")
    assert read_vocabulary(path, "other.json")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        read_vocabulary(None, "other.json")


def test_edge_case_rows_are_written_as_sorted_standard_orc(spark, tmp_path, ids_of):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_tokens(documents(spark, edge_case_rows()), f"{tmp_path}/tokens", end_id=7)
    files = sorted(Path(tmp_path, "tokens").glob("*.orc"))
    token_rows = [
        (row["doc_id"], row["ids"])
        for file in files
        for row in orc.read_table(file).to_pylist()
    ]
    assert len(files) > 1 and [doc_id for doc_id, _ in token_rows] == [
        None,
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        8,
        2**62,
    ]
    assert sorted(token_rows, key=repr) == sorted(
        ((doc_id, [*ids_of(text), 7]) for doc_id, text in edge_case_rows()), key=repr
    )
    assert_rows(
        token_manifest(spark, f"{tmp_path}/tokens"), expected_manifest(token_rows)
    )


def test_empty_input_produces_empty_store(spark, tmp_path):
    write_tokens(documents(spark, []), f"{tmp_path}/tokens")
    assert_rows(token_manifest(spark, f"{tmp_path}/tokens"), [])


def test_stripes_support_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    store_dir = f"{tmp_path}/tokens"
    docs = spark.range(0, 24_000, 2, 1).selectExpr(
        "id AS doc_id", "sha2(CAST(id AS STRING), 256) AS text"
    )
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        write_tokens(docs, store_dir, stripe_bytes=1 << 17)
    (file,) = Path(store_dir).glob("*.orc")
    assert orc.ORCFile(file).nstripes > 2 and orc.ORCFile(file).row_index_stride == 1000
    assert orc.ORCFile(file).file_version == "0.12"

    token_rows = [
        (row["doc_id"], row["ids"]) for row in orc.read_table(file).to_pylist()
    ]
    with setting(
        spark, "spark.sql.files.maxPartitionBytes", str(file.stat().st_size // 3)
    ):
        assert (
            read_tokens(spark, store_dir)
            .select(F.spark_partition_id())
            .distinct()
            .count()
            >= 3
        )
        assert_rows(token_manifest(spark, store_dir), expected_manifest(token_rows))

    assert_rows(read_tokens(spark, store_dir, [9000]), [token_rows[4500]])
    assert rows_scanned(read_tokens(spark, store_dir, [9000])) <= 1000
    # These odd-numbered IDs are absent but within the min/max statistics, so only the Bloom filters can rule them out.
    assert rows_scanned(read_tokens(spark, store_dir, [9001, 15_001])) == 0


def test_query_matches_tokenizer(spark, supplied_dir, ids_of):
    docs = sorted(read_supplied_rows(supplied_dir, "documents", "doc_id", "text"))
    token_rows = [(doc_id, [*ids_of(text), 0]) for doc_id, text in docs]
    assert_rows(
        queries.stored_token_manifest(spark, supplied_dir),
        expected_manifest(token_rows),
    )
