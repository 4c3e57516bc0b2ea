"""Tests that vectorised word hashing matches tokenizing each text individually."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.arrays import split_by_size
from marquee.llm.words import HashIndex, Words
from tests.llm.corpus import shingles_of

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "Ж",
    "語",
    "7",
    "abcdefgh",
    " ",
    " ",
    "\n",
    "_",
    ".",
    "—",
    " ",
    "。",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts):
    hashes, sizes = Words.of(pa.array(["skipped", *texts], pa.string())[1:]).shingles(3)
    expected = [shingles_of(text, 3) for text in texts]
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert sizes.tolist() == list(map(len, expected))
    assert (
        len(set(zip(hashes.tolist(), all_shingles)))
        == len(set(all_shingles))
        == len(set(hashes.tolist()))
    )


def test_word_offsets_are_in_code_points():
    text = "İß — «Größe» 語"
    starts, ends = Words.of(pa.array(["é é", text])).code_points(1)
    assert [text[start:end] for start, end in zip(starts, ends)] == [
        "İß",
        "Größe",
        "語",
    ]


def test_hash_index_returns_all_matching_pairs():
    matches = HashIndex(np.array([3, 3, 9], np.uint64)).matches(
        np.array([9, 3 + 2**40, 3], np.uint64)
    )
    assert [indices.tolist() for indices in matches] == [[0, 2, 2], [2, 0, 1]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30), max_size=20))
def test_split_by_size_covers_every_row_once(sizes):
    spans = list(split_by_size(np.array(sizes, np.int64), 10))
    assert [row for span in spans for row in range(len(sizes))[span]] == list(
        range(len(sizes))
    )
    assert all(sum(sizes[span]) <= 10 + max(sizes[span]) for span in spans)
