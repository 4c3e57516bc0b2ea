"""Tests that the containment search returns the same pairs as a brute-force comparison of shingle sets."""

import random
import shutil

import pytest

from marquee.llm import decontamination, frames, queries
from marquee.llm.decontamination import find_contaminated, drop_contaminated
from marquee.runtime.workspace import setting
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_matches_corpus_sql,
    documents,
    edited,
    edge_case_rows,
    generate_text,
    shingles_of,
    write_tables,
)
from tests.support import assert_rows, make_df

ITEM_SCHEMA = "item_id long, text string"


def brute_force_overlaps(docs, items, min_percent=80):
    shingled_docs = [
        (
            doc_id,
            {shingle for size in range(1, 6) for shingle in shingles_of(text, size)},
        )
        for doc_id, text in docs
    ]
    return {
        (
            doc_id,
            item_id,
            len(item_shingles & doc_shingles),
            len(item_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for item_id, text in items
        if (item_shingles := set(shingles_of(text)))
        for doc_id, doc_shingles in shingled_docs
        if 100 * len(item_shingles & doc_shingles) >= min_percent * len(item_shingles)
    }


def make_contaminated_corpus():
    """Build benchmark items of varying length and documents containing full, truncated or edited copies."""
    rng = random.Random(0)
    items = [
        (i, generate_text(i, size))
        for i, size in enumerate((5, 6, 9, 14, 24, 40, 70, 130, 400))
    ]
    docs = []
    for i in range(150):
        words = rng.choice(items)[1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.75, 1.1))])
        excerpt = edited(
            excerpt, *rng.sample(range(len(words)), rng.choice((0, 0, 1, 3)))
        )
        docs.append(
            (1000 + i, f"{generate_text(500 + i, rng.choice((0, 9, 3000)))} {excerpt}")
        )
    return docs, items


@pytest.mark.parametrize(
    ("percent", "broadcast_rows"),
    [(80, frames.BROADCAST_ROWS), (80, -1), (50, -1), (100, -1)],
)
def test_matches_brute_force_with_and_without_broadcast(
    spark, monkeypatch, percent, broadcast_rows
):
    docs, items = make_contaminated_corpus()
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    expected = brute_force_overlaps(docs, items, percent)
    assert 15 < len(expected) < len(docs)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_rows(
            find_contaminated(
                documents(spark, docs),
                make_df(spark, items, ITEM_SCHEMA),
                percent / 100,
            ),
            expected,
        )


def test_shared_boilerplate_does_not_inflate_candidate_pairs(spark, monkeypatch):
    captured = []
    original = decontamination._collisions
    monkeypatch.setattr(
        decontamination,
        "_collisions",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    instruction = generate_text(1, 40)
    items = [(i, f"{instruction} {generate_text(100 + i, 20)}") for i in range(60)]
    docs = [(i, f"{generate_text(200 + i, 50)} {instruction}") for i in range(60)] + [
        (60, items[7][1])
    ]
    assert_rows(
        find_contaminated(documents(spark, docs), make_df(spark, items, ITEM_SCHEMA)),
        [(60, 7, 56, 56, 1.0)],
    )
    assert captured[0].select("doc", "item").distinct().count() == 1


def test_finds_items_with_few_or_no_unique_shingles(spark):
    instruction = generate_text(1, 30)
    topic = generate_text(2, 12)
    texts = [
        f"{instruction} {generate_text(100 + size, size)}" for size in range(20)
    ] + [f"{instruction} {topic}"] * 20
    excerpts = [
        instruction,
        topic,
        *texts[5:22:4],
        edited(texts[19], 40),
        edited(texts[19], 35, 45),
    ]
    docs = list(enumerate([*excerpts, edited(texts[20], 36)]))
    items = list(enumerate(texts))
    assert_rows(
        find_contaminated(documents(spark, docs), make_df(spark, items, ITEM_SCHEMA)),
        brute_force_overlaps(docs, items),
    )


def test_finds_items_shorter_than_shingle_size(spark, tmp_path, tiny_dir):
    items = [
        (size, " ".join(f"w{size}x{i}" for i in range(size)))
        for size in (1, 2, 3, 4, 5)
    ]
    docs = [
        (
            size,
            f"{generate_text(size, 40)} {text.upper()}, {generate_text(size + 10, 40)}",
        )
        for size, text in items
    ]
    docs += [
        (6, "so w2x0 w2x1"),
        (7, "w2x1 w2x0 w3x0 w3x1 and w3x2 w1x00 w4x0 w4x1 w4x2 w5x0 w5x1 w5x2 w5x3"),
    ]
    data_dir = write_tables(tmp_path, docs, benchmark=items)
    shutil.copy(f"{tiny_dir}/embeddings.parquet", data_dir)
    actual = queries.benchmark_overlaps(spark, data_dir)
    assert_rows(
        actual, [(size, size, 1, 1, 1.0) for size, _ in items] + [(6, 2, 1, 1, 1.0)]
    )
    assert_matches_corpus_sql(actual, "benchmark_overlaps", data_dir)


def test_handles_edge_case_rows(spark):
    tail = " ".join(generate_text(104, 30_000).split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_text(100, 10)),
        (4, generate_text(101, 9)),
        (4, generate_text(101, 9)),
    ]
    items += [
        (5, generate_text(103, 20).upper().replace(" ", ",\n")),
        (6, tail),
        (7, "two words"),
        (8, "z"),
    ]
    docs = [
        *edge_case_rows(),
        (20, "Two words."),
        (21, "these two words and more than these"),
    ]
    expected = brute_force_overlaps(docs, items)
    assert {pair[:2] for pair in expected} == {
        (None, None),
        (5, 4),
        (6, 5),
        (2**62, 6),
        (20, 7),
        (21, 7),
    }
    assert_rows(
        find_contaminated(documents(spark, docs), make_df(spark, items, ITEM_SCHEMA)),
        expected,
    )
    clean_rows = [
        (*row, *CONFLICTING_COLUMNS)
        for row in docs
        if not brute_force_overlaps([row], items)
    ]
    assert_rows(
        drop_contaminated(documents(spark, docs), make_df(spark, items, ITEM_SCHEMA)),
        clean_rows,
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, generate_text(1, 9))]), ([(1, generate_text(1, 9))], [])],
)
def test_returns_no_pairs_when_either_input_is_empty(spark, docs, items):
    assert_rows(
        find_contaminated(documents(spark, docs), make_df(spark, items, ITEM_SCHEMA)),
        [],
    )


def test_benchmark_overlaps_matches_reference_sql(spark, supplied_dir):
    assert_matches_corpus_sql(
        queries.benchmark_overlaps(spark, supplied_dir),
        "benchmark_overlaps",
        supplied_dir,
    )
