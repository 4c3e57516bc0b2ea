"""Tests that the threshold algorithm matches brute-force top-k search and terminates early when possible."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import queries
from marquee.llm.threshold_search import SortedLists, quantize, top_inner_products
from tests.llm.corpus import assert_matches_corpus_sql
from tests.support import assert_rows, make_df

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def search(spark, query_vectors, candidates, **options):
    query_vectors = make_df(
        spark, query_vectors, "query_id long, vector array<long>"
    ).withColumn("shard", F.lit("clash"))
    candidates = make_df(spark, candidates, VECTOR_SCHEMA).withColumn(
        "score", F.lit("clash")
    )
    return top_inner_products(query_vectors, candidates, **options).drop("rows_scored")


@pytest.mark.parametrize("seed", range(30))
def test_single_shard_matches_brute_force_with_many_ties(seed):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (rng.integers(1, 400), rng.integers(1, 5))).astype(
        np.float32
    )
    query = vectors[0]
    excluded = np.arange(len(vectors)) == 0
    rows, scores, _ = SortedLists(vectors).top(query, 5, excluded)
    expected = sorted(
        (-score, row) for row, score in enumerate(vectors @ query) if row
    )[:5]
    assert list(zip(-scores, rows)) == expected


def test_search_terminates_early_once_top_k_exceeds_upper_bound():
    vectors = (
        np.random.default_rng(0).integers(-1000, 1000, (20_000, 3)).astype(np.float64)
    )
    query = np.array([5.0, -2, 1])
    rows, _, rows_scored = SortedLists(vectors).top(
        query, 5, np.zeros(len(vectors), bool)
    )
    assert rows.tolist() == np.argsort(-(vectors @ query), kind="stable")[:5].tolist()
    assert rows_scored < len(vectors) / 3


def test_shards_and_blocks_do_not_change_the_result(spark):
    vectors = np.random.default_rng(1).integers(-2, 3, (120, 4))
    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, rank, neighbor_id, -int(score))
        for query_id in range(0, 120, 10)
        for ranked in [
            sorted(
                (-score, row)
                for row, score in enumerate(vectors @ vectors[query_id])
                if row != query_id
            )
        ]
        for rank, (score, neighbor_id) in enumerate(ranked[:3], 1)
    ]
    assert_rows(
        search(spark, rows[::10], rows, k=3, shard_rows=25, block_rows=5), expected
    )


def test_search_handles_edge_case_rows(spark):
    query_vectors = [
        (0, [1, 2]),
        (0, [1, 2]),
        (50, None),
        (None, [1, 1]),
        (100, [2**40]),
    ]
    candidates = [
        (0, [9, 9]),
        (1, [3]),
        (1, [3]),
        (2, [1, 1, 7]),
        (3, None),
        (4, [1, None]),
        (None, [8, 8]),
        (5, []),
    ]
    assert_rows(
        search(spark, query_vectors, [*candidates, (6, [-(2**40)])], k=6),
        [(0, 1, 1, 3), (0, 2, 1, 3), (0, 3, 2, 3), (0, 4, 5, 0), (0, 5, 6, -(2**40))]
        + [
            (100, 1, 0, 9 * 2**40),
            (100, 2, 1, 3 * 2**40),
            (100, 3, 1, 3 * 2**40),
            (100, 4, 2, 2**40),
        ]
        + [(100, 5, 5, 0), (100, 6, 6, -(2**63))],
    )


@pytest.mark.parametrize(
    ("asked", "offered"),
    [([], []), ([(0, [1])], []), ([], [(1, [1])]), ([(0, [1])], [(0, [1])])],
)
def test_returns_no_rows_without_queries_or_candidates(spark, asked, offered):
    assert_rows(search(spark, asked, offered), [])


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        ([1.0, math.nan],),
        ([math.inf],),
        ([-math.inf],),
        ([None, 1.0],),
        (None,),
    ]
    quantized_df = make_df(spark, rows, "embedding array<float>").select(
        quantize(F.col("embedding"), 256)
    )
    assert_rows(quantized_df, [([128, -1],), *[(None,)] * 5])


def test_query_matches_sql(spark, large_dir):
    assert_matches_corpus_sql(
        queries.nearest_embeddings(spark, large_dir), "nearest_embeddings", large_dir
    )
