"""Test generic operators against brute-force references on random data with ties, nulls and skewed keys."""

import bisect
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from marquee.operators import (
    graph,
    keys,
    linear,
    overlap,
    profiling,
    quantiles,
    similarity,
)
from marquee.operators.cleaning import SchemaError, cast_columns, enforce_schema
from marquee.operators.columns import with_bucket_index
from marquee.operators.correlation import spearman
from marquee.operators.linear import fit_least_squares
from marquee.runtime import workspace
from marquee.schemas import INT, STRING, struct
from tests import brute_force
from tests.support import assert_rows, day, make_df


@pytest.fixture
def rng():
    return random.Random(1)


@pytest.fixture
def samples(rng):
    """Return sample groups: tightly clustered, heavily tied, widely spread, single-value and null-keyed."""
    return {
        "clustered": [1e9 + rng.random() for _ in range(300)],
        "tied": [0.0] * 100
        + [-0.0] * 20
        + [float(rng.randrange(5)) for _ in range(81)],
        "spread": [
            rng.choice([-1, 1]) * math.exp(rng.uniform(-30, 30)) for _ in range(150)
        ],
        "single": [4.5],
        None: [1.0, 2.0],
    }


def _make_long_df(spark, samples):
    rows = [
        (name, value)
        for name, values in samples.items()
        for value in [*values, None, math.nan]
    ]
    return make_df(spark, rows, "g string, x double")


def test_enforce_schema_reorders_casts_and_rejects_missing_columns(spark):
    df = make_df(
        spark, [(1.0, "x", 9), (None, None, 9)], "n double, s string, extra int"
    )
    assert_rows(enforce_schema(df, struct(s=STRING, n=INT)), [("x", 1), (None, None)])
    with pytest.raises(SchemaError, match="other"):
        enforce_schema(df, struct(s=STRING, other=INT))


@pytest.mark.parametrize(
    "kind, value", [("double", 1.5), ("bigint", 2**31), ("string", "ten")]
)
def test_lossy_cast_raises(spark, kind, value):
    with pytest.raises(SparkRuntimeException, match="n does not fit int"):
        cast_columns(make_df(spark, [(value,)], f"n {kind}"), {"n": INT}).collect()


def test_null_safe_anti_join_matches_null_keys_and_keeps_duplicates(spark):
    existing_df = make_df(spark, [(1, None), (1, None), (None, "a")], "a int, b string")
    incoming_df = make_df(
        spark,
        [(1, None), (None, "a"), (None, None), (1, "a"), (1, "a")],
        "a int, b string",
    )
    assert_rows(
        keys.null_safe_anti_join(incoming_df, existing_df, ["a", "b"]),
        [(None, None), (1, "a"), (1, "a")],
    )


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(6000).selectExpr("id", "if(id < 4000, 0, id) AS k")
    joined_df = keys.salted_join(df, df.groupBy("k").count(), ["k"], "id")
    actual = joined_df.select("id", "count", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, 4000 if n < 4000 else 1) for n in range(6000)
    ]
    assert max(Counter(row[2] for row in actual).values()) < 1500


@pytest.mark.parametrize("broadcast_bytes", [0, keys.BROADCAST_THRESHOLD_BYTES])
def test_lookup_join_returns_same_rows_with_and_without_broadcast(
    spark, broadcast_bytes
):
    df = make_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "code string, id int"
    )
    lookup_df = make_df(
        spark, [("a", "one"), ("a", "two"), (None, "none")], "code string, name string"
    )
    expected = [
        ("a", 1, "one"),
        ("a", 1, "two"),
        ("a", 2, "one"),
        ("a", 2, "two"),
        ("b", 3, None),
        (None, 4, None),
    ]
    assert_rows(
        keys.lookup_join(df, lookup_df, "code", "id", broadcast_bytes), expected
    )


def test_split_by_range_orders_splits_and_preserves_skewed_rows(spark):
    values = [2**62 + 5] * 50 + [2**62 + n for n in range(9)]
    df = make_df(spark, zip(values), "n long")
    splits = [
        [row.n for row in split_df.collect()]
        for split_df in keys.split_by_range(df, "n", 3)
    ]
    assert sorted(itertools.chain(*splits)) == sorted(values)
    assert max(splits[0]) < min(splits[1]) and max(splits[1]) < min(splits[2])


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 1000])
def test_bucket_index_matches_bisect_left(spark, rng, size):
    boundaries = sorted(2**60 + rng.randrange(50) for _ in range(size))
    values = [2**60 + n for n in range(-1, 52)]
    result_df = with_bucket_index(
        make_df(spark, zip(values), "v long"), "below", "v", boundaries
    ).where("below >= 0")
    assert_rows(
        result_df, [(value, bisect.bisect_left(boundaries, value)) for value in values]
    )


def test_profiling_treats_nan_as_null(spark):
    df = make_df(
        spark,
        [(1, math.nan, []), (1, None, []), (None, 0.0, [])],
        "k int, x double, items array<int>",
    )
    assert_rows(profiling.duplicate_count(df, df.columns), [(1,)])
    assert_rows(
        profiling.null_profile(df),
        [("k", "int", 1), ("x", "double", 2), ("items", "array<int>", 0)],
    )
    assert_rows(
        profiling.rows_with_missing(df, df.columns).select("missing_columns"),
        [(["x"],), (["x"],), (["k"],)],
    )


def test_head_and_tail_return_all_rows_of_small_table(spark):
    df = make_df(spark, [(2,), (1,), (2,)], "n int")
    for preview in (profiling.head, profiling.tail):
        assert_rows(preview(df, ["n"]), [(1, 1), (2, 2), (3, 2)])


@pytest.mark.parametrize("slice_values", [10, quantiles.VALUES_PER_BUCKET])
def test_quantiles_are_exact_for_any_bucket_size(spark, samples, slice_values):
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "high": 1.0}
    df = _make_long_df(spark, samples)

    def compute_expected(values):
        return len(values), *np.quantile(values, list(probabilities.values())).tolist()

    grouped_df = quantiles.exact_quantiles(df, "x", probabilities, ["g"], slice_values)
    assert_rows(
        grouped_df,
        [(name, *compute_expected(values)) for name, values in samples.items()],
        tolerance=1e-14,
    )
    overall_df = quantiles.exact_quantiles(
        df, "x", probabilities, slice_values=slice_values
    )
    assert_rows(
        overall_df,
        [compute_expected(list(itertools.chain(*samples.values())))],
        tolerance=1e-14,
    )


@pytest.mark.parametrize("slice_values", [10, quantiles.VALUES_PER_BUCKET])
def test_tied_values_get_mean_rank(spark, samples, slice_values):
    expected = {
        (name, x + 0.0, rank)
        for name, xs in samples.items()
        for x, rank in zip(xs, pd.Series(xs).rank())
    }
    assert_rows(
        quantiles.mean_ranks(_make_long_df(spark, samples), "x", ["g"], slice_values),
        expected,
        tolerance=0,
    )


def test_running_quantiles_match_full_recomputation_for_each_day(spark, rng):
    counts = Counter(
        (day(offset), round(rng.gauss(offset, 3), 1))
        for offset in (1, 2, 5, 9, 40)
        for _ in range(60)
    )
    histogram_df = make_df(
        spark,
        [(*key, weight) for key, weight in counts.items()],
        "d date, value double, weight long",
    )
    expected = []
    for as_of_date in {date for date, _ in counts}:
        values_to_date = [
            value for date, value in counts.elements() if date <= as_of_date
        ]
        expected.append(
            (
                as_of_date,
                len(values_to_date),
                *np.quantile(values_to_date, [0.25, 0.5, 0.75]).tolist(),
            )
        )
    assert_rows(
        quantiles.running_quantiles(histogram_df, "d", quantiles.QUARTILES), expected
    )


def test_spearman_is_null_for_constant_column(spark):
    rows = [(1, n, n, n**3, 5) for n in range(4)] + [(2, 0, 1, 1, 1)]
    df = make_df(spark, rows, "g int, id int, x int, rising int, flat int")
    assert_rows(
        spearman(df, "g", "id", "x", {"a": "rising", "b": "flat"}),
        [(1, 4, 1.0, None), (2, 1, None, None)],
    )


def test_connected_components_handles_long_chain_large_group_and_isolated_nodes(
    spark, rng
):
    nodes = rng.sample(range(-500, 500), 600)
    groups = [*itertools.pairwise(nodes[:150]), nodes[150:400], [9999]]
    groups += [rng.sample(nodes[400:], 2) for _ in range(90)]
    members_df = make_df(
        spark,
        [(n, node) for n, group in enumerate(groups) for node in group],
        "group int, node long",
    )
    assert_rows(
        graph.connected_components(members_df),
        brute_force.connected_components(groups).items(),
    )


def test_neighbour_counts_and_page_rank_match_brute_force_for_overlapping_groups(
    spark, rng
):
    groups = [sorted({0, *rng.sample(range(40), rng.randrange(4))}) for _ in range(30)]
    groups += [list(range(20, 70)), [80, 81], [80, 81], [90], []]
    df = make_df(spark, enumerate(groups), "group int, nodes array<long>")
    expected = brute_force.page_rank(groups)
    for max_narrow_size in (2, graph.MAX_NARROW_GROUP_SIZE):
        assert_rows(
            graph.count_neighbours(df, max_narrow_size), [row[:2] for row in expected]
        )
    assert_rows(graph.page_rank(df), [(node, rank) for node, _, rank in expected])


def test_multi_block_page_rank_does_not_broadcast_vectors(
    spark, rng, monkeypatch, capsys
):
    groups = [[0, *rng.sample(range(1, 12), 2)] for _ in range(40)] + [
        list(range(5, 45)),
        [50],
        [],
    ]
    original_fn = linear.materialize_measured
    monkeypatch.setattr(
        linear,
        "materialize_measured",
        lambda df, **aggs: df.explain() or original_fn(df, **aggs),
    )
    monkeypatch.setattr(workspace, "TASK_ROWS", 20)
    ranks_df = graph.page_rank(
        make_df(spark, enumerate(groups), "group int, nodes array<long>")
    )
    assert_rows(
        ranks_df, [(node, rank) for node, _, rank in brute_force.page_rank(groups)]
    )
    plans = capsys.readouterr().out
    assert plans.count("Join") > 0 and plans.count("Broadcast") == 0


def test_least_squares_returns_no_coefficients_for_collinear_or_insufficient_data(
    spark,
):
    rows = [(0.1 * n, 1 - 0.3 * n, 0.7, float(n % 3)) for n in range(9)]
    df = make_df(spark, rows, "x double, mirror double, flat double, y double")
    assert fit_least_squares(df, ["x"], "y").coefficients is not None
    for feature_cols, input_df in (
        (["x", "mirror"], df),
        (["x", "flat"], df),
        (["x"], df.where("x < 0.15")),
    ):
        assert fit_least_squares(input_df, feature_cols, "y").coefficients is None


@pytest.mark.parametrize("narrow", [0, 3, overlap.MAX_NARROW_SET_SIZE])
def test_overlap_totals_count_each_set_once(spark, rng, narrow):
    rows = [
        (n % 2, sorted(rng.sample(range(40), rng.choice([1, 2, 3, 5, 35]))), n)
        for n in range(120)
    ]
    df = make_df(spark, rows + rows[:10], "day int, items array<int>, worth long")
    expected = {
        (key, tuple(items)): sum(
            value
            for k, others, value in rows + rows[:10]
            if k == key and set(items) & set(others)
        )
        for key, items, _ in rows
    }
    result_df = overlap.overlap_totals(df, df, "day", ["worth"], narrow)
    assert_rows(
        result_df,
        [(key, list(items), total) for (key, items), total in expected.items()],
    )


def test_similarity_search_scales_linearly_for_wide_sets(spark, rng, monkeypatch):
    item_sets = [set(rng.sample(range(40), 14)) for _ in range(1500)]
    pair_counts = []
    original_fn = similarity._scored
    monkeypatch.setattr(
        similarity,
        "_scored",
        lambda pairs_df, sets_df: pair_counts.append(pairs_df.count())
        or original_fn(pairs_df, sets_df),
    )
    df = make_df(
        spark,
        [(i, sorted(items)) for i, items in enumerate(item_sets)],
        "id long, items array<long>",
    )
    similarity.find_most_similar(df.where("id < 500"), 5, 0.5)
    matches = similarity.find_most_similar(df, 5, 0.5).collect()
    assert pair_counts[1] < 3.1 * pair_counts[0]
    assert all(
        score == len(item_sets[a] & item_sets[b]) / len(item_sets[a] | item_sets[b])
        for a, b, _, score in matches
    )
    overlaps = (
        sorted(len(query & other) for other in item_sets if other is not query)[-5:]
        for query in item_sets
    )
    assert sum(row.similarity for row in matches) > 0.9 * sum(
        n / (28 - n) for top in overlaps for n in top if n >= 10
    )


def test_count_neighbours_handles_wide_groups_without_enumerating_pairs(spark):
    size = 60_000
    groups = [
        list(range(size)),
        list(range(size)),
        list(range(10, size + 10)),
        [0, size + 5],
        [1, 2],
        [3, -1],
    ]
    counts_df = graph.count_neighbours(
        make_df(spark, enumerate(groups), "group int, nodes array<long>")
    )
    assert_rows(
        counts_df.groupBy("partners").count(),
        [(size + 9, size - 10), (size - 1, 17), (size, 3), (1, 1)],
    )


@pytest.mark.parametrize("limit", [keys.BROADCAST_THRESHOLD_BYTES, 0])
def test_skew_safe_anti_join_drops_existing_keys_with_and_without_broadcast(
    spark, limit
):
    df = make_df(spark, enumerate(["a", "b", None, "a", "c"]), "n int, code string")
    existing_df = make_df(spark, zip(["a", "a", None]), "code string")
    assert_rows(
        keys.skew_safe_anti_join(df, existing_df, "n", limit), [(1, "b"), (4, "c")]
    )


@pytest.mark.parametrize("rare, narrow", [(1, 10), (4, 3), (8, 0), (1000, 10)])
def test_find_most_similar_matches_brute_force_top_k(spark, rng, rare, narrow):
    item_sets = [
        {int(60 * rng.random() ** 3) for _ in range(rng.choice([0, 1, 3, 5, 8, 40]))}
        for _ in range(150)
    ]
    item_sets += [set(range(14))] * 9 + [{0, 1}] * 9 + [{100, 101}, {100}, {102}]
    df = make_df(
        spark,
        [(i, sorted(items)) for i, items in enumerate(item_sets)],
        "id long, items array<long>",
    )
    matches_by_id = defaultdict(list)
    for row in similarity.find_most_similar(df, 3, 0.5, rare, narrow).collect():
        matches_by_id[row.id].append(row[1:])
    brute_force.assert_top_k_matches(
        matches_by_id, dict(enumerate(item_sets)), partners=3
    )


def test_similar_pairs_are_ranked_in_partitions_of_bounded_size(
    spark, rng, monkeypatch
):
    monkeypatch.setattr(workspace, "TASK_ROWS", 200)
    item_sets = [set(rng.sample(range(12), 5)) for _ in range(300)]
    df = make_df(
        spark,
        [(i, sorted(items)) for i, items in enumerate(item_sets)],
        "id long, items array<long>",
    )
    matches_by_id = defaultdict(list)
    rows_per_partition = Counter()
    for row in (
        similarity.find_most_similar(df, 5, 0.5)
        .withColumn("task", F.spark_partition_id())
        .collect()
    ):
        matches_by_id[row.id].append(row[1:4])
        rows_per_partition[row.task] += 1
    brute_force.assert_top_k_matches(
        matches_by_id, dict(enumerate(item_sets)), partners=5
    )
    assert max(rows_per_partition.values()) <= 200
