"""Tests that weighted MinHash estimates weighted Jaccard similarity and duplicate clusters match brute force."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from marquee.llm import frames, near_duplicates, queries, shingle_weights
from marquee.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from marquee.llm.weighted_minhash import consistent_weighted_samples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edited,
    edge_case_rows,
    generate_text,
    shingles_of,
    read_supplied_rows,
)
from tests.support import assert_rows


def brute_force_clusters(docs, idf_power=0.5):
    counts = {doc_id: Counter(shingles_of(text)) for doc_id, text in docs}
    postings = defaultdict(list)
    for doc_id, tf in counts.items():
        for shingle in tf:
            postings[shingle].append(doc_id)
    idf = {
        shingle: (1 + math.log(len(docs) / len(doc_ids))) ** idf_power
        for shingle, doc_ids in postings.items()
    }
    totals = {
        doc_id: sum(idf[shingle] * count for shingle, count in tf.items())
        for doc_id, tf in counts.items()
    }
    intersections = Counter()
    for shingle, doc_ids in postings.items():
        for left_id, right_id in combinations(doc_ids, 2):
            intersections[left_id, right_id] += idf[shingle] * min(
                counts[left_id][shingle], counts[right_id][shingle]
            )
    clusters = {doc_id: {doc_id} for doc_id in counts}
    for (left_id, right_id), weight in intersections.items():
        if weight / (totals[left_id] + totals[right_id] - weight) >= 0.8 - 1e-9:
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2**63, 60).astype(np.uint64)
    weights_a = rng.uniform(0.1, 9, 60)
    weights_b = weights_a * np.exp(rng.normal(0, spread, 60))
    signatures = consistent_weighted_samples(
        np.tile(features, 2), np.append(weights_a, weights_b), np.array([60, 60]), 4000
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.025
    )


def make_near_duplicate_docs():
    """Build documents covering near-threshold duplicates, a transitive chain, similar clusters and shared boilerplate."""
    rng, texts = random.Random(0), []
    for group_id, size in enumerate((2, 2, 3, 5, 9, 60)):
        original = generate_text(group_id, 300)
        texts += [
            edited(original, *rng.sample(range(300), rng.randrange(9)), mark=f"m{n}x")
            for n in range(size)
        ]
    chain_words = generate_text(10, 500).split()
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 300, 15)]
    for seed in (11, 12):
        texts += [
            f"{generate_text(13, 300)} {generate_text(seed, 42)} tail{seed}x{i}"
            for i in range(45)
        ]
    texts += [
        f"{generate_text(14, 100)} {generate_text(20 + i, 30)}" for i in range(20)
    ]
    texts += [
        " ".join([generate_text(15, 20)] * repeats) for repeats in (1, 2, 9, 10)
    ] + [generate_text(16, 3)] * 40
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("idf_power", "broadcast_rows"), [(0.5, frames.BROADCAST_ROWS), (1.0, -1)]
)
def test_clusters_match_brute_force(spark, monkeypatch, idf_power, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(shingle_weights, "TEXT_BYTES_PER_BUCKET", 50_000)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 5_000)
    clusters_df = find_duplicate_classes(
        documents(spark, make_near_duplicate_docs()),
        SimilarityConfig(idf_power=idf_power),
    )
    assert_rows(
        clusters_df, brute_force_clusters(make_near_duplicate_docs(), idf_power)
    )


def test_query_matches_brute_force(spark, supplied_dir):
    expected = brute_force_clusters(
        read_supplied_rows(supplied_dir, "documents", "doc_id", "text")
    )
    assert_rows(queries.near_duplicate_classes(spark, supplied_dir), expected)


def test_deduplication_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    uppercase_text = generate_text(100, 30).upper().replace(" ", "! ")
    docs = [
        *edge_case_rows(),
        (30, uppercase_text),
        (2**62 + 1, edited(generate_text(104, 30_000), 5, 29_999)),
        (None, generate_text(9, 8)),
    ]
    duplicates = [(2, ""), (None, generate_text(100, 30)), docs[-2]]
    expected = {(*row, *CONFLICTING_COLUMNS) for row in docs if row not in duplicates}
    assert_rows(drop_near_duplicates(documents(spark, docs)), expected)


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, docs):
    assert_rows(
        find_duplicate_classes(documents(spark, docs)), [(1, 1, 1, True)] * len(docs)
    )
