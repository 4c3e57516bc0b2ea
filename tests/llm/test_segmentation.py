"""Tests that segmentations are distinct, lossless, seeded per row and correctly sampled without replacement."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marquee.llm import queries
from marquee.llm.piece_lattice import PieceVocabulary
from marquee.llm.segmentation import (
    decode_piece_ids,
    sample_batch,
    sample_segmentations,
)
from marquee.llm.vocabularies import read_vocabulary
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_supplied_rows,
)
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_proto=read_vocabulary(None, "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def vocabulary(processor) -> PieceVocabulary:
    return PieceVocabulary(processor.serialized_model_proto(), alpha=0.1)


def sample(vocabulary, texts, n_samples):
    return sample_batch(
        vocabulary, pa.array(texts), np.arange(len(texts), dtype=np.uint64), n_samples
    ).to_pylist()


def enumerate_segmentations(processor, vocabulary, text: str) -> dict[tuple, float]:
    """Return the probability of every segmentation, computed by exhaustive enumeration."""

    def find_paths(suffix: str) -> list[tuple]:
        prefixes = [
            (processor.piece_to_id(suffix[:size]), size)
            for size in range(1, len(suffix) + 1)
        ]
        return (
            [
                (piece, *tail)
                for piece, size in prefixes
                if piece
                for tail in find_paths(suffix[size:])
            ]
            if suffix
            else [()]
        )

    weights = {
        path: math.exp(vocabulary.scores[list(path)].sum())
        for path in find_paths(f" {text}".replace(" ", "▁"))
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


@pytest.mark.parametrize("text", ["the", "1 été, 2", "a  b", "12345"])
def test_requesting_excess_samples_returns_each_segmentation_once(
    processor, vocabulary, text
):
    expected = enumerate_segmentations(processor, vocabulary, text)
    samples = sample(vocabulary, [text], len(expected) + 2)
    assert len(samples) == len(expected) and {
        row["inclusion_score"] for row in samples
    } == {0}
    assert {
        tuple(row["ids"]): math.exp(row["log_probability"]) for row in samples
    } == pytest.approx(expected)


def test_sampling_without_replacement_has_expected_distribution_and_unbiased_weights(
    processor, vocabulary
):
    probs = enumerate_segmentations(processor, vocabulary, "in a")
    runs = 12_000
    samples = sample(vocabulary, ["in a"] * runs, 3)
    observed = Counter(
        tuple(tuple(row["ids"]) for row in samples[start : start + 3])
        for start in range(0, 3 * runs, 3)
    )
    expected = {
        (a, b, c): runs
        * probs[a]
        * probs[b]
        / (1 - probs[a])
        * probs[c]
        / (1 - probs[a] - probs[b])
        for a in probs
        for b in probs.keys() - {a}
        for c in probs.keys() - {a, b}
    }
    assert observed.keys() <= expected.keys()
    chi_square = sum(
        (observed[order] - count) ** 2 / count for order, count in expected.items()
    )
    assert chi_square < 1.35 * len(expected)
    estimated_probs = Counter()
    for row in samples:
        estimated_probs[tuple(row["ids"])] += (
            math.exp(row["log_probability"] - row["inclusion_score"]) / runs
        )
    assert dict(estimated_probs) == pytest.approx(probs, abs=0.012)


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text(max_size=30), min_size=1, max_size=4))
def test_encode_decode_round_trip_is_lossless(processor, vocabulary, texts):
    samples = sample(vocabulary, texts, 3)
    originals = [texts[row["row"]] for row in samples]
    assert [
        processor.decode(row["ids"]) if row["ids"] else "" for row in samples
    ] == originals
    assert (
        vocabulary.decode(
            pa.array([row["ids"] for row in samples], pa.list_(pa.int32()))
        ).to_pylist()
        == originals
    )
    assert len({(row["row"], *row["ids"]) for row in samples}) == len(samples)


def test_samples_depend_on_doc_id_and_seed_but_not_on_batching(spark):
    rows = [*edge_case_rows(), (40, generate_text(101, 40))]
    baseline = sample_segmentations(documents(spark, rows, 1), samples=3).collect()
    assert_rows(
        sample_segmentations(documents(spark, rows[::-1], 4), samples=3), baseline
    )
    assert all(
        row.round_trip and row.n_pieces == len(row.ids) and row.inclusion_score <= 0
        for row in baseline
    )
    assert [tuple(row)[1:] for row in baseline if row.doc_id in (1, 2)] == [
        (1, [], 0, 0.0, 0.0, True)
    ] * 2

    def get_samples(results, doc_id):
        return {tuple(row.ids) for row in results if row.doc_id == doc_id}

    reseeded = sample_segmentations(
        documents(spark, rows[-1:]), samples=3, seed=1
    ).collect()
    assert len(get_samples(baseline, 5)) == 3 and get_samples(
        baseline, 5
    ) != get_samples(baseline, 40) != get_samples(reseeded, 40)
    assert_rows(sample_segmentations(documents(spark, [])), [])


def test_decode_handles_null_special_and_invalid_ids(spark, processor):
    hello_ids = processor.encode("Héllo\n 語")
    rows = [
        (None,),
        ([],),
        ([1, *hello_ids, 2],),
        ([3 + 0xFF],),
        ([hello_ids[0], None, 99_999, -1],),
    ]
    decoded_df = make_df(spark, rows, "ids array<int>").select(
        decode_piece_ids(spark, F.col("ids"))
    )
    assert_rows(
        decoded_df,
        [
            (None,),
            ("",),
            ("Héllo\n 語",),
            ("�",),
            (processor.decode([hello_ids[0], 0, 0, 0]),),
        ],
    )


def test_query_output_decodes_with_sentencepiece(spark, tiny_dir, processor):
    texts = dict(read_supplied_rows(tiny_dir, "documents", "doc_id", "text"))
    samples = queries.sampled_piece_ids(spark, tiny_dir).collect()
    assert {row.doc_id for row in samples} == texts.keys()
    assert all(processor.decode(row.ids) == texts[row.doc_id] for row in samples)
