"""Tests for GRU gradients and probabilities, and for language model scoring on held-out text."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marquee.llm import gru, queries
from marquee.llm.gru import END_SYMBOL, Network, NetworkShape, Trainer
from marquee.llm.language_model import LanguageModel
from marquee.runtime.workspace import materialize
from tests.llm.corpus import (
    assert_matches_corpus_sql,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows

SMALL_SHAPE = NetworkShape(hidden=4, classes=3, class_size=4)


def random_network(seed: int) -> Network:
    return Network(
        SMALL_SHAPE,
        np.random.default_rng(seed).normal(0, 0.7, len(Network(SMALL_SHAPE).flat)),
    )


def reference_log_probability(network: Network, symbols) -> float:
    """Compute the log probability of concatenated documents using the standard GRU equations."""
    log_prob, prev_symbol = 0.0, END_SYMBOL
    for symbol in symbols:
        if prev_symbol == END_SYMBOL:
            state = np.zeros(network.shape.hidden)
        input_proj = (
            network["embedding"][prev_symbol] @ network["input"]
            + network["gate_bias"][:, 0]
        )
        hidden_proj = state @ network["recurrent"]
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, network.shape.class_size)
        class_logits = state @ network["class"] + network["class_bias"]
        member_logits = (
            state @ network["member"][class_id] + network["member_bias"][class_id]
        )
        log_prob += class_logits[class_id] - np.logaddexp.reduce(class_logits)
        log_prob += member_logits[member_id] - np.logaddexp.reduce(member_logits)
        prev_symbol = symbol
    return log_prob


def test_backpropagation_matches_finite_differences():
    network = random_network(0)
    sequences = np.array([[3, 7, END_SYMBOL, 11, 3, 5], [9, 1, 1, 4, END_SYMBOL, 2]])
    inputs = np.column_stack([[END_SYMBOL, END_SYMBOL], sequences[:, :-1]])
    gradient, _ = network.gradient(
        inputs.T, sequences.T, np.ones((2, SMALL_SHAPE.hidden))
    )

    def loss(params: np.ndarray) -> float:
        return -sum(
            reference_log_probability(Network(SMALL_SHAPE, params), sequence)
            for sequence in sequences
        )

    deltas = 1e-6 * np.eye(len(gradient))
    numerical_gradient = [
        (loss(network.flat + delta) - loss(network.flat - delta)) / 2e-6
        for delta in deltas
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("window", [1, 7, 10_000])
def test_hidden_state_persists_across_windows_and_resets_between_documents(
    monkeypatch, window
):
    monkeypatch.setattr(gru, "SCORED_AT_ONCE", window)
    network = random_network(1)
    rng = np.random.default_rng(2)
    sequences = [
        np.append(rng.integers(1, SMALL_SHAPE.symbols, size), END_SYMBOL)
        for size in (5, 0, 300, 5, 41)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [reference_log_probability(network, sequence) for sequence in sequences]
    )


def test_training_learns_long_range_dependency():
    shape = NetworkShape(hidden=8, classes=2, class_size=4)
    rng = np.random.default_rng(0)
    symbols = np.concatenate(
        [[first, 1, 1, 1, 1, first, END_SYMBOL] for first in rng.integers(2, 8, 20_000)]
    )
    trainer = Trainer(
        Network.untrained(shape, np.bincount(symbols) + 0.1, seed=0),
        window=16,
        rate=0.05,
    )
    for _ in range(8):
        trainer.learn(symbols)
    eval_symbols = np.array(
        [5, 1, 1, 1, 1, 5, END_SYMBOL, 5, 1, 1, 1, 1, 3, END_SYMBOL]
    )
    match_log_prob, mismatch_log_prob = trainer.network.log_likelihoods(
        eval_symbols, np.array([7, 7])
    )
    assert (
        match_log_prob > math.log(1 / 6) - 0.5
        and mismatch_log_prob < match_log_prob - 3
    )


def tokens_of(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b""]


@pytest.mark.parametrize(
    "training", [[*edge_case_rows(), (9, "A a\x0bB\x1cc É é")], []]
)
def test_counts_are_exact_for_common_rare_and_unseen_words(spark, training):
    counts = Counter(token for _, text in training for token in tokens_of(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    eval_rows = [*edge_case_rows(), (10, f"a b\x1cC é never {generate_text(7, 50)}")]
    model = LanguageModel.train(
        documents(spark, training), SMALL_SHAPE, common_words=100
    )
    scores_df = materialize(model.score(documents(spark, eval_rows)))
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    expected = [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[t] + 0.1) / total) for t in tokens),
        )
        for doc_id, text in eval_rows
        for tokens in [tokens_of(text)]
    ]
    assert_rows(scores_df.drop("score"), expected)
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())
    assert_rows(model.score(documents(spark, [])), [])


@pytest.mark.parametrize("training", [edge_case_rows(), []])
def test_save_and_load_preserves_scores_and_rejects_overwrite(
    spark, tmp_path, training
):
    docs = documents(spark, [*edge_case_rows(), (10, generate_text(7, 50))])
    model_dir = str(tmp_path / "model")
    model = LanguageModel.train(documents(spark, training), SMALL_SHAPE)
    model.save(model_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model.save(model_dir)
    assert_rows(
        LanguageModel.load(spark, model_dir, common_words=20).score(docs),
        model.score(docs).collect(),
    )


def test_untrained_network_matches_unigram_baseline(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 500)) for doc_id in range(20)]
    )
    for row in LanguageModel.train(docs, SMALL_SHAPE, rate=0).score(docs).collect():
        assert row.score < row.base_score and row.score == pytest.approx(
            row.base_score, rel=1e-4
        )


def test_query_matches_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, supplied_dir
):
    scores_df = materialize(queries.language_model_scores(spark, supplied_dir))
    assert_matches_corpus_sql(scores_df, "word_count_scores", supplied_dir)
    gain = (
        scores_df.filter("held_out")
        .agg(F.expr("sum(score - base_score) / sum(n_tokens)"))
        .first()[0]
    )
    assert gain > 0.2
