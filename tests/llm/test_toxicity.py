"""Tests that the classifier chain learns each category, uses earlier predictions and is accurate on held-out data.

The abusive texts are synthetic test data.
"""

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import logistic, queries
from marquee.llm.toxicity import (
    ClassifierChain,
    fit_to_toxic_labels,
    sample_labelled_texts,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edited,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, make_df

LABEL_SCHEMA = "doc_id long, toxic int"


def to_sparse_columns(dense: np.ndarray) -> logistic.Columns:
    return logistic.Columns.of(
        *np.nonzero(dense), dense[np.nonzero(dense)], *dense.shape
    )


def test_fit_satisfies_l1_optimality_conditions():
    rng = np.random.default_rng(0)
    dense = (rng.random((2000, 30)) < 0.1).astype(float)
    targets = (
        rng.random(2000) < logistic.sigmoid(dense[:, :3] @ [3, -2, 2] - 1)
    ).astype(float)
    weights = logistic.fit(to_sparse_columns(dense), targets, penalty=8)
    gradient = dense.T @ (
        logistic.sigmoid(dense @ weights[:-1] + weights[-1]) - targets
    )
    active = weights[:-1] != 0
    assert active[:3].all() and not active.all()
    assert (
        gradient[active] == pytest.approx(-8 * np.sign(weights[:-1][active]), abs=1)
        and (abs(gradient[~active]) < 9).all()
    )


def test_fit_does_not_cap_number_of_nonzero_weights():
    rows = np.arange(4000)
    matrix = logistic.Columns.of(rows, rows // 2, np.ones(4000), 12_000, 2000)
    assert (
        logistic.fit(matrix, (np.arange(12_000) < 4000).astype(float), 0.15)[:-1] > 0
    ).all()


def test_out_of_fold_predictions_do_not_leak_labels():
    matrix = to_sparse_columns(np.eye(80))
    targets = (np.arange(80) // 4 % 2).astype(float)
    assert ((matrix.margins(logistic.fit(matrix, targets, 0.05)) > 0) == targets).all()
    assert np.ptp(logistic.predict_out_of_fold(matrix, targets, 0.05, folds=4)) < 0.2


def test_later_classifier_uses_earlier_predictions(spark):
    """Only some insult terms have abuse labels, but the chain should predict abuse for the others too."""
    rows = [
        (f"{generate_text(n, 20)} rude{n % 40}", 1, 1 if n % 40 < 30 else None)
        for n in range(400)
    ]
    rows += [(generate_text(n, 20), 0, 0) for n in range(400, 1200)]
    chain = ClassifierChain.fit(
        make_df(spark, rows, "text string, insult int, abuse int"), ["insult", "abuse"]
    )
    predicted = chain.predict(
        pa.array([f"{generate_text(2000, 20)} RUDE35!", generate_text(2001, 20)])
    )
    assert (predicted > 0.5).tolist() == [[True, True], [False, False]]


def test_near_duplicates_of_long_toxic_text_do_not_reduce_recall_on_other_terms(spark):
    # These synthetic toxic terms simulate a language that has no category keywords.
    toxic_terms = [f"{letter}uzhgrob" for letter in "cfghjpqvwx"]
    long_text = f"{generate_text(1, 6000)} yzwick"
    toxic = [edited(long_text, n) for n in range(60)] + [
        f"{generate_text(100 + n, 30)} {toxic_terms[n % 10]}" for n in range(100)
    ]
    texts = [*toxic, *(generate_text(1000 + n, 30) for n in range(800))]
    labels = make_df(
        spark, [(n, int(n < len(toxic))) for n in range(len(texts))], LABEL_SCHEMA
    )
    chain = fit_to_toxic_labels(documents(spark, enumerate(texts)), labels)
    held_out = [
        f"{generate_text(5000 + n, 30)} {term}"
        for n, term in enumerate([*toxic_terms, *[""] * 10])
    ]
    flagged = chain.predict(pa.array(held_out)).max(axis=1) > 0.5
    assert (flagged[:10].sum(), flagged[10:].sum()) == (10, 0)


def test_detects_toxic_passage_at_any_position_in_long_clean_text(spark):
    rows = [
        (f"{generate_text(n, 100)} {'grobnak ' * 3 * (n < 60)}", int(n < 60))
        for n in range(400)
    ]
    chain = ClassifierChain.fit(
        make_df(spark, rows, "text string, insult int"), ["insult"]
    )
    clean = generate_text(900, 5003).split()
    passage = f"{generate_text(901, 20)} grobnak " * 5
    texts = [
        " ".join([*clean[:offset], passage, *clean[offset:]])
        for offset in (0, 170, 2525, len(clean))
    ]
    flagged = chain.predict(pa.array([None, *texts, " ".join(clean), ""]))[:, 0] > 0.5
    assert flagged.tolist() == [False, True, True, True, True, False, False]


def test_save_and_load_preserves_scores_and_rejects_overwrite(spark, tmp_path):
    rows = [
        (f"{generate_text(n, 20)} {'rude' * (n < 30)}", int(n < 30), 0)
        for n in range(200)
    ]
    chain = ClassifierChain.fit(
        make_df(spark, rows, "text string, insult int, threat int"),
        ["insult", "threat"],
    )
    docs = documents(spark, [*edge_case_rows(), (20, "how rude")])
    path = str(tmp_path / "models/chain.json")
    chain.save(spark, path)
    with pytest.raises(FileExistsError):
        chain.save(spark, path)
    expected = chain.score(docs).collect()
    assert [row.doc_id for row in expected if row.toxic] == [20]
    assert_rows(ClassifierChain.load(spark, path).score(docs), expected)


def test_sample_deduplicates_texts_and_respects_row_limit(spark):
    docs = documents(
        spark,
        [(1, "a"), (2, "a"), (3, None), (4, "b"), (4, "b"), (5, "c"), (None, "d")],
    )
    labels = make_df(
        spark,
        [(1, 0), (2, 1), (3, 0), (4, 0), (4, 1), (5, None), (None, 1), (9, 1)],
        LABEL_SCHEMA,
    )
    assert_rows(
        sample_labelled_texts(docs, labels, ["toxic"]), [("a", 1), ("", 0), ("b", 1)]
    )
    assert sample_labelled_texts(docs, labels, ["toxic"], rows=1).count() == 1


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark):
    toxic_terms = (
        "stupid idiot",
        "worthless scum",
        "i will strangle you",
        "grobnak zilch",
    )
    train_rows = [
        (
            1000 + n,
            f"{generate_text(n + 200, 30)} {toxic_terms[n % 4] if n < 120 else ''}",
        )
        for n in range(400)
    ]
    labels = make_df(
        spark, [(1000 + n, int(n < 120)) for n in range(400)], LABEL_SCHEMA
    )
    chain = fit_to_toxic_labels(documents(spark, train_rows), labels)
    docs = documents(
        spark,
        [
            *edge_case_rows(),
            *[
                (50 + n, f"{generate_text(n, 30)} {term}")
                for n, term in enumerate(toxic_terms)
            ],
        ],
    )
    scores_df = chain.score(docs)
    assert scores_df.columns == [
        "doc_id",
        "p_insult",
        "p_contempt",
        "p_threat",
        "p_any",
        "toxic",
    ]
    flags_df = scores_df.selectExpr(
        "doc_id", "p_insult > 0.5", "p_contempt > 0.5", "p_threat > 0.5", "toxic"
    )
    expected = [(50 + n, n == 0, n == 1, n == 2, True) for n in range(4)]
    assert_rows(
        flags_df,
        expected
        + [(doc_id, False, False, False, False) for doc_id, _ in edge_case_rows()],
    )
    assert_rows(
        chain.drop_toxic(docs),
        [(*row, *CONFLICTING_COLUMNS) for row in edge_case_rows()],
    )


@pytest.mark.parametrize(
    ("docs", "labels"),
    [([], [(1, 1)]), ([(1, "idiot")], []), ([(1, "idiot")], [(1, 0)])],
)
def test_predicts_non_toxic_without_positive_examples(spark, docs, labels):
    chain = fit_to_toxic_labels(
        documents(spark, docs), make_df(spark, labels, LABEL_SCHEMA)
    )
    assert_rows(
        chain.score(documents(spark, docs)),
        [(1, 0.0, 0.0, 0.0, 0.0, False)] * len(docs),
    )


def test_held_out_precision_and_recall(spark, large_dir):
    docs, labels = (
        queries.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    scores_df = fit_to_toxic_labels(docs, labels.filter("doc_id % 4 > 0")).score(docs)
    eval_df = scores_df.join(
        labels.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truly"),
        "doc_id",
    )
    true_pos, predicted_pos, actual_pos = eval_df.selectExpr(
        "count_if(toxic AND truly)", "count_if(toxic)", "count_if(truly)"
    ).first()
    assert true_pos / predicted_pos > 0.95 and true_pos / actual_pos > 0.95
