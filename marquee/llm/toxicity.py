"""Predict toxicity categories with a classifier chain (Read et al., 2009) of sparse linear models."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import logistic
from marquee.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    runs,
)
from marquee.llm.frames import text_digest, select_id_and_text
from marquee.llm.tasks import map_slices, share, make_text_udf
from marquee.llm.words import HashIndex, Words
from marquee.operators.keys import first_per_key
from marquee.runtime import filesystem
from marquee.runtime.workspace import materialize

# English keywords used to assign categories to texts that are labelled toxic.
CATEGORY_KEYWORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("kill", "murder", "shoot", "stab", "strangle"),
}

_SHORT_TEXT_WORDS = 50
_STEM_BYTES = (4, 5, 6)
_MIN_ODDS_RATIO = 4
_WINDOW_WORDS = 200
_WINDOW_STEP = 50


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int = 30_000
) -> DataFrame:
    """Sample up to ``rows`` distinct texts by id hash, along with their binary labels.

    Conflicts between label rows or duplicate texts resolve to 1. Label rows are ignored if every category is null,
    or if the id is null or missing from ``docs``. If several texts share an id, only one is kept.
    """
    label_aggs = [F.max(F.col(name).cast("int")).alias(name) for name in categories]
    valid_labels_df = labels.dropna(subset=["doc_id"]).dropna(
        how="all", subset=list(categories)
    )
    matched_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(*label_aggs)
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_df = F.broadcast(matched_df.orderBy(F.xxhash64("doc_id")).limit(rows))
    examples_df = first_per_key(
        select_id_and_text(docs).join(sampled_df, "doc_id"),
        ["doc_id"],
        [F.xxhash64("text")],
    )
    deduped_df = examples_df.groupBy(text_digest(F.col("text"))).agg(
        F.first("text").alias("text"), *label_aggs
    )
    return deduped_df.select("text", *categories)


def with_keyword_categories(
    sample_df: DataFrame,
    label_col: str,
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
) -> DataFrame:
    """Add a label column per category, set to 1 where ``label_col`` is 1 and the text matches a category keyword."""
    is_positive = F.col(label_col) == 1
    matches = {
        name: F.col("text").rlike(rf"(?i)\b({'|'.join(words)})s?\b")
        for name, words in keywords.items()
    }
    return sample_df.withColumns(
        {
            name: (is_positive & has_keyword).cast("int")
            for name, has_keyword in matches.items()
        }
    )


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of every word and stem. Stems generalize to word forms not seen in training."""
    stem_positions, stem_hashes = zip(*words.stems(_STEM_BYTES))
    return np.concatenate(
        [np.arange(len(words.hashes)), *stem_positions]
    ), np.concatenate([words.hashes, *stem_hashes])


def _extract_features(
    words: Words, vocabulary: HashIndex, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (passage, term, value) features. Values are sqrt(term density), smoothed for short passages."""
    word_positions, hashes = _extract_terms(words)
    match_indices, term_ids = vocabulary.matches(hashes)
    occurrences = np.sort(word_positions[match_indices] << 32 | term_ids)
    first = occurrences.searchsorted(starts << 32)
    counts = occurrences.searchsorted((starts + lengths) << 32) - first
    pairs = np.sort(
        segment_ids(counts) << 32
        | occurrences[np.repeat(first, counts) + segment_positions(counts)] & 0xFFFFFFFF
    )
    run_starts, term_freqs = runs(pairs)
    passage_ids = pairs[run_starts] >> 32
    return (
        passage_ids,
        pairs[run_starts] & 0xFFFFFFFF,
        np.sqrt(term_freqs / (1 + lengths[passage_ids] / _SHORT_TEXT_WORDS)),
    )


def _split_passages(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return passage starts, lengths and per-text counts. Passages are each full text, plus sliding windows if long."""
    overflow = np.maximum(words.counts - _WINDOW_WORDS, 0)
    counts = np.where(
        overflow > 0, 2 + (overflow + _WINDOW_STEP - 1) // _WINDOW_STEP, 1
    )
    text_indices = segment_ids(counts)
    passage_indices = segment_positions(counts)
    starts = words.offsets[text_indices] + np.clip(
        (passage_indices - 1) * _WINDOW_STEP, 0, overflow[text_indices]
    )
    return (
        starts,
        np.where(passage_indices > 0, _WINDOW_WORDS, words.counts[text_indices]),
        counts,
    )


def _screen_terms(examples_df: DataFrame, labels: np.ndarray) -> np.ndarray:
    """Return the hashes of terms that occur in multiple texts and exceed the minimum odds ratio for any category.

    Screening uses effect size because very common terms, such as those that only indicate the language, reach
    statistical significance with little effect and would dominate the collected data.
    """
    is_labelled = ~np.isnan(labels)
    base_rates = np.nansum(labels, axis=0) / np.maximum(is_labelled.sum(axis=0), 1)
    centred_labels = np.where(is_labelled, labels - base_rates, 0)

    def compute_term_stats(batch: pa.RecordBatch) -> list:
        words = Words.of(batch["text"])
        word_positions, hashes = _extract_terms(words)
        hashes, term_ids = np.unique(hashes, return_inverse=True)
        pairs = np.sort(term_ids << 32 | segment_ids(words.counts)[word_positions])
        pairs = pairs[runs(pairs)[0]]
        starts, doc_freqs = runs(pairs >> 32)
        excess = np.add.reduceat(
            centred_labels[batch["example"].to_numpy()][pairs & 0xFFFFFFFF], starts
        )
        return [hashes.view(np.int64), doc_freqs, *excess.T]

    excess_cols = [f"excess_{i}" for i in range(labels.shape[1])]
    partial_df = map_slices(
        examples_df,
        compute_term_stats,
        ", ".join(
            ["term long, texts long", *(f"{name} double" for name in excess_cols)]
        ),
    )
    totals_df = partial_df.groupBy("term").agg(
        *[F.round(F.sum(name), 6).alias(name) for name in ("texts", *excess_cols)]
    )
    min_rates = _MIN_ODDS_RATIO * base_rates / (1 + (_MIN_ODDS_RATIO - 1) * base_rates)
    is_predictive = " OR ".join(
        f"{name} > texts * {delta}D"
        for name, delta in zip(excess_cols, min_rates - base_rates)
    )
    screened_df = totals_df.filter(f"texts > 1 AND ({is_predictive})").select("term")
    return np.sort(screened_df.toArrow()["term"].to_numpy().view(np.uint64))


class _WorkingSet:
    """Density features for all screened terms, materialized in Spark and collected to the driver only as needed.

    Column j of ``matrix`` holds the feature with id ``columns[j]``. Ids for link predictions follow the term ids.
    """

    def __init__(self, examples_df: DataFrame, terms: np.ndarray, num_examples: int):
        vocabulary = share(examples_df.sparkSession, HashIndex(terms))

        def featurize_batch(batch: pa.RecordBatch) -> list:
            words = Words.of(batch["text"])
            rows, term_ids, values = _extract_features(
                words, vocabulary.value, words.offsets[:-1], words.counts
            )
            return [
                batch["example"].to_numpy()[rows],
                term_ids,
                values.astype(np.float32),
            ]

        self._entries = materialize(
            map_slices(
                examples_df, featurize_batch, "example int, term int, value float"
            )
        )
        self.columns = np.zeros(0, np.int64)
        self.matrix = logistic.Columns.of(
            self.columns, self.columns, np.zeros(0, np.float32), num_examples, 0
        )

    def fit(
        self, targets: np.ndarray, penalty: float, terms_per_pass: int
    ) -> np.ndarray:
        """Refit with a growing working set until no inactive term has a gradient that exceeds the penalty."""
        while True:
            weights = logistic.fit(self.matrix, targets, penalty)
            residuals = np.nan_to_num(
                logistic.sigmoid(self.matrix.margins(weights)) - targets
            )
            if not residuals.any() or not len(
                candidate_terms := self._wanted(residuals, penalty)
            ):
                return weights
            self._collect(candidate_terms[:terms_per_pass])

    def add_predictions(self, feature_id: int, probabilities: np.ndarray) -> None:
        """Add a link's predicted probabilities as a feature for subsequent links."""
        self.columns, self.matrix = np.append(
            self.columns, feature_id
        ), self.matrix.with_column(probabilities)

    def _joined(self, join_key: str, **columns: np.ndarray) -> DataFrame:
        return self._entries.join(
            F.broadcast(self._entries.sparkSession.createDataFrame(pa.table(columns))),
            join_key,
        )

    def _wanted(self, residuals: np.ndarray, penalty: float) -> np.ndarray:
        """Return the inactive terms whose absolute gradient exceeds the penalty, largest gradient first."""
        joined_df = self._joined(
            "example", example=np.arange(len(residuals)), residual=residuals
        )
        gradients_df = joined_df.groupBy("term").agg(
            F.expr("round(abs(sum(residual * value)), 6) AS pull")
        )
        candidates = (
            gradients_df.filter(F.col("pull") > penalty)
            .toArrow()
            .sort_by([("pull", "descending"), ("term", "ascending")])
        )
        terms = candidates["term"].to_numpy()
        return terms[~np.isin(terms, self.columns)]

    def _collect(self, terms: np.ndarray) -> None:
        entries_df = self._joined(
            "term", term=terms, place=np.arange(len(terms))
        ).select("example", "place", "value")
        new_columns = logistic.Columns.of(
            *map(np.asarray, entries_df.toArrow().columns),
            self.matrix.height,
            len(terms),
        )
        self.columns, self.matrix = np.append(
            self.columns, terms
        ), self.matrix.with_columns(new_columns)


@dataclass(frozen=True)
class ClassifierChain:
    """One logistic model (link) per category, using word and stem densities and the preceding links' probabilities.

    Each link's weights are ordered as ``vocabulary`` terms, then preceding links, then the intercept.
    """

    categories: Sequence[str]
    vocabulary: HashIndex
    links: Sequence[np.ndarray]

    @classmethod
    def fit(
        cls,
        sample_df: DataFrame,
        categories: Sequence[str],
        terms: int = 4000,
        num_folds: int = 4,
        penalty: float = 0.15,
    ) -> "ClassifierChain":
        """Fit the links in order on a bounded sample of texts with one label column per category.

        Every screened term is a candidate feature. Spark computes their gradients from a link's residuals, those
        with the largest gradients are collected, ``terms`` at a time, and the link is refitted until no remaining
        term would improve it. Each link is trained on out-of-fold predictions from the preceding links, so its
        weights reflect their accuracy on unseen texts. Rows with a null label are excluded from that link.
        A category with no positive examples is never predicted.
        """
        label_cols = [
            F.col(name).cast("double").alias(f"label_{i}")
            for i, name in enumerate(categories)
        ]
        indexed_df = materialize(
            sample_df.select(
                F.monotonically_increasing_id().alias("row"), "text", *label_cols
            )
        )
        table = (
            indexed_df.withColumn("text", F.xxhash64("text")).toArrow().sort_by("text")
        )
        labels = np.column_stack([column.to_numpy() for column in table.columns[2:]])
        example_ids_df = sample_df.sparkSession.createDataFrame(
            pa.table({"row": table["row"], "example": np.arange(len(table))})
        )
        examples_df = indexed_df.join(F.broadcast(example_ids_df), "row").select(
            "example", "text"
        )
        screened_terms = _screen_terms(examples_df, labels)
        working_set = _WorkingSet(examples_df, screened_terms, len(table))
        links = []
        for i, targets in enumerate(labels.T):
            weights = working_set.fit(targets, penalty, terms)
            links.append(np.zeros(len(screened_terms) + i + 1))
            links[-1][np.append(working_set.columns, -1)] = weights
            if i < len(categories) - 1:
                oof_predictions = logistic.predict_out_of_fold(
                    working_set.matrix, targets, penalty, num_folds
                )
                working_set.add_predictions(len(screened_terms) + i, oof_predictions)
        unused_terms = np.flatnonzero(
            ~np.any([weights[: len(screened_terms)] for weights in links], axis=0)
        )
        vocabulary = HashIndex(np.delete(screened_terms, unused_terms))
        return cls(
            tuple(categories),
            vocabulary,
            [np.delete(weights, unused_terms) for weights in links],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the chain to a new JSON file so later batches can be scored consistently without labels."""
        payload = {
            "categories": list(self.categories),
            "terms": self.vocabulary.hashes.tolist(),
            "links": [weights.tolist() for weights in self.links],
        }
        filesystem.write_file_atomically(spark, path, json.dumps(payload))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassifierChain":
        """Load a chain written by :meth:`save`."""
        payload = json.loads(filesystem.read_file(spark, path))
        vocabulary = HashIndex(np.array(payload["terms"], np.uint64))
        return cls(
            tuple(payload["categories"]),
            vocabulary,
            [np.array(weights) for weights in payload["links"]],
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a (texts, categories) probability matrix, taking the maximum over each text's passages.

        Overlapping windows are scored along with the full text so surrounding clean text cannot dilute a toxic passage.
        """
        words = Words.of(texts)
        starts, lengths, counts = _split_passages(words)
        rows, term_ids, values = _extract_features(
            words, self.vocabulary, starts, lengths
        )
        probabilities = np.zeros((len(starts), len(self.links)))
        for i, weights in enumerate(self.links):
            term_logits = np.bincount(rows, weights[term_ids] * values, len(starts))
            link_logits = (
                probabilities[:, :i] @ weights[len(self.vocabulary.hashes) : -1]
            )
            probabilities[:, i] = logistic.sigmoid(
                term_logits + link_logits + weights[-1]
            )
        return np.maximum.reduceat(probabilities, lengths_to_offsets(counts)[:-1])

    def _probabilities(self, spark: SparkSession, text: Column) -> Column:
        chain = share(spark, self)
        num_categories = len(self.links)

        def predict_batch(texts: pa.Array) -> pa.Array:
            return to_list_array(
                chain.value.predict(texts).ravel(),
                num_categories * np.arange(len(texts) + 1),
            )

        return make_text_udf(predict_batch, "array<double>")(text.cast("string"))

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, a ``p_<category>`` column per category and a ``toxic`` flag for every row.

        A row is toxic if any probability exceeds ``threshold``. Texts are not truncated. Null texts and texts with
        no words are scored as having no vocabulary terms. Rows with null ids and duplicate rows are preserved.
        """
        scored_df = select_id_and_text(docs).select(
            "doc_id", self._probabilities(docs.sparkSession, F.col("text")).alias("all")
        )
        probability_cols = [
            F.col("all")[i].alias(f"p_{name}") for i, name in enumerate(self.categories)
        ]
        return scored_df.select(
            "doc_id", *probability_cols, (F.array_max("all") > threshold).alias("toxic")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out the rows that :meth:`score` flags as toxic, keeping all input columns."""
        return docs.filter(
            F.array_max(self._probabilities(docs.sparkSession, docs["text"]))
            <= threshold
        )


def fit_to_toxic_labels(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 30_000
) -> ClassifierChain:
    """Fit a chain from binary ``toxic`` labels: the keyword-derived categories first, then 'any' toxicity.

    Uses at most ``sample_rows`` labelled documents. The last link is trained on the original labels, so it also
    detects toxicity that the keywords do not cover, in any language.
    """
    sample_df = with_keyword_categories(
        sample_labelled_texts(docs, labels, ["toxic"], sample_rows), "toxic"
    )
    return ClassifierChain.fit(
        sample_df.withColumnRenamed("toxic", "any"), [*CATEGORY_KEYWORDS, "any"]
    )
