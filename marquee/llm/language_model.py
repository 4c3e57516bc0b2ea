"""Train a GRU language model on a full corpus and use it to score complete documents.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The network predicts a class
and then a symbol within that class. The most frequent words have dedicated symbols. All other words are hashed by
spelling into shared symbols, whose probability is divided among their words in proportion to smoothed corpus
counts. The model therefore supports a vocabulary of any size, which remains a distributed table.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    mix64,
    lengths_to_offsets,
    with_trailing_space,
)
from marquee.llm.frames import select_id_and_text
from marquee.llm.gru import Network, NetworkShape, Trainer
from marquee.llm.tasks import map_slices, share, slice_batches
from marquee.runtime import filesystem
from marquee.runtime.workspace import materialize, materialize_measured

SMOOTHING = 0.1
MAX_COMMON_WORDS = 1 << 18

_END_TOKEN = ""
_SLICE_BYTES = 8 << 20
_MAX_COMMON_WORD_LENGTH = 64

# Documents are hashed into 32 buckets. Each training stage uses the buckets between two consecutive boundaries.
_STAGE_BOUNDARIES = (0, 2, 8, 20, 32)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words. The trailing space produces the empty string used as the end token."""
    return pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(with_trailing_space(pc.ascii_lower(texts)))
    )


def _spelling_groups(words: pa.Array, n_groups: int) -> np.ndarray:
    """Assign each word to a group by hashing its first two bytes and its last byte."""
    data, offsets = to_byte_buffer(words)
    data = np.append(data, np.uint8(0))
    first, last = offsets[:-1], offsets[1:] - 1
    prefix = (
        data[first].astype(np.uint64) << 16
        | data[np.minimum(first + 1, last)].astype(np.uint64) << 8
    )
    return ((mix64(prefix | data[last]) >> 32) * n_groups >> 32).astype(np.int32)


@dataclass(frozen=True)
class Alphabet:
    """Maps words to symbols: one per word in ``own`` (end token first), followed by ``groups`` shared symbols."""

    own: pa.Array
    groups: int

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Return the symbol id of each word."""
        indices = pc.index_in(words, self.own).fill_null(-1).to_numpy()
        return np.where(
            indices >= 0, indices, len(self.own) + _spelling_groups(words, self.groups)
        )


def _count_words(texts: DataFrame, n_groups: int) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> list:
        words, counts = pc.value_counts(_tokenize(batch["text"]).flatten()).flatten()
        return [words, _spelling_groups(words, n_groups), counts]

    batch_counts = map_slices(
        texts.select("text"),
        count_batch,
        "word string, spelling int, count long",
        _SLICE_BYTES,
    )
    return batch_counts.groupBy("word").agg(
        F.min("spelling").alias("spelling"), F.sum("count").alias("count")
    )


def _most_frequent_words(vocabulary: DataFrame, n_tokens: int, limit: int) -> pa.Table:
    """Return up to ``limit`` rows: the end token, followed by short words in descending order of count."""
    # At most 32 * limit words can pass this filter, which bounds the input to the final sort task.
    is_frequent = (F.col("count") * 32.0 * limit >= n_tokens) & (
        F.octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    )
    is_end = F.col("word") == _END_TOKEN
    ranked = (
        vocabulary.filter(is_frequent | is_end)
        .select("word", "count")
        .orderBy(~is_end, F.desc("count"), "word")
    )
    return ranked.limit(limit).toArrow().combine_chunks()


def _smoothed_symbol_counts(
    vocabulary: DataFrame, top_words: pa.Table, alphabet: Alphabet, shape: NetworkShape
) -> np.ndarray:
    """Return the smoothed count of each symbol. Each shared symbol includes a pseudocount for one unseen word."""
    counts = np.full(shape.symbols, SMOOTHING)
    counts[len(alphabet.own) + alphabet.groups :] = 1e-9
    dedicated_counts = (
        top_words["count"]
        .take(pc.index_in(alphabet.own, top_words["word"]))
        .fill_null(0)
    )
    counts[: len(alphabet.own)] += dedicated_counts.to_numpy()
    hashed_words = vocabulary.filter(~F.col("word").isin(alphabet.own.to_pylist()))
    for group_id, n_tokens, n_words in (
        hashed_words.groupBy("spelling").agg(F.sum("count"), F.count("*")).collect()
    ):
        counts[len(alphabet.own) + group_id] += n_tokens + SMOOTHING * n_words
    return counts


def _train_stage(
    texts: DataFrame, alphabet: Alphabet, network: Network, window: int, rate: float
) -> Network:
    """Train a replica of the network on each partition and average the parameters, weighted by token count."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, window, rate)
        n_tokens = 0
        for batch in slice_batches(batches, _SLICE_BYTES):
            symbols = alphabet.symbols(_tokenize(batch["text"]).flatten())
            trainer.learn(symbols)
            n_tokens += len(symbols)
        if n_tokens:
            yield pa.record_batch(
                {"tokens": [n_tokens], "weights": [trainer.network.flat.astype(float)]}
            )

    replicas = texts.select("text").mapInArrow(
        train_partition, "tokens long, weights array<double>"
    )
    exploded = replicas.selectExpr("tokens", "posexplode(weights) AS (place, weight)")
    averaged = (
        exploded.groupBy("place")
        .agg(F.expr("sum(weight * tokens) / sum(tokens) AS weight"))
        .toArrow()
    )
    weights = network.flat.copy()
    weights[averaged["place"].to_numpy()] = averaged["weight"].to_numpy()
    return Network(network.shape, weights)


@dataclass(frozen=True)
class _Scorer:
    """The bounded-size part of the model, which is broadcast to every task."""

    network: Network
    alphabet: Alphabet
    masses: np.ndarray
    common: pa.Table

    def partial_scores(self, batch: pa.RecordBatch) -> list:
        """Compute each text's score terms except rare word counts, and list the rare words for a later join."""
        tokens = _tokenize(batch["text"])
        lengths = tokens.value_lengths().to_numpy()
        words = tokens.flatten().dictionary_encode()
        offsets = lengths_to_offsets(lengths)
        word_ids = words.indices.to_numpy()
        symbols = self.alphabet.symbols(words.dictionary)[word_ids]
        counts = (
            self.common["count"]
            .take(pc.index_in(words.dictionary, self.common["word"]))
            .fill_null(0)
            .to_numpy()
        )
        rare_positions = np.flatnonzero((counts == 0)[word_ids])
        log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING), 0)
        log_symbol_counts = np.add.reduceat(
            np.log10(self.masses)[symbols], offsets[:-1]
        )
        return [
            batch["doc_id"],
            lengths,
            np.add.reduceat(log_counts[word_ids], offsets[:-1]),
            self.network.log_likelihoods(symbols, lengths) / math.log(10)
            - log_symbol_counts,
            to_list_array(
                words.dictionary.take(word_ids[rare_positions]),
                rare_positions.searchsorted(offsets),
            ),
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its ``vocabulary`` of ``distinct`` words, counted over ``tokens`` training tokens."""

    vocabulary: DataFrame
    tokens: int
    distinct: int
    _scorer: _Scorer

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        shape: NetworkShape = NetworkShape(),
        window: int = 16,
        rate: float = 0.02,
        common_words: int = MAX_COMMON_WORDS,
        seed: int = 0,
    ) -> "LanguageModel":
        """Build the vocabulary from the documents and train the network for one epoch.

        Training runs in stages of increasing size with a decaying learning ``rate``; weights are averaged across
        tasks after each stage. Backpropagation is truncated to ``window`` tokens. The counts of the
        ``common_words`` most frequent words are broadcast, which only affects performance. Unlike the counts, the
        weights depend slightly on input partitioning. Null texts are treated as empty and duplicate rows are
        counted each time. With no documents, the model is uniform over the end token and the shared symbols.
        """
        texts = select_id_and_text(docs)
        n_groups = shape.symbols // 2
        vocabulary, metrics = materialize_measured(
            _count_words(texts, n_groups), tokens=F.sum("count"), words=F.count("*")
        )
        top_words = _most_frequent_words(
            vocabulary, metrics["tokens"] or 0, max(common_words, shape.symbols)
        )
        dedicated_words = [
            _END_TOKEN,
            *top_words["word"][1 : shape.symbols - n_groups].to_pylist(),
        ]
        alphabet = Alphabet(pa.array(dedicated_words), n_groups)
        counts = _smoothed_symbol_counts(vocabulary, top_words, alphabet, shape)

        network = Network.untrained(shape, counts, seed)
        bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_STAGE_BOUNDARIES[-1]))
        for stage, (start, end) in enumerate(pairwise(_STAGE_BOUNDARIES)):
            network = _train_stage(
                texts.filter(bucket.between(start, end - 1)),
                alphabet,
                network,
                window,
                rate / 2**stage,
            )
        return cls(
            vocabulary,
            metrics["tokens"] or 0,
            metrics["words"],
            _Scorer(network, alphabet, counts, top_words),
        )

    def save(self, path: str) -> None:
        """Save to a new directory. The network is written after the vocabulary table and marks the save complete."""
        scorer = self._scorer
        payload = {
            "tokens": self.tokens,
            "distinct": self.distinct,
            "shape": asdict(scorer.network.shape),
            "own_words": scorer.alphabet.own.to_pylist(),
            "groups": scorer.alphabet.groups,
            "masses": scorer.masses.tolist(),
            "weights": scorer.network.flat.tolist(),
        }
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        filesystem.write_file_atomically(
            self.vocabulary.sparkSession, f"{path}/network.json", json.dumps(payload)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, common_words: int = MAX_COMMON_WORDS
    ) -> "LanguageModel":
        """Load a saved model. It produces the same scores as the original in any Spark application."""
        payload = json.loads(filesystem.read_file(spark, f"{path}/network.json"))
        vocabulary = spark.read.parquet(f"{path}/vocabulary")
        scorer = _Scorer(
            Network(
                NetworkShape(**payload["shape"]),
                np.array(payload["weights"], np.float32),
            ),
            Alphabet(pa.array(payload["own_words"]), payload["groups"]),
            np.array(payload["masses"]),
            _most_frequent_words(vocabulary, payload["tokens"], common_words),
        )
        return cls(vocabulary, payload["tokens"], payload["distinct"], scorer)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``base_score`` and ``score`` per row.

        ``score`` is the log10 probability of the whole text under the model; ``base_score`` uses only smoothed
        unigram counts. A null, empty or blank text is a single end token. Duplicate rows and null ids are preserved.
        """
        scorer = share(docs.sparkSession, self._scorer)
        schema = "doc_id long, n_tokens long, log_counts double, log_ratio double, rare array<string>"
        partial = map_slices(
            select_id_and_text(docs),
            lambda batch: scorer.value.partial_scores(batch),
            schema,
            _SLICE_BYTES,
        )
        partial = materialize(
            partial.selectExpr(
                "monotonically_increasing_id() AS row", "*", "size(rare) AS n_rare"
            )
        )
        rare_word_stats = (
            partial.selectExpr("row", "explode(rare) AS word")
            .join(self.vocabulary, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("found"),
                F.sum(F.log10(F.col("count") + SMOOTHING)).alias("log_found"),
            )
        )
        n_unknown = F.col("n_rare") - F.col("found")
        log_counts = (
            F.col("log_counts") + F.col("log_found") + n_unknown * math.log10(SMOOTHING)
        )
        log_total = math.log10(self.tokens + SMOOTHING * (self.distinct + 1))
        return (
            partial.join(rare_word_stats, "row", "left")
            .fillna(0, ["found", "log_found"])
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_tokens") - n_unknown).alias("n_known"),
                (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
                (log_counts + F.col("log_ratio")).alias("score"),
            )
        )
