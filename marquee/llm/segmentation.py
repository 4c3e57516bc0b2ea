"""Sample distinct SentencePiece segmentations by Gumbel top-k search, and decode ids back to text.

Adding Gumbel noise to the log probability of every segmentation and taking the top k yields k samples without
replacement. The noise is sampled top-down: the maximum perturbed score in a set of paths is itself Gumbel-distributed,
with the set's total log probability as its location. This gives an exact bound for A* search (Maddison, Tarlow and
Minka, 2014; Kool, van Hoof and Welling, 2019).
"""

import heapq
import math
import random
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)
from marquee.llm.frames import select_id_and_text
from marquee.llm.piece_lattice import Lattice, PieceVocabulary
from marquee.llm.tasks import map_slices, share
from marquee.llm.vocabularies import read_vocabulary

_DEFAULT_MODEL = "piece_bpe_32k.model"

# A lattice uses about 100 bytes of memory per byte of text.
_SLICE_BYTES = 1 << 19


def _log_complement(log_probability: float) -> float:
    """Compute log(1 - p) from log(p)."""
    return math.log(-math.expm1(log_probability)) if log_probability < 0 else -math.inf


def _log_inclusion(log_probability: float, threshold: float) -> float:
    """Return the log probability that a path's perturbed score exceeds ``threshold``."""
    margin = log_probability - threshold
    return margin if margin < -30 else _log_complement(-math.exp(min(margin, 30)))


@dataclass(order=True, slots=True)
class _PathSet:
    """The unsampled paths that share the first ``step`` edges of a sampled ``path``.

    The shared prefix ends at ``position`` and has log probability ``log_prefix``. If ``options`` is given, the set
    contains the paths that continue with one of those edges. Otherwise, it contains every path with that prefix
    except the sampled one. Sets are ordered by maximum perturbed score, highest first.
    """

    negated_bound: float
    path: int = field(compare=False)
    step: int = field(compare=False)
    position: int = field(compare=False)
    log_prefix: float = field(compare=False)
    options: list[int] | None = field(compare=False)


class _BestFirstSearch:
    """Best-first search over the lattice paths of a single text.

    The best path in a set is an ordinary random walk from the set's branch point. Words are independent, so from
    the next word onward the path reuses ``walks``, which are precomputed for the whole batch, one per sample.
    """

    def __init__(self, lattice: Lattice, walks: list[np.ndarray], text: int, seed: int):
        self._lattice = lattice
        self._walks = walks
        self._random = random.Random(seed)
        self._start, self._end = lattice.text_offsets[text : text + 2].tolist()
        self._agenda: list[_PathSet] = []
        self._log_suffixes: list[np.ndarray] = []
        self.paths: list[np.ndarray] = []

    def run(self) -> list[tuple[float, float]]:
        """Populate ``paths`` and return each path's log probability and log inclusion probability."""
        self._complete(self._gumbel(0), [], 0, self._start, self._start, 0)
        while self._agenda and len(self.paths) < len(self._walks):
            best_set = heapq.heappop(self._agenda)
            if best_set.options:
                self._branch_off(best_set)
            else:
                self._split(best_set)
        threshold = -self._agenda[0].negated_bound if self._agenda else -math.inf
        return [
            (suffixes[0], _log_inclusion(suffixes[0], threshold))
            for suffixes in self._log_suffixes
        ]

    def _gumbel(self, location: float, upper_bound: float = math.inf) -> float:
        """Sample from a Gumbel distribution truncated at ``upper_bound``."""
        untruncated = location - math.log(self._random.expovariate(1) or math.ulp(0))
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )

    def _log_mass(self, edges: list[int]) -> float:
        return float(np.logaddexp.reduce(self._lattice.log_probability[edges]))

    def _pick(self, edges: list[int] | range) -> int:
        return max(
            edges,
            key=lambda edge: self._gumbel(self._lattice.log_probability.item(edge)),
        )

    def _offer(self, bound: float, *path_set_fields) -> None:
        if bound > -math.inf:
            heapq.heappush(self._agenda, _PathSet(-bound, *path_set_fields))

    def _split(self, parent: _PathSet) -> None:
        """Split a set into paths that diverge from the sampled path at this step and paths that diverge later."""
        lattice = self._lattice
        bound = -parent.negated_bound
        chosen = self.paths[parent.path].item(parent.step)
        node = lattice.first.searchsorted(chosen, "right") - 1
        alternatives = [
            edge
            for edge in range(lattice.first[node], lattice.first[node + 1])
            if edge != chosen
        ]
        log_prefix = parent.log_prefix + lattice.log_probability.item(chosen)
        log_mass_now = parent.log_prefix + self._log_mass(alternatives)
        log_mass_later = log_prefix + _log_complement(
            self._log_suffixes[parent.path][parent.step + 1]
        )
        if log_mass_now == log_mass_later == -math.inf:
            return
        if self._gumbel(log_mass_now) > self._gumbel(log_mass_later):
            max_now = bound
            max_later = self._gumbel(log_mass_later, bound)
        else:
            max_now = self._gumbel(log_mass_now, bound)
            max_later = bound
        self._offer(
            max_now,
            parent.path,
            parent.step,
            parent.position,
            parent.log_prefix,
            alternatives,
        )
        self._offer(
            max_later,
            parent.path,
            parent.step + 1,
            parent.position + lattice.length.item(chosen),
            log_prefix,
            None,
        )

    def _branch_off(self, branch: _PathSet) -> None:
        """Sample the best path from a set with ``options`` and requeue the remaining paths."""
        lattice = self._lattice
        bound = -branch.negated_bound
        edges = [self._pick(branch.options)]
        others = [edge for edge in branch.options if edge != edges[0]]
        log_mass = branch.log_prefix + self._log_mass(others)
        self._offer(
            self._gumbel(log_mass, bound),
            branch.path,
            branch.step,
            branch.position,
            branch.log_prefix,
            others,
        )
        while (node := lattice.target[edges[-1]]) >= lattice.ends:
            edges.append(
                self._pick(range(lattice.first[node], lattice.first[node + 1]))
            )
        lengths = lattice.length[edges].tolist()
        self._complete(
            bound,
            [self.paths[branch.path][: branch.step], edges],
            branch.step + 1,
            branch.position + lengths[0],
            branch.position + sum(lengths),
            branch.log_prefix + lattice.log_probability.item(edges[0]),
        )

    def _complete(
        self,
        bound: float,
        head: list,
        step: int,
        position: int,
        next_word: int,
        log_prefix: float,
    ) -> None:
        """Extend ``head`` with a random walk and record the path. Its first ``step`` edges are a fixed prefix."""
        walk = self._walks[len(self.paths)][next_word : self._end]
        path = np.concatenate([*head, walk.compress(walk >= 0)], dtype=np.intp)
        log_suffixes = np.zeros(len(path) + 1)
        self._lattice.log_probability.take(path)[::-1].cumsum(out=log_suffixes[-2::-1])
        log_remaining_mass = log_prefix + _log_complement(log_suffixes[step])
        self._offer(
            self._gumbel(log_remaining_mass, bound),
            len(self.paths),
            step,
            position,
            log_prefix,
            None,
        )
        self.paths.append(path)
        self._log_suffixes.append(log_suffixes)


def sample_batch(
    vocabulary: PieceVocabulary, texts: pa.Array, seeds: np.ndarray, samples: int
) -> pa.RecordBatch:
    """Sample segmentations for a batch of texts.

    The ``row`` column holds the index of each sample's source text. ``seeds`` are unsigned 64-bit integers.
    """
    lattice = Lattice(vocabulary, texts)
    walks = [
        lattice.random_walks(mix64(mix64(seeds) + np.uint64(rank)))
        for rank in range(1, samples + 1)
    ]
    paths, scores, counts = [], [], []
    for text_index, seed in enumerate(seeds.tolist()):
        search = _BestFirstSearch(lattice, walks, text_index, seed)
        scores += search.run()
        paths += search.paths
        counts.append(len(search.paths))
    log_probabilities, log_inclusions = np.array(scores).T
    ids = to_list_array(
        lattice.piece[np.concatenate(paths)],
        lengths_to_offsets(np.array(list(map(len, paths)))),
    )
    return pa.record_batch(
        [
            segment_ids(counts),
            segment_positions(counts) + 1,
            ids,
            log_probabilities,
            log_inclusions,
        ],
        names=["row", "rank", "ids", "log_probability", "inclusion_score"],
    )


def sample_segmentations(
    docs: DataFrame,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
    model_path: str | None = None,
) -> DataFrame:
    """Draw ``samples`` distinct segmentations of each row's full text, without replacement.

    Returns ``doc_id``, the sample's 1-based ``rank``, the piece ``ids``, ``n_pieces``, the segmentation's
    ``log_probability`` (natural log), its ``inclusion_score`` (the log probability of being sampled, used in inverse
    probability weighting for unbiased estimates), and ``round_trip`` (whether decoding reproduces the text).
    A lower ``alpha`` gives more varied segmentations.

    Sampling is deterministic given ``seed``, ``doc_id`` and the text, so results are stable across retries,
    repartitioning and duplicate rows. A null id is treated like any other key. A text with fewer than ``samples``
    segmentations returns all of them, with inclusion scores of 0. A null or empty text returns one empty segmentation.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")
    vocabulary = share(
        docs.sparkSession,
        PieceVocabulary(read_vocabulary(model_path, _DEFAULT_MODEL), alpha),
    )

    def sample_slice(batch: pa.RecordBatch) -> list:
        sampled = sample_batch(
            vocabulary.value,
            batch["text"],
            batch["seed"].to_numpy().view(np.uint64),
            samples,
        )
        source_rows = batch.take(sampled["row"])
        ids = sampled["ids"]
        round_trip = pc.equal(vocabulary.value.decode(ids), source_rows["text"])
        scores = [sampled["log_probability"], sampled["inclusion_score"]]
        return [
            source_rows["doc_id"],
            sampled["rank"],
            ids,
            ids.value_lengths(),
            *scores,
            round_trip,
        ]

    seeded_df = select_id_and_text(docs).withColumn(
        "seed", F.xxhash64(F.lit(seed).cast("long"), "doc_id")
    )
    schema = """doc_id long, rank int, ids array<int>, n_pieces int, log_probability double, inclusion_score double,
                round_trip boolean"""
    return map_slices(seeded_df, sample_slice, schema, _SLICE_BYTES)


def decode_piece_ids(
    spark: SparkSession, ids: Column, model_path: str | None = None
) -> Column:
    """Decode a column of piece id arrays to text.

    A null array returns null. Control pieces are skipped, null and out-of-vocabulary ids decode to the unknown
    piece, and invalid UTF-8 bytes decode to the replacement character.
    """
    vocabulary = share(
        spark, PieceVocabulary(read_vocabulary(model_path, _DEFAULT_MODEL))
    )

    @F.arrow_udf("string")
    def decode(piece_ids: pa.Array) -> pa.Array:
        return vocabulary.value.decode(piece_ids)

    return decode(ids)
