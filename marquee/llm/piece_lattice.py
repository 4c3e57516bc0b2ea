"""SentencePiece vocabulary and segmentation lattice for a batch of texts."""

import functools
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from marquee.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
)

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_LOSSLESS_PROBE = "  A\tb\nﬁ \U000e0041 "


class PieceVocabulary:
    """Vocabulary of a lossless SentencePiece model, with byte fallback and no text normalisation.

    Unigram scores are already log probabilities. BPE models provide only ranks, which are converted to log
    probabilities using Zipf's law. Both are scaled by ``alpha``; at 0, all segmentations are equally likely.
    """

    def __init__(self, model: bytes, alpha: float = 1.0):
        processor = SentencePieceProcessor(model_proto=model)
        if processor.decode(processor.encode(_LOSSLESS_PROBE)) != _LOSSLESS_PROBE:
            raise ValueError(
                "the SentencePiece model must have byte fallback and must not normalise text"
            )
        ids = range(processor.get_piece_size())
        self.unknown = processor.unk_id()
        self.prefix = (
            " "
            if processor.encode("a", out_type=str)[0].startswith(_SPACE_MARK)
            else ""
        )
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.spellings = [
            processor.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in ids
        ]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        self._ordinary = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        for piece in filter(processor.is_control, ids):
            self.spellings[piece] = b""
        for byte, piece in enumerate(self.byte_ids):
            self.spellings[piece] = bytes([byte])
        self.spellings[self.unknown] = _UNKNOWN_SURFACE.encode()

        scores = np.array([processor.get_score(piece) for piece in self._ordinary])
        if (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf / zipf.sum())
        self.scores = np.full(len(ids), alpha * scores.min())
        self.scores[self._ordinary] = alpha * scores

    @functools.cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The transition table by state and byte (0 is dead, 1 is the root), and each state's piece id or -1."""
        pieces = {self.spellings[piece] for piece in self._ordinary}
        prefixes = {
            surface[:length] for surface in pieces for length in range(len(surface))
        }
        # Leaf states come last so that their rows are never written and use no physical memory.
        states = {
            prefix: state
            for state, prefix in enumerate(
                [*sorted(prefixes), *sorted(pieces - prefixes)], 1
            )
        }
        transitions = np.zeros((len(states) + 1, 256), np.min_scalar_type(len(states)))
        for prefix, state in states.items():
            if prefix:
                transitions[states[prefix[:-1]], prefix[-1]] = state
        state_to_piece = np.full(len(states) + 1, -1, np.int32)
        state_to_piece[[states[self.spellings[piece]] for piece in self._ordinary]] = (
            self._ordinary
        )
        return transitions, state_to_piece

    @functools.cached_property
    def parted(self) -> np.ndarray:
        """A mask indexed by 256 * a + b, true if every segmentation splits between adjacent bytes a and b."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in self._ordinary for pair in pairwise(self.spellings[piece])
        }:
            is_boundary[first, second] = False
        return is_boundary.ravel()

    @functools.cached_property
    def _spelling_table(self) -> pa.Array:
        return pa.array(self.spellings, pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Null lists stay null; null or out-of-range ids map to the unknown piece."""
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids >= len(self.spellings)), self.unknown, flat_ids
        )
        data, offsets = to_byte_buffer(self._spelling_table.take(flat_ids))
        joined = to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        texts = [
            raw.decode(errors="replace").removeprefix(self.prefix)
            for raw in joined.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )


class Lattice:
    """All segmentations of a text batch, each with probability proportional to the product of its piece weights.

    Texts are split into words at boundaries that no piece can cross, and the words are deduplicated. A node is a
    (word, remaining bytes) pair. Nodes are ordered by remaining bytes, so ids below ``ends`` are terminal nodes.
    A node's outgoing edges run from ``first[node]`` up to ``first[node + 1]``, longest first. Each edge has a
    ``piece``, a ``length`` in bytes, a ``target`` node and a ``log_probability`` conditional on its source node.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: pa.Array):
        prefixed = pc.binary_join_element_wise(
            vocabulary.prefix, texts.cast(pa.string()), ""
        )
        data, self.text_offsets = to_byte_buffer(
            pc.if_else(pc.equal(texts, ""), "", prefixed)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = vocabulary.parted[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[self.text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        word_bytes, word_offsets = to_byte_buffer(words.dictionary)

        lengths = np.diff(word_offsets)
        order = np.argsort(-lengths)
        level_sizes = (-lengths[order]).searchsorted(
            -np.arange(lengths.max(initial=0) + 1), "right"
        )
        level_offsets = lengths_to_offsets(level_sizes)
        remaining = segment_ids(level_sizes)
        rank = segment_positions(level_sizes)
        self.ends = len(lengths)
        self._word_starts = boundaries[:-1]
        self._word_nodes = (level_offsets[lengths] + np.argsort(order))[
            words.indices.to_numpy()
        ]

        source = self._find_edges(
            vocabulary, word_bytes, word_offsets[1:][order][rank] - remaining, remaining
        )
        self.target = level_offsets[remaining[source] - self.length] + rank[source]
        self._weigh_edges(vocabulary.scores[self.piece], source, level_offsets)

    def _find_edges(
        self,
        vocabulary: PieceVocabulary,
        word_bytes: np.ndarray,
        positions: np.ndarray,
        remaining: np.ndarray,
    ) -> np.ndarray:
        """Build the edges by traversing the trie from all nodes at once, and return each edge's source node."""
        transitions, state_to_piece = vocabulary.trie
        nodes = np.arange(self.ends, len(remaining))
        starts = positions[self.ends :]
        bytes_left = remaining[self.ends :]
        state = np.ones(len(nodes), np.int64)
        matches = []
        out_degree = np.zeros(len(remaining), np.int64)
        while len(nodes):
            byte = word_bytes[starts + len(matches)]
            state = transitions.ravel()[state << 8 | byte].astype(np.int64)
            piece = state_to_piece[state]
            if not matches:
                fallback = np.flatnonzero(piece < 0)
                fallback = fallback[
                    ~_is_multibyte_piece_start(vocabulary, word_bytes, starts[fallback])
                ]
                piece[fallback] = vocabulary.byte_ids[byte[fallback]]
            hits = np.flatnonzero(piece >= 0)
            matches.append((nodes[hits], piece[hits]))
            out_degree[matches[-1][0]] += 1
            active = np.flatnonzero((state > 0) & (bytes_left > len(matches)))
            nodes = nodes[active]
            starts = starts[active]
            bytes_left = bytes_left[active]
            state = state[active]
        self.first = lengths_to_offsets(out_degree)
        self.piece, self.length = np.empty(self.first[-1], np.int32), np.empty(
            self.first[-1], np.int16
        )
        write_offsets = self.first[1:].copy()
        for length, (nodes, piece) in enumerate(matches, 1):
            edges = write_offsets[nodes] - 1
            write_offsets[nodes], self.piece[edges], self.length[edges] = (
                edges,
                piece,
                length,
            )
        return segment_ids(out_degree)

    def _weigh_edges(
        self, scores: np.ndarray, source: np.ndarray, level_offsets: np.ndarray
    ) -> None:
        """Compute edge probabilities with the backward algorithm, summing over all paths to the end of the word."""
        log_backward = np.zeros(level_offsets[-1])
        for low, high in pairwise(level_offsets[1:].tolist()):
            edges = slice(self.first[low], self.first[high])
            starts = self.first[low:high] - self.first[low]
            node = source[edges] - low
            edge_scores = scores[edges]
            edge_scores += log_backward[self.target[edges]]
            max_scores = edge_scores[starts]
            np.maximum.at(max_scores, node, edge_scores)
            edge_scores -= max_scores[node]
            log_norm = np.log(np.bincount(node, np.exp(edge_scores)))
            edge_scores -= log_norm[node]
            log_backward[low:high] = max_scores + log_norm
        self.log_probability = scores
        self._chance = np.exp(scores).astype(np.float32)
        self._chance[self.first[self.ends + 1 :] - 1] = np.inf

    def random_walks(self, seeds: np.ndarray) -> np.ndarray:
        """Sample one segmentation per text, returning the edge that starts at each byte offset, or -1.

        Each draw depends only on the text's seed and the offset within it, not on the rest of the batch.
        """
        sampled_edges = np.full(self.text_offsets[-1], -1, np.int32)
        base_seeds = seeds - GOLDEN_GAMMA * self.text_offsets[:-1].view(np.uint64)
        word_seeds = np.repeat(
            base_seeds, np.diff(self._word_starts.searchsorted(self.text_offsets))
        )
        node, pos = self._word_nodes, self._word_starts
        while len(node):
            edge = self.first[node]
            draws = (
                mix64(word_seeds + GOLDEN_GAMMA * pos.view(np.uint64)) >> 40
            ).astype(np.int32).astype(np.float32) / 2**24
            draws -= self._chance[edge]
            pending = np.flatnonzero(draws >= 0)
            draws = draws[pending]
            while len(pending):
                edge[pending] = next_edge = edge[pending] + 1
                draws -= self._chance[next_edge]
                still_pending = np.flatnonzero(draws >= 0)
                pending = pending[still_pending]
                draws = draws[still_pending]
            sampled_edges[pos] = edge
            node = self.target[edge]
            active = np.flatnonzero(node >= self.ends)
            node = node[active]
            pos = pos[active] + self.length[edge[active]]
            word_seeds = word_seeds[active]
        return sampled_edges


def _is_multibyte_piece_start(
    vocabulary: PieceVocabulary, word_bytes: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return whether each position starts a multibyte character that is itself a vocabulary piece."""
    transitions, state_to_piece = vocabulary.trie
    char_lengths = np.digitize(word_bytes[positions], (0, 0xC0, 0xE0, 0xF0))
    state = np.ones(len(positions), np.int64)
    for offset in range(4):
        active = np.flatnonzero(char_lengths > offset)
        state[active] = transitions[
            state[active], word_bytes[positions[active] + offset]
        ]
    return state_to_piece[state] >= 0
