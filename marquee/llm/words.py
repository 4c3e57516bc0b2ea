"""Hash the words and word shingles of a batch of texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    mix64,
    lengths_to_offsets,
    segment_positions,
    with_trailing_space,
)

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Unicode blocks of whitespace, punctuation and symbols (U+0080-00BF, U+2000-2BFF and U+3000-303F), each given as
# (UTF-8 lead byte, maximum second byte, encoded length).
_SEPARATOR_BLOCKS = ((0xC2, 0xBF, 2), (0xE2, 0xAF, 3), (0xE3, 0x80, 3))


def _word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer(bytearray(data).translate(_IS_WORD_BYTE), bool)
    for lead_byte, max_second_byte, length in _SEPARATOR_BLOCKS:
        positions = np.flatnonzero(data == lead_byte)
        in_word[
            positions[data[positions + 1] <= max_second_byte, None] + np.arange(length)
        ] = False
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    return boundaries[0::2].copy(), boundaries[1::2].copy()


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window starting at each position as a little-endian uint64."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span, processing eight bytes at a time."""
    windows = _uint64_windows(data)
    hashes = mix64(windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, num_extra_chunks)
    chunk_offsets = 8 * (segment_positions(num_extra_chunks) + 1)
    chunks = (
        windows[starts[span_indices] + chunk_offsets]
        & _PREFIX_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks + GOLDEN_GAMMA * chunk_offsets.view(np.uint64)),
        lengths_to_offsets(num_extra_chunks)[:-1],
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """Lowercased words from a batch of texts, in flat arrays. Whitespace, punctuation and symbols are delimiters."""

    hashes: np.ndarray
    offsets: np.ndarray
    _data: np.ndarray
    _text_starts: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Text i maps to ``hashes[offsets[i]:offsets[i + 1]]``; null texts have no words."""
        data, text_offsets = to_byte_buffer(with_trailing_space(pc.utf8_lower(texts)))
        starts, ends = _word_bounds(data)
        return cls(
            _hash_spans(data, starts, ends - starts),
            starts.searchsorted(text_offsets),
            data,
            text_offsets,
            starts,
            ends,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def of_text(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def code_points(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets, in code points, of each word in one text."""
        byte_start, byte_end = self._text_starts[text_index : text_index + 2]
        char_offsets = lengths_to_offsets(
            self._data[byte_start:byte_end] & 0xC0 != 0x80
        )
        word_span = slice(*self.offsets[text_index : text_index + 2])
        return (
            char_offsets[self._starts[word_span] - byte_start],
            char_offsets[self._ends[word_span] - byte_start],
        )

    def stems(
        self, prefix_lengths: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each prefix length (up to 8 bytes), yield the indices and prefix hashes of words at least that long."""
        prefixes = _uint64_windows(self._data)[self._starts]
        lengths = self._ends - self._starts
        for prefix_length in prefix_lengths:
            word_indices = np.flatnonzero(lengths >= prefix_length)
            yield word_indices, mix64(
                ~(prefixes[word_indices] & _PREFIX_MASKS[prefix_length])
            )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, in order, and the shingle count per text.

        A text shorter than ``width`` produces a single shingle of all its words. A text with no words produces none.
        """
        counts = self.counts
        pad_offsets = (width - 1) * np.arange(len(counts) + 1)
        padded = np.zeros(len(self.hashes) + pad_offsets[-1] + width, np.uint64)
        padded[np.arange(len(self.hashes)) + np.repeat(pad_offsets[:-1], counts)] = (
            self.hashes
        )
        rolling_hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        num_shingles = np.maximum(counts - width + 1, counts > 0)
        return (
            mix64(
                rolling_hashes[
                    np.repeat((self.offsets + pad_offsets)[:-1], num_shingles)
                    + segment_positions(num_shingles)
                ]
            ),
            num_shingles,
        )


class HashIndex:
    """Lookup index over sorted hashes. A bitmap prefilter on the low bits skips the binary search for most misses."""

    _LOW_BITS = (1 << 20) - 1

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        self._maybe = np.zeros(self._LOW_BITS + 1, bool)
        self._maybe[sorted_hashes.view(np.int64) & self._LOW_BITS] = True

    def matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in ``hashes`` (ascending) and the position in the index for every matching pair."""
        candidates = np.flatnonzero(self._maybe[hashes.view(np.int64) & self._LOW_BITS])
        match_starts = self.hashes.searchsorted(hashes[candidates])
        num_matches = (
            self.hashes.searchsorted(hashes[candidates], "right") - match_starts
        )
        return np.repeat(candidates, num_matches), np.repeat(
            match_starts, num_matches
        ) + segment_positions(num_matches)
