"""Detect licences in documents: find candidates with winnowed fingerprints and score them with banded alignment."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from marquee.llm.arrays import lengths_to_offsets, segment_ids, runs
from marquee.llm.frames import select_id_and_text
from marquee.llm.license_texts import TEMPLATES, Template
from marquee.llm.tasks import map_slices, share
from marquee.llm.words import HashIndex, Words

_MATCH, _MISMATCH, _GAP = 2, -1, -1

# Shorter templates must match exactly, because any word could be the licence name or version.
_FUZZY_MATCH_MIN_WORDS = 16


class Alignment(NamedTuple):
    """An aligned word span ``[start, end)`` of a text, in which ``matched`` words match the template."""

    score: int
    matched: int
    start: int
    end: int


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the positions of the rightmost minimum hash in each window (Schleimer, Wilkerson and Aiken, 2003)."""
    windows = sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template: np.ndarray, words: np.ndarray, diagonal: int, band: int
) -> Alignment:
    """Return the best local alignment (Smith-Waterman) with template word i within ``band`` of word diagonal + i."""
    band_start, width = diagonal - band, 2 * band + 1
    positions = np.arange(band_start, band_start + len(template) + width - 1)
    band_words = np.where(
        (positions >= 0) & (positions < len(words)),
        words.take(positions, mode="clip"),
        0,
    )
    is_match = sliding_window_view(band_words, width) == template[:, None]
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_scores = _GAP * np.arange(width)
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    for row, row_match_scores in enumerate(match_scores):
        candidate_scores = np.maximum(
            np.maximum(scores[row, :-1] + row_match_scores, scores[row, 1:] + _GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(candidate_scores - gap_scores) + gap_scores
        )

    row, column = map(int, np.unravel_index(scores.argmax(), scores.shape))
    best_score = int(scores[row, column])
    n_matched = 0
    end = band_start + row + column
    while scores[row, column]:
        if (
            scores[row, column]
            == scores[row - 1, column] + match_scores[row - 1, column]
        ):
            row -= 1
            n_matched += bool(is_match[row, column])
        elif scores[row, column] == scores[row - 1, column + 1] + _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(best_score, n_matched, band_start + row + column, end)


class LicenseIndex:
    """An inverted index from winnowed word n-grams to their positions in the templates.

    Every n-gram of a document is looked up, so any run of ``gram + window - 1`` consecutive words shared with a
    template produces a hit.
    """

    def __init__(
        self,
        templates: Sequence[Template],
        min_coverage: float,
        gram: int,
        window: int,
        band: int,
    ):
        self.templates = templates
        self._gram = gram
        self._band = band
        self._words = Words.of(
            pa.array([template.text for template in templates], pa.string())
        )
        if not templates or self._words.counts.min() < gram:
            raise ValueError(f"templates are needed, each of {gram} words or more")
        ngrams, ngram_counts = self._words.shingles(gram)
        ngrams = np.split(ngrams, lengths_to_offsets(ngram_counts)[1:-1])
        positions = [winnow(hashes, window) for hashes in ngrams]
        fingerprints = np.concatenate(
            [hashes[indices] for hashes, indices in zip(ngrams, positions)]
        )
        order = np.argsort(fingerprints)
        fingerprint_counts = np.array(list(map(len, positions)))
        self._index = HashIndex(fingerprints[order])
        self._template = segment_ids(fingerprint_counts)[order]
        self._place = np.concatenate(positions)[order]
        self._needed = [
            (
                math.ceil(min_coverage * size - 1e-9)
                if size >= _FUZZY_MATCH_MIN_WORDS
                else size
            )
            for size in self._words.counts
        ]
        # A missing word invalidates up to `gram` n-grams. Require a quarter of the fingerprints expected to remain.
        self._least_hits = (
            fingerprint_counts * max(1 - gram * (1 - min_coverage), 0) / 4
        )

    def _alignments(
        self,
        template_id: int,
        words: np.ndarray,
        hits: np.ndarray,
        template_positions: np.ndarray,
    ) -> Iterator[Alignment]:
        """Align a template along each diagonal with hits, by descending hit count, matching each word at most once."""
        order = np.argsort(hits - template_positions, kind="stable")
        hits, diagonals = hits[order], (hits - template_positions)[order]
        starts, lengths = runs(diagonals)
        template_words = self._words.of_text(template_id)
        words = words.copy()
        band = self._band if len(template_words) >= _FUZZY_MATCH_MIN_WORDS else 0
        for run in np.argsort(-lengths, kind="stable"):
            diagonal = int(diagonals[starts[run]])
            diagonal_hits = hits[starts[run] : starts[run] + lengths[run]]
            low, high = diagonals.searchsorted([diagonal - band, diagonal + band + 1])
            while (
                high - low >= self._least_hits[template_id]
                and words[diagonal_hits].any()
            ):
                alignment = align(template_words, words, diagonal, band)
                if not alignment.matched:
                    break
                words[alignment.start : alignment.end] = 0
                if alignment.matched >= self._needed[template_id]:
                    yield alignment

    def _matches(
        self, words: np.ndarray, hits: np.ndarray, entries: np.ndarray
    ) -> Iterator[tuple[int, Alignment]]:
        """Yield the template matches in one text, resolving overlaps by score, then coverage, then template order."""
        template_ids = self._template[entries]
        sizes = self._words.counts
        hit_counts = np.bincount(template_ids, minlength=len(sizes))
        candidates = [
            (template_id, alignment)
            for template_id in np.flatnonzero(
                (hit_counts > 0) & (hit_counts >= self._least_hits)
            )
            for mask in [template_ids == template_id]
            for alignment in self._alignments(
                template_id, words, hits[mask], self._place[entries[mask]]
            )
        ]
        is_covered = np.zeros(len(words), bool)
        for template_id, alignment in sorted(
            candidates, key=lambda c: (-c[1].score, -c[1].matched / sizes[c[0]])
        ):
            if not is_covered[alignment.start : alignment.end].any():
                is_covered[alignment.start : alignment.end] = True
                yield template_id, alignment

    def scan(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield ``(row, license, form, start, end, matched_words, template_words)`` for each match."""
        words = Words.of(texts)
        ngrams, ngram_counts = words.shingles(self._gram)
        offsets, (hits, entries) = lengths_to_offsets(
            ngram_counts
        ), self._index.matches(ngrams)
        hit_offsets = hits.searchsorted(offsets)
        for row in np.flatnonzero(np.diff(hit_offsets)):
            hit_slice = slice(hit_offsets[row], hit_offsets[row + 1])
            if matches := list(
                self._matches(
                    words.of_text(row),
                    hits[hit_slice] - offsets[row],
                    entries[hit_slice],
                )
            ):
                starts, ends = words.code_points(row)
                for template_id, alignment in matches:
                    span = starts[alignment.start], ends[alignment.end - 1]
                    yield row, *self.templates[template_id][
                        :2
                    ], *span, alignment.matched, self._words.counts[template_id]


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    gram: int = 3,
    window: int = 4,
    band: int = 32,
) -> DataFrame:
    """Return one row for each document span that matches a licence template.

    The columns are ``doc_id``, the template's ``license`` and ``form``, ``start`` and ``end`` (exclusive) in code
    points, ``matched_words``, ``template_words``, and their ratio, ``coverage``. Coverage is at least
    ``min_coverage``; templates under 16 words must match exactly. Word substitutions, insertions and deletions are
    allowed while the text stays within ``band`` words of the template. Case, punctuation and layout are ignored.

    Where matches overlap, the best alignment is reported; ties go to the higher coverage, then the earlier
    template. Null, empty and unlicensed texts produce no rows. Null ids and duplicate rows are preserved.
    """
    index = share(
        docs.sparkSession, LicenseIndex(templates, min_coverage, gram, window, band)
    )

    def scan_batch(batch: pa.RecordBatch) -> list:
        rows, *columns = list(zip(*index.value.scan(batch["text"]))) or [()] * 7
        return [batch["doc_id"].take(pa.array(rows, pa.int64())), *map(list, columns)]

    schema = "doc_id long, license string, form string, start long, end long, matched_words int, template_words int"
    return map_slices(select_id_and_text(docs), scan_batch, schema).selectExpr(
        "*", "matched_words / template_words AS coverage"
    )
