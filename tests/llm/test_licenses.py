"""Tests for matching exact, edited and repeated license templates, including spans and optimal alignment."""

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import queries
from marquee.llm.license_texts import TEMPLATES, Template
from marquee.llm.licenses import LicenseIndex, align, find_license_matches, winnow
from tests.llm.corpus import (
    documents,
    edited,
    edge_case_rows,
    generate_text,
    shingles_of,
    read_supplied_rows,
)
from tests.support import assert_rows

MIT = TEMPLATES[0].text


@pytest.fixture(scope="module")
def scan():
    index = LicenseIndex(TEMPLATES, min_coverage=0.8, gram=3, window=4, band=32)
    return lambda text: sorted(
        (match[1:] for match in index.scan(pa.array([text]))),
        key=lambda match: match[2],
    )


def full_alignment_score(template, words) -> int:
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for row, template_word in enumerate(template, 1):
        for column, word in enumerate(words, 1):
            diagonal_score = scores[row - 1, column - 1] + (
                2 if template_word == word else -1
            )
            scores[row, column] = max(
                0,
                diagonal_score,
                scores[row - 1, column] - 1,
                scores[row, column - 1] - 1,
            )
    return scores.max()


@pytest.mark.parametrize("seed", range(20))
def test_wide_band_alignment_matches_unbanded_optimum(seed):
    template, words = (
        np.random.default_rng([seed, size]).integers(1, 5, size).astype(np.uint64)
        for size in (12, 25)
    )
    alignment = align(template, words, diagonal=5, band=30)
    assert alignment.score == full_alignment_score(template, words)
    assert alignment.score == full_alignment_score(
        template, words[alignment.start : alignment.end]
    )


def test_winnowing_picks_the_rightmost_minimum_of_every_window():
    hashes = np.array(
        [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    )
    assert winnow(hashes, 4).tolist() == [3, 6, 8, 11, 15]
    assert winnow(hashes[:2], 4).tolist() == [1]


@pytest.mark.parametrize(
    "template", TEMPLATES, ids=lambda template: f"{template.license}-{template.form}"
)
def test_exact_template_is_preferred_over_similar_templates(scan, template):
    prefix = f"Größe 語 {generate_text(1, 40)}\n"
    ((name, form, start, end, matched_words, total_words),) = scan(
        f"{prefix}{template.text}\n{generate_text(2, 40)}"
    )
    assert (name, form, matched_words) == (template.license, template.form, total_words)
    assert (start, end) == (len(prefix), len(prefix) + len(template.text.rstrip("./")))


def test_edits_reduce_coverage_and_low_coverage_does_not_match(scan):
    ((*_, total_words, _),) = scan(MIT)
    words = edited(MIT, 20, 60, 61).split()
    reworded = "\n# ".join(
        [*words[:40], generate_text(3, 12), *words[40:90], *words[95:]]
    ).upper()
    assert scan(reworded) == [
        ("MIT", "text", 0, len(reworded) - 1, total_words - 8, total_words)
    ]
    assert scan(edited(MIT, *range(3, 160, 6)))[0][0] == "MIT"
    assert (
        scan(MIT[: len(MIT) // 2])
        == scan("the GNU General Public License, version 1")
        == []
    )


def test_repeated_matches_are_reported_separately(scan):
    assert [match[2] for match in scan("All rights reserved. " * 300)] == list(
        range(0, 6300, 21)
    )
    assert [match[2] for match in scan(f"{MIT} {MIT}")] == [0, len(MIT) + 1]


def test_edge_case_rows_and_custom_templates(spark):
    custom_templates = [Template("House", "mention", "for staff eyes only")]
    long_text = generate_text(5, 30_000)
    rows = [
        *edge_case_rows(),
        (None, "For staff eyes only"),
        *[(9, f"{long_text} for STAFF eyes, only!")] * 2,
    ]
    rows += [(10, "for staff"), (11, "eyes only")]
    trailing_match = (
        9,
        "House",
        "mention",
        len(long_text) + 1,
        len(long_text) + 21,
        4,
        4,
        1.0,
    )
    expected = [
        (None, "House", "mention", 0, 19, 4, 4, 1.0),
        trailing_match,
        trailing_match,
    ]
    assert_rows(
        find_license_matches(documents(spark, rows, 1), custom_templates), expected
    )
    assert_rows(find_license_matches(documents(spark, [])), [])
    with pytest.raises(ValueError, match="3 words"):
        find_license_matches(
            documents(spark, []), [Template("Short", "mention", "two words")]
        )


def test_query_finds_every_license_notice(spark, supplied_dir):
    notices = {
        "MIT": "under the MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    texts = dict(read_supplied_rows(supplied_dir, "documents", "doc_id", "text"))
    matches = queries.license_spans(spark, supplied_dir).collect()
    verbatim = {
        (doc_id, name)
        for doc_id, text in texts.items()
        for name, notice in notices.items()
        if notice in text
    }
    assert verbatim and verbatim <= {(row.doc_id, row.license) for row in matches}
    for row in matches:
        assert shingles_of(texts[row.doc_id][row.start : row.end]) == shingles_of(
            notices[row.license]
        )
