import random
from collections import Counter
from fractions import Fraction

import pytest

from basketloom.llm import distribution, line_sets, similar_lines
from basketloom.llm.similar_lines import remove_similar_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_multiset,
    apply_random_edits,
    make_edge_case_corpus,
    random_words,
)


def run_line_dedup(spark, rows, threshold=0.8):
    result = remove_similar_lines(make_documents_df(spark, rows), threshold)
    return collect_multiset(result, "doc.doc_id", "n_lines", "n_removed", "doc.text")


def make_borderline_lines() -> list[tuple]:
    """Build short lines from a small vocabulary and long lines sized around the bitmap widths."""
    rng = random.Random(1)
    vocabulary = random_words(rng, 14)
    lines = [" ".join(rng.sample(vocabulary, rng.randint(1, 11))) for _ in range(300)]
    for size in (130, 520, 3000):
        words = [f"w{size}-{n}" for n in range(size)]
        for _ in range(10):
            lines.append(
                " ".join(
                    apply_random_edits(rng, words, size // 25)[
                        rng.randrange(size // 6) :
                    ]
                )
            )
    rng.shuffle(lines)
    return [
        (2 * 10**12 + i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)
    ]


@pytest.mark.parametrize(
    ("threshold", "small_bounds"), [(0.8, False), (0.8, True), (0.5, True)]
)
def test_line_dedup_matches_brute_force(spark, monkeypatch, threshold, small_bounds):
    if small_bounds:
        monkeypatch.setattr(similar_lines, "LIST_PIECE", 4)
        monkeypatch.setattr(line_sets, "PAIRS_AT_ONCE", 64)
        monkeypatch.setattr(similar_lines, "FIRST_TRIALS", 1)
        monkeypatch.setattr(similar_lines, "SECOND_TRIALS", 2)
        monkeypatch.setattr(distribution, "BROADCAST_KEYS", 0)
        monkeypatch.setattr(distribution, "ROWS_PER_SALT", 2)
    rows = make_edge_case_corpus() + make_borderline_lines()
    expected = Counter(
        brute_force.without_similar_lines(rows, Fraction(str(threshold)))
    )
    assert run_line_dedup(spark, rows, threshold) == expected


def test_compares_against_original_lines_with_inclusive_threshold(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "A b c d e\nkeep"),
        (3, "b c d e"),
        (None, "keep"),
    ]
    assert run_line_dedup(spark, rows) == Counter(
        [
            *[(1, 1, 0, "a b c d")] * 2,
            (2, 2, 1, "keep"),
            (3, 1, 1, ""),
            (None, 1, 1, ""),
        ]
    )


def test_empty_input_preserves_schema(spark):
    docs = make_documents_df(spark, [])
    result = remove_similar_lines(docs).select("doc.*")
    assert result.dtypes == docs.dtypes and result.isEmpty()
