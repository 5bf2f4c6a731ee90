from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketloom.llm import anchors, queries, queries_sql, suffix_pieces
from basketloom.llm.repeated_phrases import remove_repeated_phrases
from basketloom.llm.suffix_ranks import doubling_rounds, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_multiset,
    make_edge_case_corpus,
    read_sample_corpus,
    query_multiset,
)


def run_phrase_dedup(spark, rows, window):
    result = remove_repeated_phrases(make_documents_df(spark, rows), window)
    return collect_multiset(result, "doc_id", "n_words", "n_removed", "text")


def run_byte_dedup(spark, rows, *args):
    result = remove_repeated_bytes(make_documents_df(spark, rows), *args)
    return collect_multiset(
        result, "doc_id", "n_bytes", "n_removed", F.size("spans"), "kept"
    )


@pytest.mark.parametrize(("window", "crowded"), [(35, 2000), (35, 5), (3, 4), (1, 50)])
def test_phrase_dedup_matches_brute_force(spark, monkeypatch, window, crowded):
    monkeypatch.setattr(anchors, "CROWDED", crowded)
    rows = make_edge_case_corpus()
    rows += [
        rows[20],
        (None, rows[21][1]),
        (None, "other words"),
        (rows[22][0], rows[23][1]),
    ]
    expected = Counter(brute_force.without_repeated_phrases(rows, window))
    assert run_phrase_dedup(spark, rows, window) == expected


@pytest.mark.parametrize(
    ("threshold", "seed", "crowded"),
    [(100, 32, 2000), (100, 8, 5), (13, 1, 30), (2, 32, 100)],
)
def test_byte_dedup_matches_brute_force(spark, monkeypatch, threshold, seed, crowded):
    monkeypatch.setattr(anchors, "CROWDED", crowded)
    monkeypatch.setattr(anchors, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(suffix_pieces, "SHARD_BYTES", 200_000)
    rows = make_edge_case_corpus()
    expected = Counter(brute_force.without_repeated_bytes(rows, threshold))
    assert run_byte_dedup(spark, rows, threshold, seed) == expected


def test_dedup_matches_brute_force_on_sample_and_long_texts(spark, small_shop):
    long_text = "g" * 300_000 + " tail" * 40
    rows = read_sample_corpus(small_shop) + [
        (-1, "la " * 30_000),
        (-2, long_text),
        (-3, long_text),
    ]
    assert run_phrase_dedup(spark, rows, 35) == Counter(
        brute_force.without_repeated_phrases(rows, 35)
    )
    assert run_byte_dedup(spark, rows) == Counter(
        brute_force.without_repeated_bytes(rows, 100)
    )


def test_identical_rows_tie_for_first_occurrence_and_null_ids_sort_last(spark):
    rows = [(None, "..abcdef"), (7, "abcdef"), (7, "abcdef"), (9, "xabcdex")]
    expected = [
        (None, 8, 6, 1, b".."),
        *[(7, 6, 0, 0, b"abcdef")] * 2,
        (9, 7, 5, 1, b"xx"),
    ]
    assert run_byte_dedup(spark, rows, 4) == Counter(expected)


def test_empty_input_produces_empty_results(spark):
    assert not run_phrase_dedup(spark, [], 35) and not run_byte_dedup(spark, [])


def test_doubling_offsets_grow_until_threshold():
    assert doubling_rounds(100, 8) == [(7, 6), (13, 12), (25, 25), (50, 50)]


def test_phrase_dedup_query_matches_sql(spark, medium_shop):
    expected = query_multiset(medium_shop, queries_sql.WORDS_OUTSIDE_RECURRING_PASSAGES)
    assert collect_multiset(queries.phrase_dedup(spark, medium_shop), "*") == expected
