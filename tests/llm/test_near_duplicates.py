import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketloom.functions.arrays import to_matrix
from basketloom.llm import distribution, near_duplicates
from basketloom.llm.components import connected_components
from basketloom.llm.minhash import MinHash
from basketloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from basketloom.scratch import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    make_documents_df,
    collect_multiset,
    apply_random_edits,
    make_edge_case_corpus,
    random_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def make_near_duplicates() -> list[tuple]:
    """Build a chain where only adjacent texts are similar, plus a cluster near the threshold."""
    rng = random.Random(2)
    words, base_words, texts = random_words(rng, 100), random_words(rng, 100), []
    for _ in range(40):
        words = apply_random_edits(rng, words, 2)
        texts += [
            words,
            apply_random_edits(rng, base_words, rng.choice([1, 2, 2, 2, 3])),
        ]
    rng.shuffle(texts)
    return [(2 * 10**12 + i, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize(("width", "small_bounds"), [(4, False), (5, True)])
def test_groups_match_brute_force(spark, monkeypatch, width, small_bounds):
    if small_bounds:
        monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 1_000)
        monkeypatch.setattr(distribution, "ROWS_PER_SALT", 2)
    rows = make_edge_case_corpus() + make_near_duplicates()
    result = near_duplicate_groups(make_documents_df(spark, rows), MinHash(width))
    expected = brute_force.near_duplicate_groups(rows, width, Fraction(4, 5))
    assert collect_multiset(result, *COLUMNS) == Counter(expected)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (None, "a b"),
        (5, "A b"),
        (5, "A b"),
        (5, "c"),
        (None, "d"),
        (6, None),
        (7, None),
    ]
    docs = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(rows[2:])


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_correct_for_collisions_and_match_sql(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    n_pairs = 200
    for shared, similarity in ((0, 0.0), (60, 0.5), (80, 0.8)):
        texts = [
            " ".join(f"{pair}-{n}" for n in range(start, start + 90))
            for start in (0, 90 - shared)
            for pair in range(n_pairs)
        ]
        sketches = minhash.sketch(
            [pa.record_batch({"origin": range(len(texts)), "text": texts})]
        )
        left, right = np.split(
            to_matrix(pa.Table.from_batches(sketches)["signature"]), 2
        )
        estimates = minhash.estimate_rows(left, right)
        assert estimates.mean() == pytest.approx(similarity, abs=0.015)
    assert estimates.min() >= minhash.least_estimate > 0.55
    pairs_df = create_local_dataframe(
        spark, zip(left.tolist(), right.tolist()), "a array<long>, b array<long>"
    )
    sql_estimates = pairs_df.select(
        minhash.estimate_column(F.col("a"), F.col("b"))
    ).collect()
    assert [row[0] for row in sql_estimates] == pytest.approx(estimates)


@pytest.mark.parametrize(("shared", "union"), [(4, 5), (8, 10)])
def test_small_sets_at_threshold_meet_minimum_estimate(shared, union):
    minhash = MinHash(shingle_words=4)
    n_pairs = 20_000
    texts = [
        " ".join(f"{pair}-{n}" for n in range(n_shingles + 3))
        for n_shingles in (shared, union)
        for pair in range(n_pairs)
    ]
    sketches = minhash.sketch(
        [pa.record_batch({"origin": range(len(texts)), "text": texts})]
    )
    left, right = np.split(to_matrix(pa.Table.from_batches(sketches)["signature"]), 2)
    assert minhash.estimate_rows(left, right).min() >= minhash.least_estimate


def test_long_chain_and_large_star_form_two_components(spark):
    edges = [(n, n + 1) for n in range(60)] + [(n, 1000) for n in range(1001, 1500)]
    components = connected_components(
        create_local_dataframe(spark, edges, "node long, other long")
    )
    assert sorted(
        row["count"] for row in components.groupBy("component").count().collect()
    ) == [61, 500]
