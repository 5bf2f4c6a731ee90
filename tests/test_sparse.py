import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketloom.functions import sparse
from basketloom.functions.sparse import SparseRows

ROW = st.dictionaries(
    st.integers(0, 39), st.sampled_from([0.1, 0.2, 0.3, 1.0]), min_size=1
)
QUERY = st.tuples(
    st.dictionaries(st.integers(0, 5), st.integers(-2, 3), min_size=1),
    st.sets(st.integers(0, 39), max_size=8),
)


@given(
    st.lists(ROW, min_size=6, max_size=6),
    st.lists(QUERY, max_size=4),
    st.integers(1, 4),
)
@pytest.mark.parametrize("width", [40, 100, 100_000])
def test_top_sums_match_full_sort_for_every_query(width, rows, queries, n):
    expected = []
    for qid, (weights, excluded) in enumerate(queries):
        sums = Counter()
        for row, weight in weights.items():
            sums.update({column: weight * value for column, value in rows[row].items()})
        top = sorted(sums.keys() - excluded, key=lambda c: (-round(sums[c], 9), c))[:n]
        expected += [
            (qid, rank, c, pytest.approx(sums[c])) for rank, c in enumerate(top, 1)
        ]

    columns, values = map(
        np.array, zip(*(entry for row in rows for entry in row.items()))
    )
    matrix = SparseRows(np.array([len(row) for row in rows]), columns, values, width)
    terms = [
        (qid, *term) for qid, query in enumerate(queries) for term in query[0].items()
    ]
    masked = [
        qid * width + column for qid, query in enumerate(queries) for column in query[1]
    ]
    batches = matrix.top_sums(
        *np.array(terms, int).reshape(-1, 3).T, np.array(sorted(masked), int), n
    )
    assert [result for batch in batches for result in zip(*batch)] == expected


def to_sparse_rows(dense):
    rows, columns = np.nonzero(dense)
    lengths = np.bincount(rows, minlength=len(dense))
    return SparseRows(lengths, columns, dense[rows, columns], dense.shape[1])


def assert_top_n_matches_dense(dense, weights, mask, excluded, n):
    sums = (weights * mask) @ dense
    allowed = (mask @ (dense != 0)) & ~excluded
    expected = []
    for qid, scores in enumerate(sums):
        top = sorted(
            np.flatnonzero(allowed[qid]), key=lambda c: (-round(scores[c], 9), c)
        )[:n]
        expected += [
            (qid, rank, c, pytest.approx(scores[c])) for rank, c in enumerate(top, 1)
        ]
    batches = to_sparse_rows(dense).top_sums(
        *np.nonzero(mask), weights[mask], np.flatnonzero(excluded), n
    )
    assert [result for batch in batches for result in zip(*batch)] == expected


@given(
    st.integers(0, 10**6), st.integers(1, 4), st.sampled_from([0, 1, 6]), st.booleans()
)
def test_long_rows_stay_exact_with_ties_and_negative_terms(seed, n, decimals, signed):
    rng = np.random.default_rng(seed)
    dense = np.round(rng.pareto(1.5, (12, 300)) - signed, decimals)
    dense *= rng.random(dense.shape) < rng.random((12, 1))
    weights = rng.integers(-1, 5, (30, 12))
    mask = rng.random((30, 12)) < 0.25
    assert_top_n_matches_dense(dense, weights, mask, rng.random((30, 300)) < 0.1, n)


def test_small_entries_of_long_rows_are_pruned(monkeypatch):
    for full_scan_method in ("_leading_cells", "_all_cells"):
        monkeypatch.setattr(
            SparseRows, full_scan_method, lambda *_: pytest.fail("read whole rows")
        )
    rng = np.random.default_rng(0)
    dense = np.array([1 / (1 + rng.permutation(5000)) for _ in range(10)])
    weights = rng.integers(1, 4, (20, 10))
    mask = rng.random((20, 10)) < 0.5
    assert_top_n_matches_dense(dense, weights, mask, rng.random((20, 5000)) < 0.01, 10)


def test_gaps_between_unresolved_query_ids_do_not_allocate_memory():
    matrix = to_sparse_rows(np.ones((1, 5000)))
    qids = np.array([0, 5000])
    tracemalloc.start()
    [(result_qids, _, columns, _)] = matrix.top_sums(
        qids, 0 * qids, np.ones(2), qids[:0], 1
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (result_qids.tolist(), columns.tolist()) == ([0, 5000], [0, 0])
    assert peak < 10_000_000


@given(st.lists(st.integers(0, 5)), st.sampled_from([1, 2**55, 2**60]))
def test_keys_of_any_size_are_sorted_stably(keys, scale):
    keys = np.array(keys, np.int64) * scale
    sorted_keys, order = sparse._sort_with_indices(keys)
    assert order.tolist() == np.argsort(keys, kind="stable").tolist()
    assert sorted_keys.tolist() == sorted(keys)
    distinct, inverse = sparse._unique_with_inverse(keys)
    assert (distinct.tolist(), distinct[inverse].tolist()) == (
        sorted(set(keys)),
        keys.tolist(),
    )


def test_memory_is_bounded_for_rows_at_the_density_threshold():
    n_rows, length, width = 4000, 1000, 8000
    columns = np.tile(np.arange(0, width, width // length), n_rows)
    values = np.random.default_rng(0).random(len(columns))
    tracemalloc.start()
    SparseRows(np.full(n_rows, length), columns, values, width)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 50 * len(columns)


@pytest.mark.parametrize("dense_rows", [0, 3, 12])
def test_rows_beyond_the_dense_cell_limit_are_fully_summed(monkeypatch, dense_rows):
    monkeypatch.setattr(sparse, "MAX_DENSE_CELLS", 300 * dense_rows)
    monkeypatch.setattr(sparse, "CELLS_AT_ONCE", 700)
    rng = np.random.default_rng(1)
    dense = np.round(rng.pareto(1.5, (12, 300)), 1) * (rng.random((12, 300)) < 0.8)
    weights = rng.integers(-2, 4, (30, 12))
    mask = rng.random((30, 12)) < 0.4
    assert_top_n_matches_dense(dense, weights, mask, rng.random((30, 300)) < 0.1, 2)
