"""Batched ridge regression for one alternating least squares (ALS) update of a single block.

For each ID, solve ``(G + Y' W Y + ridge I) x = Y' t`` for its factor vector x. The rows of Y are
the fixed factors of the IDs it interacts with, W holds the interaction weights and t the targets.
The Gram matrix G is shared by all IDs.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate

import numpy as np

CELLS_PER_BATCH = 4096


def rank_spans(ranks: Sequence[int]) -> list[slice]:
    """Return each model's slice of a concatenated factor vector, given the model ``ranks``."""
    return [slice(end - rank, end) for rank, end in zip(ranks, accumulate(ranks))]


def gram_root(vectors: np.ndarray, spans: list[slice]) -> np.ndarray:
    """Return a compact substitute R for ``vectors`` Y such that R' R = Y' Y in every span."""
    root = np.zeros((max(span.stop - span.start for span in spans), vectors.shape[1]))
    for span in spans:
        factors = vectors[:, span].astype(np.float64)
        eigvals, eigvecs = np.linalg.eigh(factors.T @ factors)
        root[: len(eigvals), span] = (eigvecs * np.sqrt(np.maximum(eigvals, 0.0))).T
    return root


def solve_ridge_batches(
    fixed_factors: np.ndarray,
    gram: np.ndarray,
    reg_params: np.ndarray,
    batches: list[tuple[np.ndarray, ...]],
) -> np.ndarray:
    """Solve one ridge regression per entry of ``reg_params``, using ``pad_cells`` batches."""
    # In the eigenbasis of G, the part of the system that does not depend on Y is diagonal.
    eigvals, eigvecs = np.linalg.eigh(gram)
    rotated = fixed_factors @ eigvecs
    solutions = np.empty((len(reg_params), len(eigvals)))
    for row_ids, col_ids, weights, targets in batches:
        diagonals = np.maximum(eigvals, 0.0) + reg_params[row_ids, None]
        solve = _solve_dual if col_ids.shape[1] < len(eigvals) else _solve_primal
        solutions[row_ids] = solve(rotated[col_ids], diagonals, weights, targets)
    return solutions @ eigvecs.T


def pad_cells(
    row_ids: np.ndarray, col_ids: np.ndarray, weights: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Bucket rows by cell count and yield batches with zero-padded weights and targets."""
    order = np.argsort(row_ids, kind="stable")
    degrees = np.bincount(row_ids)
    starts = np.cumsum(degrees) - degrees
    size_buckets = np.ceil(3 * np.log2(degrees))
    for bucket in np.unique(size_buckets):
        bucket_rows = np.flatnonzero(size_buckets == bucket)
        slots = np.arange(degrees[bucket_rows].max())
        batch_size = max(1, CELLS_PER_BATCH // len(slots))
        for start in range(0, len(bucket_rows), batch_size):
            batch = bucket_rows[start : start + batch_size]
            is_valid = slots < degrees[batch, None]
            cells = order[starts[batch, None] + slots * is_valid]
            yield batch, col_ids[cells], weights[cells] * is_valid, targets[
                cells
            ] * is_valid


def system_width(rank: int) -> int:
    """Return the number of values that ``build_normal_systems`` produces per ID."""
    return rank * (rank + 3) // 2


def build_normal_systems(
    fixed_factors: np.ndarray,
    col_ids: np.ndarray,
    weights: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the upper triangle of Y' W Y followed by Y' t, per row of a ``pad_cells`` batch."""
    lhs, rhs = 0, 0
    for start in range(0, col_ids.shape[1], CELLS_PER_BATCH):
        chunk = slice(start, start + CELLS_PER_BATCH)
        vectors = fixed_factors[col_ids[:, chunk]].astype(np.float64)
        grams = vectors.transpose(0, 2, 1) @ (vectors * weights[:, chunk, None])
        lhs += grams.reshape(len(grams), -1).take(
            _halves(fixed_factors.shape[1])[0], axis=1
        )
        rhs += (targets[:, None, chunk] @ vectors)[:, 0]
    return np.hstack([lhs, rhs])


def solve_systems(
    systems: np.ndarray, gram: np.ndarray, reg_params: np.ndarray
) -> np.ndarray:
    """Solve each row of ``systems``, which holds ``build_normal_systems`` results or their sums."""
    rank, solutions = len(gram), []
    batch_size = max(1, CELLS_PER_BATCH // rank)
    for start in range(0, len(systems), batch_size):
        batch = slice(start, start + batch_size)
        matrices = systems[batch].take(_halves(rank)[1], axis=1) + gram
        np.einsum("bii->bi", matrices)[:] += reg_params[batch, None]
        solutions.append(
            np.linalg.solve(matrices, systems[batch, -rank:, None])[:, :, 0]
        )
    return np.vstack(solutions)


@cache
def _halves(rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return indices to pack a flattened symmetric matrix into its upper triangle and unpack it."""
    rows, columns = np.triu_indices(rank)
    unpack_indices = np.empty((rank, rank), np.intp)
    unpack_indices[rows, columns] = unpack_indices[columns, rows] = np.arange(len(rows))
    return rows * rank + columns, unpack_indices


def _solve_primal(vectors, diagonals, weights, targets) -> np.ndarray:
    """Solve the normal equations directly, with one unknown per factor."""
    transposed = vectors.transpose(0, 2, 1)
    systems = transposed @ (vectors * weights[:, :, None])
    np.einsum("bii->bi", systems)[:] += diagonals
    return np.linalg.solve(systems, transposed @ targets[:, :, None])[:, :, 0]


def _solve_dual(vectors, diagonals, weights, targets) -> np.ndarray:
    """Solve with one unknown per cell (Woodbury identity); much cheaper for short histories."""
    scaled = (vectors / diagonals[:, None, :]).transpose(0, 2, 1)
    systems = (vectors @ scaled) * weights[:, :, None]
    np.einsum("bii->bi", systems)[:] += 1.0
    return (scaled @ np.linalg.solve(systems, targets[:, :, None]))[:, :, 0]
