"""Top-N selection over weighted sums of sparse rows, used to score a single tile."""

from collections.abc import Iterator

import numpy as np

from basketloom.functions import ragged
from basketloom.functions.columns import TIE_SCALE

# At or above this density, summing in a dense representation is faster.
DENSITY_THRESHOLD = 1 / 8
# Size limit of the dense lookup table; only the longest qualifying rows are included.
MAX_DENSE_CELLS = 1 << 24
CELLS_AT_ONCE = 1 << 18
# Row heads (the largest entries) are scanned repeatedly, so a batch should fit in the CPU cache.
HEAD_CELLS_PER_BATCH = 1 << 15
# Number of head entries to scan per row for each requested result, in successive passes.
HEAD_DEPTHS = (6, 20, 48)
# Sums that differ by more than this cannot tie.
_MARGIN = 2 / TIE_SCALE


def head_depths(n: int) -> list[int]:
    """Return the number of head entries to scan per row in each pass of a top-``n`` search."""
    return [n * depth for depth in HEAD_DEPTHS]


class SparseRows:
    """Sparse matrix of ``width`` columns, from row ``lengths`` and flat ``columns``/``values``."""

    def __init__(
        self, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
    ):
        self._starts = ragged.lengths_to_offsets(lengths)
        self._lengths = lengths
        # Each row is sorted by descending value; ``_entry_of`` maps sorted ``_cells`` to entries.
        self._columns = np.empty(len(columns), np.int32)
        self._values = np.empty(len(columns))
        self._cells, self._entry_of = np.empty(len(columns), np.int64), np.empty_like(
            self._columns
        )
        for batch in ragged.batch_slices(lengths, CELLS_AT_ONCE):
            span = slice(self._starts[batch.start], self._starts[batch.stop])
            rows = ragged.segment_ids(lengths[batch]) + batch.start
            order = np.argsort(-values[span])
            order = order[_sort_with_indices(rows[order])[1]]
            self._columns[span], self._values[span] = (
                columns[span][order],
                values[span][order],
            )
            self._cells[span], order = _sort_with_indices(
                rows * width + self._columns[span]
            )
            self._entry_of[span] = order + span.start

        self._width = width
        self._is_dense = lengths >= DENSITY_THRESHOLD * width
        self._is_dense[np.argsort(-lengths)[MAX_DENSE_CELLS // max(width, 1) :]] = False
        self._sparse_lengths = np.where(self._is_dense, 0, lengths)
        self._dense_row = np.cumsum(self._is_dense) - 1
        # Map each cell of the dense rows to its entry index, or -1 if it is empty.
        dense_rows = np.flatnonzero(self._is_dense)
        self._entry_at = np.full((len(dense_rows), width), -1, np.int32)
        for batch in ragged.batch_slices(lengths[dense_rows], CELLS_AT_ONCE):
            entries = ragged.concat_ranges(
                self._starts[dense_rows[batch]], lengths[dense_rows[batch]]
            )
            rows = ragged.segment_ids(lengths[dense_rows[batch]]) + batch.start
            self._entry_at[rows, self._columns[entries]] = entries

    def top_sums(
        self,
        groups: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        excluded: np.ndarray,
        n: int,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of group ID, 1-based rank, column and sum for each group's top ``n``.

        Each group is scored as the weighted sum of its ``rows``. Candidates are the columns present
        in those rows, minus the ``excluded`` cells, encoded as ``group * width + column``. Both
        ``groups`` and ``excluded`` must be sorted in ascending order.

        A popular row covers most columns, but few affect the result. Row heads are scanned first,
        with a full scan only for groups whose top ``n`` remains unresolved.
        """
        width, ranked_batches = self._width, []
        for depth in head_depths(n):
            unresolved = np.ones(len(groups), bool)
            for span, ids, inputs in self._head_portions(
                groups, rows, weights, excluded, depth
            ):
                cells, sums, resolved = self._cells_by_heads(*inputs, n, depth)
                sums += self._rests(cells, *inputs[:3], depth)
                ranked_batches.append(self._ranked(ids, cells, sums, n))
                unresolved[span] = ~resolved[inputs[0]]
            groups = groups[unresolved]
            rows = rows[unresolved]
            weights = weights[unresolved]

        offsets = np.append(ragged.run_starts(groups), len(groups))
        costs = ragged.segment_sums(self._sparse_lengths[rows], offsets)
        costs += width * (ragged.segment_sums(self._is_dense[rows], offsets) > 0)
        for batch in ragged.batch_slices(costs, CELLS_AT_ONCE):
            span = slice(offsets[batch.start], offsets[batch.stop])
            ids, local_groups, local_excluded = self._renumbered(groups[span], excluded)
            inputs = local_groups, rows[span], weights[span], local_excluded
            if (
                self._is_dense[rows[span]].any()
                or costs[batch].mean() >= DENSITY_THRESHOLD * width
            ):
                cells, sums = self._leading_cells(*inputs, n)
            else:
                cells, sums = self._all_cells(*inputs)
            ranked_batches.append(self._ranked(ids, cells, sums, n))
        if ranked_batches:
            results = [np.concatenate(parts) for parts in zip(*ranked_batches)]
            order = np.argsort(results[0], kind="stable")
            yield tuple(result[order] for result in results)

    def contenders(
        self,
        groups: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        excluded: np.ndarray,
        n: int,
        depths: list[int],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted candidate cells and the IDs of unresolved groups.

        For resolved groups, the candidates are a superset of the ``top_sums`` cells. Long rows
        only need their ``max(depths) + 1`` largest entries and their smallest entry.
        """
        candidates = [groups[:0]]
        for depth in depths:
            unresolved = np.ones(len(groups), bool)
            for span, ids, inputs in self._head_portions(
                groups, rows, weights, excluded, depth
            ):
                cells, _, resolved = self._cells_by_heads(*inputs, n, depth)
                candidates.append(
                    ids[cells // self._width] * self._width + cells % self._width
                )
                unresolved[span] = ~resolved[inputs[0]]
            groups = groups[unresolved]
            rows = rows[unresolved]
            weights = weights[unresolved]
        return np.sort(np.concatenate(candidates)), np.unique(groups)

    def top_among(
        self,
        groups: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        cells: np.ndarray,
        n: int,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the same arrays as ``top_sums``, ranking only the sorted candidate ``cells``."""
        if len(cells):
            sums = self._rests(cells, groups, rows, weights, 0)
            yield self._ranked(np.arange(cells[-1] // self._width + 1), cells, sums, n)

    def largest_terms(
        self,
        groups: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        cells: np.ndarray,
        tie_breaker: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of cell, sum, term count, and the row and value of the largest term.

        Cells with no terms are omitted. Ties go to the row with the lowest ``tie_breaker``.
        """
        for cell_idx, term_idx, entries in self._look_up(cells, groups, rows):
            terms = weights[term_idx] * self._values[entries]
            starts = ragged.run_starts(cell_idx)
            order = np.lexsort(
                (tie_breaker[rows[term_idx]], -np.rint(terms * TIE_SCALE), cell_idx)
            )
            sums = np.add.reduceat(terms, starts)
            counts = np.diff(starts, append=len(cell_idx))
            largest = order[starts]
            yield cells[cell_idx[starts]], sums, counts, rows[term_idx[largest]], terms[
                largest
            ]

    def _head_portions(self, groups, rows, weights, excluded, depth) -> Iterator[tuple]:
        """Batch whole groups by head entry count, yielding each batch's slice, IDs and inputs."""
        offsets = np.append(ragged.run_starts(groups), len(groups))
        costs = ragged.segment_sums(np.minimum(self._lengths[rows], depth), offsets)
        for batch in ragged.batch_slices(costs, HEAD_CELLS_PER_BATCH):
            span = slice(offsets[batch.start], offsets[batch.stop])
            ids, local_groups, local_excluded = self._renumbered(groups[span], excluded)
            yield span, ids, (local_groups, rows[span], weights[span], local_excluded)

    def _renumbered(self, groups, excluded) -> tuple[np.ndarray, ...]:
        """Return the unique group IDs, then ``groups`` and their exclusions reindexed from 0."""
        ids, local_groups = np.unique(groups, return_inverse=True)
        low, high = np.searchsorted(
            excluded, [ids[0] * self._width, (ids[-1] + 1) * self._width]
        )
        cell_groups, columns = np.divmod(excluded[low:high], self._width)
        positions = np.searchsorted(ids, cell_groups)
        return (
            ids,
            local_groups,
            (positions * self._width + columns)[ids[positions] == cell_groups],
        )

    def _ranked(self, ids, cells, sums, n) -> tuple[np.ndarray, ...]:
        order = np.lexsort((-np.rint(sums * TIE_SCALE), cells // self._width))
        groups, columns = np.divmod(cells[order], self._width)
        ranks = np.arange(len(groups)) - np.searchsorted(groups, groups) + 1
        in_top_n = ranks <= n
        return (
            ids[groups[in_top_n]],
            ranks[in_top_n],
            columns[in_top_n],
            sums[order][in_top_n],
        )

    def _cells_by_heads(
        self, groups, rows, weights, excluded, n, depth
    ) -> tuple[np.ndarray, ...]:
        """Return top-``n`` candidate cells, their partial sums and a mask of resolved groups.

        Entries beyond ``depth`` lie between the first unscanned value and the last value of their
        row, which bounds the remaining contribution to any column. A group is resolved once ``n``
        columns are guaranteed to outscore every column not seen in a row head.
        """
        lengths = np.minimum(self._lengths[rows], depth)
        has_tail = self._lengths[rows] > depth
        extremes = np.array(
            [self._starts[rows[has_tail]] + depth, self._starts[rows[has_tail] + 1] - 1]
        )
        tail_bounds = np.zeros((3, len(rows)))
        tail_bounds[:2, has_tail] = weights[has_tail] * self._values[extremes]
        row_gains = tail_bounds.max(axis=0)
        max_tail = np.bincount(groups, row_gains)
        min_tail = np.bincount(groups, tail_bounds.min(axis=0))
        margin = _MARGIN * (1 + max_tail - min_tail)

        cells, terms = self._paths(groups, rows, weights, lengths)
        cells, inverse = _unique_with_inverse(cells)
        cell_groups = cells // self._width
        sums = np.bincount(inverse, terms).astype(float, copy=False)
        allowed = np.ones(len(cells), bool)
        positions = np.searchsorted(cells, excluded)
        allowed[positions[np.searchsorted(cells, excluded, "right") > positions]] = (
            False
        )
        lower_bounds = sums + min_tail[cell_groups]
        dominant = np.flatnonzero(
            allowed & (lower_bounds > (max_tail + margin)[cell_groups])
        )
        thresholds = _top_n_thresholds(
            cell_groups[dominant], lower_bounds[dominant], len(max_tail), n
        )
        resolved = (thresholds > -np.inf) | (np.bincount(groups, has_tail) == 0)

        upper_bounds = (
            sums
            + max_tail[cell_groups]
            - np.bincount(inverse, np.repeat(row_gains, lengths))
        )
        cutoffs = np.where(resolved, thresholds - margin, np.inf)
        candidates = np.flatnonzero(allowed & (upper_bounds >= cutoffs[cell_groups]))
        return cells[candidates], sums[candidates], resolved

    def _rests(self, cells, groups, rows, weights, depth) -> np.ndarray:
        """Sum the contributions of entries beyond ``depth`` for each of ``cells``."""
        has_tail = self._lengths[rows] > depth
        tail_sums = np.zeros(len(cells))
        groups = groups[has_tail]
        rows = rows[has_tail]
        weights = weights[has_tail]
        for cell_idx, term_idx, entries in self._look_up(cells, groups, rows):
            in_tail = entries >= self._starts[rows[term_idx]] + depth
            np.add.at(
                tail_sums,
                cell_idx[in_tail],
                weights[term_idx[in_tail]] * self._values[entries[in_tail]],
            )
        return tail_sums

    def _look_up(self, cells, groups, rows) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of contributing terms as indices into ``cells``, ``rows`` and entries."""
        cell_groups, columns = np.divmod(cells, self._width)
        starts = np.searchsorted(groups, cell_groups)
        counts = np.searchsorted(groups, cell_groups, "right") - starts
        for batch in ragged.batch_slices(counts, CELLS_AT_ONCE):
            term_idx = ragged.concat_ranges(starts[batch], counts[batch])
            cell_idx = ragged.segment_ids(counts[batch])
            entries = self._entries(rows[term_idx], columns[batch][cell_idx])
            matches = np.flatnonzero(entries >= 0)
            yield cell_idx[matches] + batch.start, term_idx[matches], entries[matches]

    def _entries(self, rows, columns) -> np.ndarray:
        """Return the entry index for each (row, column) pair, or -1 if there is none."""
        is_dense = self._is_dense[rows]
        entries = np.empty(len(rows), np.intp)
        dense = np.flatnonzero(is_dense)
        sparse = np.flatnonzero(~is_dense)
        entries[dense] = self._entry_at[self._dense_row[rows[dense]], columns[dense]]
        # Searching in ascending order causes far fewer CPU cache misses.
        keys, order = _sort_with_indices(rows[sparse] * self._width + columns[sparse])
        indices = np.searchsorted(self._cells[:-1], keys)
        entries[sparse[order]] = np.where(
            self._cells[indices] == keys, self._entry_of[indices], -1
        )
        return entries

    def _paths(self, groups, rows, weights, lengths) -> tuple[np.ndarray, np.ndarray]:
        """Return the output cells and weighted values of each row's first ``lengths`` entries."""
        entries = ragged.concat_ranges(self._starts[rows], lengths)
        cells = np.repeat(groups * self._width, lengths) + self._columns[entries]
        return cells, np.repeat(weights, lengths) * self._values[entries]

    def _all_cells(
        self, groups, rows, weights, excluded
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum by cell using sort-based aggregation, so cost scales with entries, not columns."""
        cells, terms = self._paths(groups, rows, weights, self._sparse_lengths[rows])
        cells, inverse = _unique_with_inverse(cells)
        allowed = ~np.isin(cells, excluded)
        return cells[allowed], np.bincount(inverse, terms)[allowed]

    def _leading_cells(
        self, groups, rows, weights, excluded, n
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum in a dense matrix, pruning cells that cannot reach or tie a group's top ``n``."""
        shape = (groups[-1] + 1, self._width)
        is_dense = self._is_dense[rows]
        dense_rows, inverse = np.unique(
            self._dense_row[rows[is_dense]], return_inverse=True
        )
        coeffs, row_mask = np.zeros((2, shape[0], len(dense_rows)))
        coeffs[groups[is_dense], inverse], row_mask[groups[is_dense], inverse] = (
            weights[is_dense],
            1,
        )
        sums = np.zeros(shape).ravel()
        eligible = np.zeros(shape, bool).ravel()
        for batch in ragged.batch_slices(
            np.full(len(dense_rows), self._width), CELLS_AT_ONCE
        ):
            entries = self._entry_at[dense_rows[batch]]
            entry_mask = (entries >= 0).astype(float)
            sums += (coeffs[:, batch] @ (self._values[entries] * entry_mask)).ravel()
            eligible |= (row_mask[:, batch] @ entry_mask).ravel() > 0

        cells, terms = self._paths(groups, rows, weights, self._sparse_lengths[rows])
        np.add.at(sums, cells, terms)
        eligible[cells], eligible[excluded] = True, False
        scores = np.where(eligible, sums, -np.inf).reshape(shape)
        thresholds = np.partition(scores, -min(n, self._width))[
            :, -min(n, self._width), None
        ]
        cells = np.flatnonzero(
            scores > np.nextafter(thresholds - 2 / TIE_SCALE, -np.inf)
        )
        return cells, sums[cells]


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative ``keys``, returning the sorted keys and their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting keys with their indices packed into the low bits is several times faster than argsort.
    packed = keys.astype(np.int64, copy=False) << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of non-negative ``keys`` and the inverse indices."""
    keys, order = _sort_with_indices(keys)
    is_first = np.ones(len(keys), bool)
    inverse = np.empty_like(order)
    is_first[1:] = keys[1:] != keys[:-1]
    inverse[order] = np.cumsum(is_first) - 1
    return keys[np.flatnonzero(is_first)], inverse


def _top_n_thresholds(
    groups: np.ndarray, values: np.ndarray, num_groups: int, n: int
) -> np.ndarray:
    """Return a threshold just below each group's ``n``-th largest value.

    ``values`` must be positive. Groups with fewer than ``n`` values get -inf.
    """
    # Positive floats sort like their bit patterns, so pack the group ID and high 32 bits in a key.
    keys = np.sort(groups << 32 | values.view(np.int64) >> 32)
    sizes = np.bincount(groups, minlength=num_groups)
    thresholds = np.full(num_groups, -np.inf)
    has_top_n = sizes >= max(n, 1)
    thresholds[has_top_n] = (
        (keys[np.cumsum(sizes)[has_top_n] - max(n, 1)] - 1) << 32
    ).view(np.float64)
    return thresholds
