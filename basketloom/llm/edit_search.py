"""Approximate search for many items in a batch of texts, for use inside tasks.

An item with a budget of k errors is cut into k + 1 pieces, so any match holds one of them
unchanged. Around each exact piece, ever larger runs of 2, 4, 8, ... pieces are verified with one
error fewer than they have pieces, which loses no match (Navarro and Baeza-Yates, 1999).
"""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np

from basketloom.functions import ragged

HITS_AT_ONCE = 1 << 14
_WORD_BITS = 64
_CHARACTER_GROUPS = 64


def myers_distances(matches: Iterable, length, top) -> Iterator:
    """For each character of a text, the fewest edits with which a pattern ends there (Myers, 1999).

    ``matches`` has, for each character, a bit for every position at which the pattern has it too,
    and ``top`` is the bit of its last position. They are Python integers for one pattern of any
    ``length``, or uint64 arrays for many short ones at once.
    """
    ones = top | (top - 1)
    rising = ones
    falling = ones ^ ones
    distance = length
    for equal in matches:
        diagonal = (((equal & rising) + rising) ^ rising) | equal | falling
        grows = falling | ~(diagonal | rising)
        shrinks = rising & diagonal
        distance = distance + (grows & top != 0) - (shrinks & top != 0)
        grows = grows << 1
        rising = (shrinks << 1 | ~(diagonal | grows)) & ones
        falling = grows & diagonal & ones
        yield distance


def substring_distance(pattern: str, text: str) -> int:
    """The least edit distance between a non-empty ``pattern`` and any substring of ``text``."""
    if pattern in text:
        return 0
    positions = defaultdict(int)
    for position, character in enumerate(pattern):
        positions[character] |= 1 << position
    matches = map(positions.__getitem__, text)
    return min(
        myers_distances(matches, len(pattern), 1 << len(pattern) - 1),
        default=len(pattern),
    )


class ItemIndex:
    """The pieces of some non-empty ``items``, each item with its budget of errors."""

    def __init__(self, items: list[str], budgets: list[int]) -> None:
        self._items = items
        self._pieces = np.array(budgets, np.int64) + 1
        lengths = np.array([len(item) for item in items], np.int64)
        self._owner = owner = ragged.segment_ids(self._pieces)
        self._number = number = ragged.concat_ranges(
            np.zeros_like(lengths), self._pieces
        )

        def cut(piece: np.ndarray) -> np.ndarray:
            return (
                np.minimum(piece, self._pieces[owner])
                * lengths[owner]
                // self._pieces[owner]
            )

        self._piece_end = cut(number + 1)
        spellings = {}
        spelling = [
            spellings.setdefault(items[item][start:end], len(spellings))
            for item, start, end in zip(owner, cut(number), self._piece_end)
        ]
        self._by_spelling = np.argsort(spelling)
        self._spelling_bounds = ragged.lengths_to_offsets(np.bincount(spelling))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, name in spellings.items():
            self._automaton.add_word(piece, name)
        self._automaton.make_automaton()

        # Pairs of pieces are screened in machine words. Cutting one short, and telling only
        # groups of characters apart, both let more pass and never fewer.
        opens_pair = number % 2 == 0
        self._pair = np.cumsum(opens_pair) - 1
        self._pair_start = cut(number)[opens_pair]
        self._pair_length = np.minimum(
            cut(number + 2)[opens_pair] - self._pair_start, _WORD_BITS
        )
        firsts = (
            ragged.lengths_to_offsets(lengths)[owner[opens_pair]] + self._pair_start
        )
        groups = _character_groups("".join(items))[
            ragged.concat_ranges(firsts, self._pair_length)
        ]
        bits = 1 << ragged.concat_ranges(
            np.zeros_like(firsts), self._pair_length
        ).astype(np.uint64)
        self._matches = np.zeros(len(firsts) * _CHARACTER_GROUPS, np.uint64)
        cells = ragged.segment_ids(self._pair_length) * _CHARACTER_GROUPS + groups
        np.bitwise_or.at(self._matches, cells, bits)

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int]]:
        """The number of the text, that of the item and their least distance, for every match."""
        joined = "\n".join(texts)
        starts = ragged.lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        groups = _character_groups(joined)
        clues = defaultdict(list)
        for pieces, ends in self._hits(joined):
            alignments = ends - self._piece_end[pieces]
            passed = self._pairs_match(self._pair[pieces], alignments, groups)
            pieces = pieces[passed]
            rows = np.searchsorted(starts, ends[passed]) - 1
            alignments = alignments[passed] - starts[rows]
            columns = rows, self._owner[pieces], self._number[pieces], alignments
            for row, item, number, alignment in np.stack(columns, axis=1).tolist():
                clues[row, item].append((number, alignment, alignment))
        for (row, item), found in clues.items():
            distance = self._verify(item, texts[row], found)
            if distance is not None:
                yield row, item, distance

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pieces that occur exactly, and where they end, a bounded number at a time."""
        found = itertools.chain.from_iterable(self._automaton.iter(text))
        while len(
            hits := np.fromiter(itertools.islice(found, 2 * HITS_AT_ONCE), np.int64)
        ):
            ends = hits[::2] + 1
            firsts = self._spelling_bounds[hits[1::2]]
            counts = self._spelling_bounds[hits[1::2] + 1] - firsts
            for some in ragged.batch_slices(counts, HITS_AT_ONCE):
                pieces = self._by_spelling[
                    ragged.concat_ranges(firsts[some], counts[some])
                ]
                yield pieces, np.repeat(ends[some], counts[some])

    def _pairs_match(
        self, pairs: np.ndarray, alignments: np.ndarray, groups: np.ndarray
    ):
        lengths = self._pair_length[pairs]
        starts = alignments + self._pair_start[pairs]
        rows = pairs * _CHARACTER_GROUPS
        matches = (
            self._matches[rows + groups.take(starts + step, mode="clip")]
            for step in range(-1, lengths.max() + 1)
        )
        least = lengths
        for distances in myers_distances(
            matches, lengths, 1 << (lengths - 1).astype(np.uint64)
        ):
            least = np.minimum(least, distances)
        return least <= 1

    def _verify(
        self, item: int, text: str, clues: list[tuple[int, int, int]]
    ) -> int | None:
        """The item's distance from the text if it is within the budget.

        A clue is the first piece of a run, and a range of places at which the item would start.
        """
        pattern, pieces, size = self._items[item], int(self._pieces[item]), 2
        while clues:
            size *= 2
            distances = {}
            for first, low, high in _merged(
                (at - at % size, *rest) for at, *rest in clues
            ):
                errors = min(size, pieces - first) - 1
                start, end = (
                    at * len(pattern) // pieces for at in (first, first + errors + 1)
                )
                around = text[max(low + start - errors, 0) : high + end + errors]
                if (
                    distance := substring_distance(pattern[start:end], around)
                ) <= errors:
                    distances[first, low, high] = distance
            if size >= pieces:
                return min(distances.values(), default=None)
            clues = list(distances)
        return None


def _merged(clues: Iterable[tuple[int, int, int]]) -> list[list[int]]:
    """Join the nearby clues of each run, so that no stretch of text is verified many times."""
    merged = []
    for first, low, high in sorted(clues):
        if merged and merged[-1][0] == first and low <= merged[-1][2] + _WORD_BITS:
            merged[-1][2] = max(merged[-1][2], high)
        else:
            merged.append([first, low, high])
    return merged


def _character_groups(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return (code_points % _CHARACTER_GROUPS).astype(np.uint8)
