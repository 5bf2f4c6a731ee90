"""Word-for-word search for many items in a batch of texts, for use inside tasks."""

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa

from basketloom.llm import hashing
from basketloom.llm.words import Words, cut


class PassageIndex:
    """Every run of ``width`` consecutive words of some ``items``."""

    def __init__(self, items: list[str], width: int) -> None:
        self._width = width
        self._owners = defaultdict(list)
        words, firsts, owners, hashes = self._windows(items)
        self._hashes = np.unique(hashes)
        for owner, passage in self._spelled(words, firsts, owners):
            self._owners[passage].append(owner)

    def search(self, texts: list[str]) -> set[tuple[int, int]]:
        """The number of the text and that of the item, for every pair that shares a run."""
        if not self._owners:
            return set()
        words, firsts, rows, hashes = self._windows(texts)
        known = (
            self._hashes.take(np.searchsorted(self._hashes, hashes), mode="clip")
            == hashes
        )
        found = set(self._spelled(words, firsts[known], rows[known]))
        return {
            (row, item)
            for row, passage in found
            for item in self._owners.get(passage, ())
        }

    def _windows(
        self, texts: list[str]
    ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        words = Words(pa.array(texts, pa.large_string()))
        firsts, owners = words.window_starts(self._width)
        return (
            words,
            firsts,
            owners,
            hashing.window_hashes(words.hashes(), self._width)[firsts],
        )

    def _spelled(
        self, words: Words, firsts: np.ndarray, owners: np.ndarray
    ) -> Iterator[tuple]:
        passages = cut(
            words.content, words.starts[firsts], words.ends[firsts + self._width - 1]
        )
        return zip(owners.tolist(), passages.to_pylist())


class PhraseIndex:
    """Some ``phrases``, which count only where they cut no word. An empty one is never found."""

    def __init__(self, phrases: list[str]) -> None:
        self._owners = defaultdict(list)
        self._automaton = ahocorasick.Automaton()
        for number, phrase in enumerate(phrases):
            if phrase:
                self._owners[phrase].append(number)
                self._automaton.add_word(phrase, phrase)
        self._automaton.make_automaton()

    def search(self, texts: list[str]) -> set[tuple[int, int]]:
        """The number of the text and that of the phrase, for every phrase that a text holds."""
        if not self._owners:
            return set()
        found = {
            (row, phrase)
            for row, text in enumerate(texts)
            for last, phrase in self._automaton.iter(text)
            if not _splits_word(text, last + 1 - len(phrase))
            and not _splits_word(text, last + 1)
        }
        return {
            (row, number) for row, phrase in found for number in self._owners[phrase]
        }


def _splits_word(text: str, at: int) -> bool:
    return 0 < at < len(text) and text[at - 1 : at + 1].isalnum()
