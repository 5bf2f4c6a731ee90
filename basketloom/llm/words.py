"""A batch of texts as flat arrays of bytes and words, for use inside tasks.

A word is a maximal run of characters other than the space and U+0009 to U+000D.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from basketloom.functions import ragged
from basketloom.llm import hashing

# The arrays made from a portion take some tens of times its size.
BATCH_BYTES = 1 << 19
_LONG_WORD_BYTES = 32
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], budget: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``text`` fits ``budget``; a longer text comes alone, whole."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch["text"]).fill_null(0))
        for rows in ragged.batch_slices(sizes, budget):
            yield batch[rows]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries, and the bounds of each among them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def cut(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans of ``content``, which may overlap, as a column of binaries."""
    whole = content.tobytes()
    return pa.array(
        [whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def compute_set_digests(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 128-bit digest of each set of distinct 64-bit ``hashes``, whatever their order."""
    halves = [
        ragged.segment_sums(values, bounds, np.uint64)
        for values in (hashes, hashing.mix64(hashes))
    ]
    return to_binary(
        np.stack(halves, axis=1).ravel().view(np.uint8), 16 * np.arange(len(bounds))
    )


class Words:
    """All words of some texts, in order.

    ``starts`` and ``ends`` locate them in ``content``, and ``bounds`` says which each text has.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.content, self.byte_bounds = flatten_bytes(texts)
        inside = np.zeros(len(self.content) + 2, bool)
        np.logical_and(
            self.content != 32, self.content - np.uint8(9) > 4, out=inside[1:-1]
        )
        edges = np.flatnonzero(inside[:-1] != inside[1:])
        # Where one text runs into the next, a word ends and another starts.
        seams = np.unique(self.byte_bounds)
        seams = np.repeat(seams[inside[seams] & inside[seams + 1]], 2)
        edges = np.insert(edges, np.searchsorted(edges, seams), seams)
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self._inside = inside[1:-1]

    def named(self) -> tuple[np.ndarray, pa.Array]:
        """Each word's position among the distinct words of these texts, and those words."""
        words = to_binary(
            self.content[self._inside],
            ragged.lengths_to_offsets(self.ends - self.starts),
        )
        encoded = words.dictionary_encode()
        return np.asarray(encoded.indices).astype(np.int64), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task. It reads eight bytes at a time."""
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        eights = np.ndarray(len(self.content), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = hashing.mix64(
            eights[self.starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
        )
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            rest = lengths[longer] - done
            more = eights[self.starts[longer] + done] & _BYTE_PREFIX_MASKS.take(
                rest, mode="clip"
            )
            hashes[longer] = hashing.mix64(hashes[longer] + more)
            longer = longer[rest > 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                padded[self.starts[word] : self.ends[word]]
            )
        return hashing.mix64(hashes + lengths.view(np.uint64))

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Each position at which ``width`` words of one text start, and which text that is."""
        counts = np.maximum(self.counts - width + 1, 0)
        return ragged.concat_ranges(self.bounds[:-1], counts), ragged.segment_ids(
            counts
        )


class Lines:
    """The lines of the same texts: what lies between line feeds, so at least one for each text."""

    def __init__(self, words: Words) -> None:
        feeds = np.flatnonzero(words.content == 10)
        self.counts = np.diff(np.searchsorted(feeds, words.byte_bounds)) + 1
        self.owners = ragged.segment_ids(self.counts)
        self.numbers = ragged.concat_ranges(np.zeros_like(self.counts), self.counts)
        ends = np.sort(np.concatenate([words.byte_bounds[1:], feeds]))
        self.word_counts = np.diff(np.searchsorted(words.starts, ends), prepend=0)
