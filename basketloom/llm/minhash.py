"""b-bit MinHash sketches of word shingles (Li and König, 2010)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketloom.functions import ragged
from basketloom.functions.arrays import to_vectors
from basketloom.llm import hashing
from basketloom.llm.words import Words, compute_set_digests, split_text_batches

SKETCH_COLUMNS = (
    "n_shingles long, digest binary, buckets array<long>, signature array<long>"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and sketching for near-duplicate detection.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, with ASCII letters
    lowercased. A shorter document is a single shingle, and one without words has none. For a pair
    at ``threshold``, LSH banding and the similarity estimate each have a false negative
    probability of at most ``miss``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bits: int = 2
    band_rows: int = 6
    miss: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold < 1
            or min(self.shingle_words, self.bits, self.band_rows) < 1
        ):
            raise ValueError(
                "threshold must lie between 0 and 1, and sizes be at least 1"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.miss) / math.log1p(-(self.threshold**self.band_rows))
        )

    @property
    def minima(self) -> int:
        """The number of MinHash values needed for all bands, rounded up to fill 64-bit words."""
        return 64 * math.ceil(self.bands * self.band_rows / 64)

    @property
    def least_estimate(self) -> float:
        """The estimate that a pair at the threshold reaches with probability >= 1 - ``miss``."""
        n = self.minima
        p_diff = (1 - self.threshold) * (1 - 2.0**-self.bits)
        tail_prob = 0.0
        for k in range(n, -1, -1):
            log_binom = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
            tail_prob += math.exp(
                log_binom + k * math.log(p_diff) + (n - k) * math.log1p(-p_diff)
            )
            if tail_prob > self.miss:
                break
        return self.estimate(k + 0.5)

    def estimate(self, mismatches):
        """Estimate Jaccard similarity from the number of MinHash values whose low bits differ.

        ``mismatches`` may be a number, array or Column. The estimate corrects for unequal values
        whose low bits collide by chance.
        """
        return 1 - mismatches / (self.minima * (1 - 2.0**-self.bits))

    def estimate_column(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two signature columns."""
        n_words, mismatches = self.minima // 64, F.lit(0)
        for word in range(n_words):
            diff_bits = F.lit(0)
            for i in range(word, self.bits * n_words, n_words):
                diff_bits = diff_bits.bitwiseOR(left[i].bitwiseXOR(right[i]))
            mismatches += F.bit_count(diff_bits)
        return self.estimate(mismatches)

    def estimate_rows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the row-wise Jaccard similarity of two signature matrices."""
        planes = (
            (left ^ right).view(np.uint64).reshape(-1, self.bits, self.minima // 64)
        )
        return self.estimate(
            np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of a text."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def are_similar(self, left: set, right: set) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(left & right)
        union = len(left) + len(right) - overlap
        return overlap > 0 and overlap >= union * Fraction(str(self.threshold))

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map batches of ``origin, text`` to ``origin`` and the ``SKETCH_COLUMNS``.

        ``buckets`` has one hash per band, computed from its untruncated MinHash values.
        ``signature`` packs the rehashed values as bit planes, starting with the lowest bit.
        """
        random = hashing.mix64(
            np.arange(1, self.minima + 1, dtype=np.uint64) + (self.seed << 32)
        )
        multipliers = (random >> 32).astype(np.uint32) | 1
        for batch in split_text_batches(batches):
            hashes, offsets = self.hashed_sets(batch["text"])
            non_empty = np.flatnonzero(np.diff(offsets))
            values = (hashes >> 32).astype(np.uint32)
            starts = offsets[non_empty]
            minhashes = np.zeros((self.minima, batch.num_rows), np.uint64)
            for row, multiplier in zip(minhashes, multipliers):
                row[non_empty] = np.minimum.reduceat(values * multiplier, starts)

            buckets = np.arange(self.bands, dtype=np.uint64)[:, None]
            for row in range(self.band_rows):
                buckets = (
                    hashing.mix64(buckets)
                    + minhashes[row :: self.band_rows][: self.bands]
                )
            # Rehash first: two shingles' low bits collide under either all odd multipliers or none.
            rehashed = hashing.mix64(minhashes) >> 32
            planes = (
                np.concatenate([rehashed >> bit & 1 for bit in range(self.bits)]) > 0
            )
            packed = np.ascontiguousarray(np.packbits(planes.T, axis=1)).view(np.int64)
            yield pa.record_batch(
                {
                    "origin": batch["origin"],
                    "n_shingles": np.diff(offsets),
                    "digest": compute_set_digests(hashes, offsets),
                    "buckets": to_vectors(buckets.view(np.int64).T),
                    "signature": to_vectors(packed),
                }
            )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets."""
        words = Words(pc.ascii_lower(texts))
        width = self.shingle_words
        # Zero-pad short texts so that each forms a single shingle.
        offsets = ragged.lengths_to_offsets(np.maximum(words.counts, width))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[ragged.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        hashes = hashing.window_hashes(padded, width)
        counts = np.where(words.counts > 0, np.diff(offsets) - width + 1, 0)
        sorted_hashes = [
            np.sort(hashes[start : start + n]) for start, n in zip(offsets, counts)
        ]
        hashes, text_ids = np.concatenate(sorted_hashes), ragged.segment_ids(counts)
        distinct = ragged.run_starts(text_ids, hashes)
        sizes = np.bincount(text_ids[distinct], minlength=len(counts))
        return hashes[distinct], ragged.lengths_to_offsets(sizes)
