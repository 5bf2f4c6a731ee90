"""Approximate corpus-wide word frequencies, stored in a fixed-size table of hashed counters.

Hash collisions can overestimate a word's frequency but never underestimate it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.llm.distribution import group_by_shard
from basketloom.llm.words import Words, flatten_bytes, split_text_batches, to_binary

BLOCKS, BLOCK_COUNTERS = 64, 1 << 16
NUM_COUNTERS = BLOCKS * BLOCK_COUNTERS


def count_to_level(count):
    """Quantise a count, or an array of counts, to a one-byte logarithmic scale."""
    return (4 * np.log2(count + 1)).astype(np.uint8)


def counter_indices(hashes: np.ndarray) -> np.ndarray:
    """Map word hashes, or their low 32 bits, to counter indices."""
    return hashes.astype(np.int64) & NUM_COUNTERS - 1


def used_counter_mask(tokens: DataFrame) -> np.ndarray:
    """Return a mask of the counters any ``token`` maps to, collecting at most one bit for each."""
    bit_mask = F.expr("shiftleft(1L, token & 63)")
    bitmap_index = F.shiftright(F.col("token").bitwiseAND(NUM_COUNTERS - 1), 6)
    bitmap = np.zeros(NUM_COUNTERS // 64, "<i8")
    for index, bits in tokens.groupBy(bitmap_index).agg(F.bit_or(bit_mask)).collect():
        bitmap[index] = bits
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)


def word_frequency_levels(texts: DataFrame) -> np.ndarray:
    """Count the ASCII-lowercased words in ``text`` and return all counter levels (4 MB total)."""

    def count_words(batches):
        counters = np.zeros(NUM_COUNTERS, np.int64)
        for batch in split_text_batches(batches):
            np.add.at(
                counters,
                counter_indices(Words(pc.ascii_lower(batch["text"])).hashes()),
                1,
            )
        indices = np.flatnonzero(counters)
        bounds = np.searchsorted(indices, BLOCK_COUNTERS * np.arange(BLOCKS + 1))
        packed = counters[indices] * BLOCK_COUNTERS + indices % BLOCK_COUNTERS
        packed_blocks = to_binary(packed.view(np.uint8), 8 * bounds)
        yield pa.record_batch(
            {"shard": np.arange(BLOCKS, dtype=np.int32), "used": packed_blocks}
        )

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(BLOCK_COUNTERS, np.int64)
        for batch in batches:
            counts, indices = np.divmod(
                flatten_bytes(batch["used"])[0].view(np.int64), BLOCK_COUNTERS
            )
            np.add.at(counters, indices, counts)
        yield pa.record_batch(
            {"block": [key[0].as_py()], "levels": [count_to_level(counters).tobytes()]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "shard int, used binary"
    )
    blocks = group_by_shard(partial_counts, BLOCKS).applyInArrow(
        merge_counts, "block long, levels binary"
    )
    levels = np.zeros((BLOCKS, BLOCK_COUNTERS), np.uint8)
    for block, level_bytes in blocks.collect():
        levels[block] = np.frombuffer(level_bytes, np.uint8)
    return levels.ravel()
