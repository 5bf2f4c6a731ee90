"""Count 64-bit hashes across a large corpus and join the counts back to their source blocks.

A plain aggregation and join would need several rows per hash. Instead, each block of documents
pre-aggregates its hashes locally and shuffles them as packed arrays, one per shard. Even a hash
that occurs in every document is therefore sent to its shard only once per block.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions import ragged
from basketloom.llm.distribution import group_by_shard, shard_count
from basketloom.llm.words import flatten_bytes, to_binary

HASH_COUNT_COLUMNS = "hashes binary, counts binary, slots binary, n_hashes long"
HASHES_PER_SHARD = 1_000_000


def count_block_hashes(hashes: np.ndarray) -> dict[str, list]:
    """Count the hashes of one block, returning a single row of ``HASH_COUNT_COLUMNS``."""
    unique_hashes, inverse_indices, counts = np.unique(
        hashes.view(np.uint64), return_inverse=True, return_counts=True
    )
    return {
        "hashes": [unique_hashes.tobytes()],
        "counts": [counts.astype(np.uint32).tobytes()],
        "slots": [inverse_indices.astype(np.uint32).tobytes()],
        "n_hashes": [len(unique_hashes)],
    }


def with_corpus_counts(blocks: DataFrame) -> DataFrame:
    """Join corpus-wide hash totals onto ``blocks`` for ``corpus_counts`` to read.

    ``blocks`` must be materialized and have the ``HASH_COUNT_COLUMNS`` and a unique ``block`` id.
    """
    n_shards = shard_count(
        blocks, blocks.agg(F.sum("n_hashes")).first()[0], HASHES_PER_SHARD
    )

    def split_by_shard(batches):
        for batch in batches:
            for block_id, hashes, counts in zip(*batch.columns):
                hashes = np.frombuffer(hashes.as_py(), np.uint64)
                shard_ids = ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(
                    np.int32
                )
                offsets = np.append(ragged.run_starts(shard_ids), len(shard_ids))
                yield pa.record_batch(
                    {
                        "block": np.full(len(offsets) - 1, block_id.as_py()),
                        "shard": shard_ids[offsets[:-1]],
                        "hashes": to_binary(hashes.view(np.uint8), 8 * offsets),
                        "counts": to_binary(
                            np.frombuffer(counts.as_py(), np.uint8), 4 * offsets
                        ),
                    }
                )

    def sum_shard_counts(shard: pa.Table) -> pa.Table:
        hashes, _ = flatten_bytes(shard["hashes"].combine_chunks())
        counts, offsets = flatten_bytes(shard["counts"].combine_chunks())
        hash_ids = np.unique(hashes.view(np.uint64), return_inverse=True)[1]
        totals = np.minimum(
            np.bincount(hash_ids, counts.view(np.uint32)), 2**32 - 1
        ).astype(np.uint32)
        packed = to_binary(totals[hash_ids].view(np.uint8), offsets)
        return shard.select(["block", "shard"]).append_column("totals", packed)

    partial_counts = blocks.select("block", "hashes", "counts").mapInArrow(
        split_by_shard, "block long, shard int, hashes binary, counts binary"
    )
    sorted_by_shard = F.sort_array(F.collect_list(F.struct("shard", "totals")))
    totals = (
        group_by_shard(partial_counts, n_shards)
        .applyInArrow(sum_shard_counts, "block long, shard int, totals binary")
        .groupBy("block")
        .agg(sorted_by_shard["totals"].alias("totals"))
    )
    return blocks.drop("hashes", "counts").join(totals, "block")


def corpus_counts(block: dict[str, pa.Scalar]) -> np.ndarray:
    """Return the corpus-wide count of each hash passed to ``count_block_hashes``.

    Counts are capped at 2**32 - 1.
    """
    totals = flatten_bytes(block["totals"].values)[0].view(np.uint32)
    return totals[np.frombuffer(block["slots"].as_buffer(), np.uint32)].astype(np.int64)
