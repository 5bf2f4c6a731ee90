"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

import bisect
import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.columns import hash_bucket, explode_range
from basketloom.llm.byte_bpe import ByteBpe
from basketloom.llm.distribution import group_by_shard, materialize_to_storage
from basketloom.llm.token_counts import token_count

# Cost of each sequence length, in tokens: fixed overhead, the tokens, and quadratic attention.
SEQUENCE_COSTS = {
    size: 256 + size + size * size / 65_536 for size in (512, 1024, 2048, 4096, 8192)
}
_COPIES_PER_BATCH = 4096


def pack_documents(docs: DataFrame, tokenizer: ByteBpe, **kwargs) -> DataFrame:
    """Run ``pack_sequences`` on the exact token count of each full text."""
    lengths = docs.select(
        "doc_id", token_count(F.col("text"), tokenizer).alias("n_tokens")
    )
    return pack_sequences(lengths, **kwargs)


def pack_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 5_000,
) -> DataFrame:
    """Assign every token of ``lengths`` (``doc_id, n_tokens``) to a sequence.

    Returns one row per document chunk: ``doc_id, copy, token_start, n_tokens`` identify its tokens,
    and ``sequence_id, offset, capacity`` give their placement. The keys of ``costs`` are the allowed
    capacities. A document is split only if it exceeds the largest, and only at multiples of it.

    Chunks are hash-partitioned into shards of about ``shard_pieces`` and packed independently;
    each shard wastes little more than one sequence compared with global packing. The result does
    not depend on input partitioning. A document with a zero or null token count produces one empty
    chunk. Duplicate rows are all packed, and numbered by ``copy``.
    """
    if not costs or min(costs) < 1 or shard_pieces < 1:
        raise ValueError("there must be a capacity, and all sizes must be positive")
    costs, max_capacity = dict(costs), max(costs)
    total_tokens = F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("total")
    copy_counts = lengths.groupBy(
        F.col("doc_id").cast("long").alias("doc_id"), total_tokens
    ).count()
    copy_offset = F.col("batch").cast("long") * _COPIES_PER_BATCH
    token_start = F.col("piece").cast("long") * max_capacity
    chunks = materialize_to_storage(
        copy_counts.withColumn(
            "batch", explode_range(F.ceil(F.col("count") / _COPIES_PER_BATCH))
        )
        .withColumn(
            "copy",
            explode_range(
                F.least(F.col("count") - copy_offset, F.lit(_COPIES_PER_BATCH))
            ),
        )
        .withColumn(
            "piece",
            explode_range(F.greatest(F.ceil(F.col("total") / max_capacity), F.lit(1))),
        )
        .select(
            "doc_id",
            (copy_offset + F.col("copy")).alias("copy"),
            token_start.alias("token_start"),
            F.least(F.col("total") - token_start, F.lit(max_capacity)).alias(
                "n_tokens"
            ),
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("doc_id", "copy", "token_start")
        ]
        shard = shard.sort_by([("n_tokens", "descending"), *tiebreakers])
        sequences, offsets, capacities = best_fit_decreasing(
            shard["n_tokens"].to_pylist(), costs
        )
        return (
            shard.drop_columns("shard")
            .append_column(
                "sequence_id", pa.array(shard["shard"][0].as_py() << 32 | sequences)
            )
            .append_column("offset", pa.array(offsets))
            .append_column("capacity", pa.array(capacities[sequences]))
        )

    n_shards = max(1, math.ceil(chunks.count() / shard_pieces))
    sharded = chunks.withColumn(
        "shard", hash_bucket(F.struct(*chunks.columns), n_shards)
    )
    columns = [*chunks.columns, "sequence_id", "offset", "capacity"]
    return group_by_shard(sharded, n_shards).applyInArrow(
        pack_shard, ", ".join(f"{name} long" for name in columns)
    )


def best_fit_decreasing(
    sizes: list[int], costs: dict[int, float]
) -> tuple[np.ndarray, ...]:
    """Return each chunk's sequence and offset, and each sequence's capacity.

    ``sizes`` must be in descending order. Each chunk goes into the open sequence, of any capacity,
    where it leaves the least free space. If none fits, a new sequence is opened at the capacity
    with the lowest cost per remaining token it can hold. Finally, every sequence is shrunk to the
    cheapest capacity that holds its contents.
    """
    used_tokens, placements, remaining_tokens = [], [], sum(sizes)
    free_spaces = []
    sequences_by_space = defaultdict(list)

    def find_cheapest_capacity(min_capacity: int, per_token: bool) -> int:
        def cost_key(capacity: int) -> tuple[float, int]:
            usable_tokens = max(min(capacity, remaining_tokens), 1) if per_token else 1
            return costs[capacity] / usable_tokens, capacity

        return min(
            (capacity for capacity in costs if capacity >= min_capacity), key=cost_key
        )

    for size in sizes:
        index = bisect.bisect_left(free_spaces, size)
        if index < len(free_spaces):
            free_space = free_spaces[index]
            sequence = sequences_by_space[free_space].pop()
            if not sequences_by_space[free_space]:
                del free_spaces[index]
        else:
            free_space = find_cheapest_capacity(size, per_token=True)
            sequence = len(used_tokens)
            used_tokens.append(0)
        placements.append((sequence, used_tokens[sequence]))
        used_tokens[sequence] += size
        remaining_tokens -= size
        if not sequences_by_space[free_space - size]:
            bisect.insort(free_spaces, free_space - size)
        sequences_by_space[free_space - size].append(sequence)

    sequences, offsets = np.array(placements, np.int64).reshape(-1, 2).T
    return (
        sequences,
        offsets,
        np.array(
            [find_cheapest_capacity(used, False) for used in used_tokens], np.int64
        ),
    )
