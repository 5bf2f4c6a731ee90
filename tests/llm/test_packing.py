import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketloom.llm.packing import SEQUENCE_COSTS, best_fit_decreasing, pack_sequences
from basketloom.scratch import create_local_dataframe

COSTS = {4: 6.0, 10: 11.0, 16: 20.0}
LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def test_best_fit_decreasing_on_known_example():
    # 12 needs the largest capacity. 7 and 5 each open a sequence with the lowest cost per token,
    # and the rest fill the free space where they fit.
    sequences, offsets, capacities = best_fit_decreasing([12, 7, 5, 4, 3, 3, 3], COSTS)
    assert sequences.tolist() == [0, 1, 2, 0, 1, 2, 3]
    assert offsets.tolist() == [0, 0, 0, 12, 7, 5, 0]
    assert capacities.tolist() == [16, 10, 10, 4]


def test_sequence_shrinks_to_smallest_sufficient_capacity():
    assert best_fit_decreasing([6, 6], {6: 7.0, 10: 8.0})[2].tolist() == [6, 6]


@given(st.lists(st.integers(0, 16), max_size=40))
def test_each_chunk_is_assigned_to_best_fit_sequence(sizes):
    sizes = sorted(sizes, reverse=True)
    free_space = []
    for size, sequence in zip(sizes, best_fit_decreasing(sizes, {16: 1.0})[0]):
        candidates = [space for space in free_space if space >= size]
        if not candidates:
            free_space.append(16)
        assert free_space[sequence] == min(candidates, default=16)
        free_space[sequence] -= size


def test_packs_every_token_once_with_low_padding(spark):
    rng = random.Random(0)
    rows = [(n, int(rng.lognormvariate(6, 1.1))) for n in range(3_000)]
    rows += [(None, 5), (-1, None), (-2, 0), (-3, 8192), (-4, 100_000), (7, 1)] + [
        (-5, 30)
    ] * 5_000
    extra_columns = dict.fromkeys(["count", "copy"], F.lit(0))
    lengths = create_local_dataframe(spark, rows, LENGTHS_SCHEMA).withColumns(
        extra_columns
    )
    chunks = pack_sequences(lengths, shard_pieces=2_000).collect()
    repartitioned_chunks = pack_sequences(
        lengths.repartition(5), shard_pieces=2_000
    ).collect()
    assert Counter(repartitioned_chunks) == Counter(chunks)

    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in chunks:
        by_document[chunk.doc_id, chunk["copy"]].append(
            (chunk.token_start, chunk.n_tokens)
        )
        by_sequence[chunk.sequence_id, chunk.capacity].append(
            (chunk.offset, chunk.n_tokens)
        )
    assert sorted(by_document.pop((7, 0))) == [(0, 1), (0, rows[7][1])]

    def get_contiguous_length(spans: list[tuple]) -> int:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        return end

    totals = Counter(
        (key[0], get_contiguous_length(spans)) for key, spans in by_document.items()
    )
    assert totals == Counter((doc_id, n or 0) for doc_id, n in rows if doc_id != 7)
    for (_, capacity), spans in by_sequence.items():
        assert capacity == min(
            size for size in SEQUENCE_COSTS if size >= get_contiguous_length(spans)
        )
    assert sum(n or 0 for _, n in rows) > 0.98 * sum(
        capacity for _, capacity in by_sequence
    )


def test_empty_input_produces_no_sequences(spark):
    assert pack_sequences(create_local_dataframe(spark, [], LENGTHS_SCHEMA)).isEmpty()
