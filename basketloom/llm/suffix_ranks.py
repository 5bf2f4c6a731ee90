"""Exact substring deduplication on bytes, using suffix ranking by prefix doubling.

Each round sorts positions by the pair of their own rank and the rank at a given offset, which
doubles the ranked prefix length (Manber and Myers, 1993). A position is discarded once its rank is
unique (Dementiev et al., 2008), and the rounds stop when the prefix length reaches the threshold.

Sorting every byte position would shuffle the corpus hundreds of times, so three exact optimizations
are applied first. Suffixes proven unique by a hash are filtered out. Identical pieces of text have
identical ranks, so only the first is ranked and the rest are marked as duplicates. Equal strings
share a ``route`` key, so partitioning by it once serves all rounds without another shuffle.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.llm import anchors, documents
from basketloom.llm.distribution import (
    shard_count,
    materialize_to_storage,
    stores_only_result,
)
from basketloom.llm.suffix_pieces import find_candidate_pieces
from basketloom.llm.words import split_text_batches

WINDOWS_PER_TASK = 600_000
_POSITION_COLUMNS = ("route", "excerpt", "lead", "n_windows", "position")


def remove_repeated_bytes(
    docs: DataFrame, threshold: int = 100, seed: int = 32
) -> DataFrame:
    """Remove repeated substrings, returning ``doc_id, n_bytes, n_removed, spans, kept`` per row.

    A byte is removed if it falls in a window of ``threshold`` UTF-8 bytes that also starts earlier
    in the input, ordered by document id and then by position. Occurrences may overlap but never
    cross documents. ``spans`` holds the maximal removed half-open ranges. ``kept`` holds the
    remaining bytes, as binary because a span boundary may split a character.

    Nothing is removed from null, empty or short text. Rows with the same id and text are not
    deduplicated against each other. ``seed`` is the maximum initial prefix length in bytes and
    affects only performance.
    """
    schema = f"doc_id long, n_bytes long, n_removed long, spans {documents.SPANS_TYPE}, kept binary"
    docs_with_spans = documents.with_spans(docs, repeated_spans(docs, threshold, seed))
    return docs_with_spans.mapInArrow(_remove_spans, schema)


@stores_only_result
def repeated_spans(docs: DataFrame, threshold: int, seed: int) -> DataFrame:
    """Return ``origin, spans`` for the documents that repeat an earlier substring."""
    if threshold < 2 or seed < 1:
        raise ValueError("threshold must be at least 2 and seed at least 1")
    windows = anchors.Windows(anchors.ByteUnits, threshold)
    pieces = materialize_to_storage(find_candidate_pieces(docs, windows))
    known_duplicates = pieces.filter(F.col("text").isNull()).select(
        "origin", "start", "end"
    )
    candidates = pieces.filter(F.col("text").isNotNull())
    duplicates = known_duplicates.union(
        _find_duplicate_windows(candidates, threshold, seed)
    )
    return documents.collect_spans(
        duplicates.withColumn("end", F.col("end") + threshold - 1)
    )


def doubling_rounds(threshold: int, seed: int) -> list[tuple[int, int]]:
    """Return the already ranked prefix length and the offset of the paired rank for each round."""
    lengths = [math.ceil(threshold / 2), threshold]
    while lengths[0] > seed:
        lengths.insert(0, math.ceil(lengths[0] / 2))
    return [
        (current, target - current) for current, target in zip(lengths, lengths[1:])
    ]


def _find_duplicate_windows(
    excerpts: DataFrame, threshold: int, seed: int
) -> DataFrame:
    """Return ``origin, start, end`` for runs of windows that share a rank with an earlier one."""
    excerpts = excerpts.withColumn("n_windows", F.col("end") - F.col("start"))
    n_partitions = shard_count(
        excerpts, excerpts.agg(F.sum("n_windows")).first()[0], WINDOWS_PER_TASK
    )
    route_window = Window.partitionBy("route")
    excerpt_number = F.row_number().over(route_window.orderBy("origin", "start"))
    numbered = excerpts.repartition(n_partitions, "route").withColumn(
        "excerpt", excerpt_number
    )

    (length, offset), *remaining_rounds = doubling_rounds(threshold, seed)
    offsets = [round_offset for _, round_offset in remaining_rounds]
    position = F.col("position")
    # The initial prefixes are short enough to use directly as ranks.
    pairs = (
        numbered.withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.length("text") - 1))
        )
        .filter(_is_needed(position, offsets))
        .select(
            *_POSITION_COLUMNS,
            F.substring("text", position + 1, F.lit(length)).alias("left"),
            F.substring("text", position + 1 + offset, F.lit(length)).alias("right"),
        )
    )
    ranks = _rerank(pairs)
    while offsets:
        ranks = _rerank(_pair_ranks(ranks, offsets.pop(0), offsets))

    duplicates = (
        ranks.filter(F.col("rank") < F.col("excerpt"))
        .groupBy("route", "excerpt")
        .agg(F.collect_list("position").alias("positions"))
    )
    locations = excerpts.select(
        "route", "origin", "start", excerpt_number.alias("excerpt")
    )
    next_positions = F.transform("positions", lambda pos: pos + 1)
    runs = F.arrays_zip(
        F.sort_array(F.array_except("positions", next_positions)).alias("first"),
        F.sort_array(F.array_except(next_positions, "positions")).alias("after"),
    )
    return (
        duplicates.join(locations, ["route", "excerpt"])
        .select("origin", "start", F.inline(runs))
        .selectExpr("origin", "start + first AS start", "start + after AS end")
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Rank positions by their ``left, right`` pair and drop those whose pair is unique.

    Positions are compared only at the same distance from a shared anchor, since no others can
    belong to equal windows. The new rank is the number of the earliest excerpt with the same pair.
    """
    key_cols = ["route", "distance", "left", "right"]
    # A leading hash column lets the sort resolve nearly every comparison on an eight-byte prefix.
    pair_window = Window.partitionBy("sort_prefix", *key_cols)
    return (
        pairs.withColumn("distance", F.col("position") - F.col("lead"))
        .withColumn("sort_prefix", F.xxhash64(*key_cols))
        .select(
            *_POSITION_COLUMNS,
            F.min("excerpt").over(pair_window).alias("rank"),
            F.count("*").over(pair_window).alias("ties"),
        )
        .filter(F.col("ties") > 1)
    )


def _pair_ranks(
    ranks: DataFrame, offset: int, remaining_offsets: list[int]
) -> DataFrame:
    """Pair each position's rank with the rank ``offset`` bytes ahead.

    A position missing either rank is unique and is dropped.
    """
    stacked = F.expr(f"stack(2, position, rank, NULL, position - {offset}, NULL, rank)")
    return (
        ranks.select(
            *_POSITION_COLUMNS[:-1], stacked.alias("position", "left", "right")
        )
        .filter(_is_needed(F.col("position"), remaining_offsets))
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.max("left").alias("left"), F.max("right").alias("right"))
        .dropna(subset=["left", "right"])
    )


def _is_needed(position: Column, remaining_offsets: list[int]) -> Column:
    """Return whether later rounds need the rank at ``position`` for a window of its excerpt."""
    reachable_shifts = {0}
    for offset in remaining_offsets:
        reachable_shifts |= {shift + offset for shift in reachable_shifts}
    needed = F.lit(False)
    for shift in sorted(reachable_shifts):
        needed |= (position >= shift) & (position - shift < F.col("n_windows"))
    return needed


def _remove_spans(batches):
    for batch in split_text_batches(batches):
        texts = batch["text"].to_pylist()
        deduped_texts = [
            b"".join(text[gap] for gap in documents.uncovered_slices(spans, len(text)))
            for text, spans in zip(texts, batch["spans"].to_pylist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "n_removed": [
                    len(text) - len(deduped)
                    for text, deduped in zip(texts, deduped_texts)
                ],
                "spans": batch["spans"],
                "kept": deduped_texts,
            }
        )
