"""Prefilter a corpus to the candidate suffixes that need ranking."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions import ragged
from basketloom.functions.columns import hash_bucket
from basketloom.llm import anchors, documents
from basketloom.llm.anchors import ByteUnits, Windows, extract_excerpts, extract_regions
from basketloom.llm.distribution import group_by_shard, shard_count
from basketloom.llm.words import split_text_batches

SHARD_BYTES = 1 << 23
_PIECE_COLUMNS = f"origin {documents.ORIGIN_TYPE}, start int, end int, route long, lead int, text binary"


def find_candidate_pieces(docs: DataFrame, windows: Windows) -> DataFrame:
    """Return runs of possibly duplicate windows as ``origin, start, end, route, lead, text``.

    A piece with null ``text`` duplicates an earlier piece. The others partially overlap another
    piece with the same ``route`` key and still need ranking. Duplicates are resolved both before
    and after each shuffle, then spread across shards, so heavily duplicated text causes no skew.
    """
    recurring_regions = anchors.recurring_stretches(docs, windows)
    # An excerpt takes about four bytes per window, unless it has only one window.
    estimated_bytes = F.expr(
        f"bigint(end - start) * if(crowding > 1, {windows.width}, 4)"
    )
    total_bytes = (
        recurring_regions.select(F.inline("regions"))
        .agg(F.sum(estimated_bytes))
        .first()[0]
    )
    n_shards = shard_count(docs, total_bytes, SHARD_BYTES)

    def shard_by_key(pieces: DataFrame, key: str):
        fallback_shard = hash_bucket(F.xxhash64("origin", "start"), n_shards)
        shard = F.when(F.col("text").isNull(), fallback_shard).otherwise(
            hash_bucket(key, n_shards)
        )
        return group_by_shard(pieces.withColumn("shard", shard), n_shards)

    def split_into_excerpts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _nullify_duplicate_text(batches, across_buffers=True):
            if batch["text"].null_count:
                yield _to_piece_batch(batch)
            else:
                yield from _nullify_duplicate_text(
                    map(resolve_offsets, extract_excerpts([batch], windows))
                )

    def resolve_offsets(excerpts: pa.RecordBatch) -> pa.RecordBatch:
        starts = np.add(excerpts["start"], excerpts["shift"])
        counts = windows.counts(ByteUnits(excerpts["text"]))
        return _to_piece_batch(excerpts, start=starts, end=starts + counts)

    def trim_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _nullify_duplicate_text(
            map(_to_piece_batch, batches), across_buffers=True
        ):
            if batch["text"].null_count:
                yield batch
            else:
                for trimmed in _nullify_duplicate_text(
                    [_find_repeated_hash_runs(_filter_shared_routes(batch), windows)]
                ):
                    yield (
                        trimmed
                        if trimmed["text"].null_count
                        else _filter_shared_routes(trimmed)
                    )

    regions = anchors.join_regions(docs, recurring_regions).mapInArrow(
        lambda batches: _nullify_duplicate_text(extract_regions(batches, windows)),
        anchors.REGION_COLUMNS,
    )
    excerpts = shard_by_key(regions, "text").applyInArrow(
        split_into_excerpts, _PIECE_COLUMNS
    )
    return shard_by_key(excerpts, "route").applyInArrow(trim_excerpts, _PIECE_COLUMNS)


def _to_piece_batch(batch: pa.RecordBatch, **replaced) -> pa.RecordBatch:
    """Cast ``batch`` to the piece schema with ``replaced`` overrides; missing columns are null."""
    columns = {name: batch[name] for name in batch.schema.names} | replaced
    types = {
        "start": "int32",
        "end": "int32",
        "route": "int64",
        "lead": "int32",
        "text": "binary",
    }
    nulls = pa.nulls(batch.num_rows)
    typed = {
        name: pa.array(columns.get(name, nulls)).cast(dtype)
        for name, dtype in types.items()
    }
    return pa.record_batch({"origin": batch["origin"], **typed})


def _nullify_duplicate_text(
    batches: Iterable[pa.RecordBatch], across_buffers: bool = False
) -> Iterator[pa.RecordBatch]:
    """Set ``text`` to null for pieces that duplicate an earlier piece.

    Duplicates are detected per buffer, or across all buffers if ``across_buffers`` is set. In each
    output batch, ``text`` is either all null or all non-null.
    """
    buffer, buffered_bytes = [], 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            if batch["text"].null_count:
                yield batch.filter(batch["text"].is_null())
            buffer.append(batch.filter(batch["text"].is_valid()))
            buffered_bytes += buffer[-1].nbytes
        if (batch is None or buffered_bytes > SHARD_BYTES) and any(
            part.num_rows for part in buffer
        ):
            first_occurrences, duplicates = _split_first_and_duplicates(
                pa.concat_batches(buffer)
            )
            buffer, buffered_bytes = [], 0
            if duplicates.num_rows:
                yield duplicates
            if across_buffers and batch is not None:
                buffer.append(first_occurrences)
            else:
                yield first_occurrences


def _split_first_and_duplicates(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    is_null_id, doc_id, variant = pieces["origin"].flatten()
    sort_keys = [
        *map(np.asarray, (is_null_id, doc_id.fill_null(0), variant, pieces["start"]))
    ]
    order = np.lexsort(sort_keys[::-1])
    # Duplicate input rows produce identical pieces, so count each piece only once.
    order = order[ragged.run_starts(*(values[order] for values in sort_keys))]
    text_codes = np.asarray(pieces["text"].dictionary_encode().indices)[order]
    first_indices = np.unique(text_codes, return_index=True)[1]

    duplicate_rows = np.delete(order, first_indices)
    *doc_keys, starts = (values[duplicate_rows] for values in sort_keys)
    lengths = np.asarray(pieces["end"])[duplicate_rows] - starts
    run_starts = ragged.run_starts(
        *doc_keys, starts - ragged.lengths_to_offsets(lengths)[:-1]
    )
    ends = starts[run_starts] + np.add.reduceat(lengths, run_starts, dtype=np.int32)
    duplicates = pieces.take(duplicate_rows[run_starts])
    for name, values in (
        ("end", pa.array(ends)),
        ("text", pa.nulls(len(run_starts), pa.binary())),
    ):
        duplicates = duplicates.set_column(
            duplicates.schema.get_field_index(name), name, values
        )
    return pieces.take(order[first_indices]), duplicates


def _filter_shared_routes(pieces: pa.RecordBatch) -> pa.RecordBatch:
    return pieces.filter(ragged.duplicate_mask(np.asarray(pieces["route"])))


def _find_repeated_hash_runs(
    pieces: pa.RecordBatch, windows: Windows
) -> pa.RecordBatch:
    """Return the runs of windows whose hash occurs more than once in ``pieces``."""
    batches = split_text_batches([pieces], ByteUnits.portion_bytes)
    hashes = [windows.singly(ByteUnits(batch["text"]))[3] for batch in batches]
    if not hashes:
        return pieces
    units = ByteUnits(pieces["text"])
    counts = windows.counts(units)
    is_repeated = ragged.duplicate_mask(np.concatenate(hashes))
    piece_ids = ragged.segment_ids(counts)[is_repeated]
    positions = ragged.concat_ranges(units.bounds[:-1], counts)[is_repeated]
    run_starts = ragged.run_starts(positions - np.arange(len(positions)))
    lengths = np.diff(run_starts, append=len(piece_ids))
    piece_ids = piece_ids[run_starts]
    positions = positions[run_starts]

    pieces = pieces.take(piece_ids)
    shifts = positions - units.bounds[piece_ids]
    starts = np.asarray(pieces["start"]) + shifts
    texts = units.cut(positions, positions + lengths + windows.width - 1)
    anchor_offsets = np.asarray(pieces["lead"]) - shifts
    return _to_piece_batch(
        pieces, start=starts, end=starts + lengths, lead=anchor_offsets, text=texts
    )
