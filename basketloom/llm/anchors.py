"""Find candidate duplicate spans in a corpus without shuffling every window.

A window is a fixed number of consecutive units (words or bytes). Its *anchor* is its minimizer
(Roberts et al., 2004): the shorter n-gram inside it with the smallest hash. Identical windows have
the same anchor at the same offset, and adjacent windows usually share an anchor. As a result:

* A window whose anchor occurs only once in the corpus is unique and can be pruned.
* The remaining windows are grouped into *excerpts*, runs of consecutive windows sharing an anchor.
  Each window belongs to one excerpt, and identical windows get the same shuffle key (*route*).
* To limit skew, each window with a hot anchor becomes its own excerpt, keyed by its own hash. No
  key therefore has more than ``CROWDED`` distinct excerpts, however often they occur.

Hashes only select candidates for comparison, so collisions affect run time but not results.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions import ragged
from basketloom.functions.arrays import to_lists
from basketloom.llm import documents, hashing
from basketloom.llm.distribution import materialize_to_storage, stores_only_result
from basketloom.llm.tallies import (
    HASH_COUNT_COLUMNS,
    corpus_counts,
    count_block_hashes,
    with_corpus_counts,
)
from basketloom.llm.words import (
    BATCH_BYTES,
    Words,
    cut,
    flatten_bytes,
    split_text_batches,
)

CROWDED = 2_000
BLOCK_BYTES = 1 << 22
REGION_COLUMNS = (
    f"origin {documents.ORIGIN_TYPE}, start int, end int, crowding long, text binary"
)
EXCERPT_COLUMNS = "shift int, route long, lead int, text binary"


class ByteUnits:
    """A batch of texts represented as byte sequences."""

    portion_bytes = 1 << 17

    def __init__(self, texts: pa.Array) -> None:
        self._content, self.bounds = flatten_bytes(texts)

    def hashes(self, width: int) -> np.ndarray:
        """Hash the ``width`` bytes starting at each position, ignoring text boundaries."""
        if min(width, len(self._content)) < 8:
            return hashing.window_hashes(self._content.astype(np.uint64), width)
        uint64_view = np.ndarray(
            len(self._content) - 7, "<u8", self._content, strides=(1,)
        )
        return hashing.window_hashes(uint64_view.copy(), width, covered=8)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte spans as a binary array."""
        return cut(self._content, starts, ends)


class WordUnits:
    """A batch of texts represented as word sequences."""

    portion_bytes = BATCH_BYTES

    def __init__(self, texts: pa.Array) -> None:
        self._words = Words(texts)
        self.bounds = self._words.bounds

    def hashes(self, width: int) -> np.ndarray:
        """Hash the ``width`` words starting at each position, ignoring text boundaries."""
        return hashing.window_hashes(self._words.hashes(), width)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given word spans as a binary array, with single spaces between words."""
        spans = cut(
            self._words.content, self._words.starts[starts], self._words.ends[ends - 1]
        )
        return pa.array(
            [b" ".join(span.split()) for span in spans.to_pylist()], pa.binary()
        )


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``width`` units, with anchors of ``anchor_width`` units."""

    units: type[ByteUnits] | type[WordUnits]
    width: int

    def __post_init__(self) -> None:
        if not 0 < self.width < 1 << 16:
            raise ValueError("a window must have from 1 to 65,535 units")

    @property
    def anchor_width(self) -> int:
        """Anchor length: long enough to be selective, short enough for many windows to share."""
        return max(1, self.width * 2 // 5)

    def counts(self, units: ByteUnits | WordUnits) -> np.ndarray:
        """Return the number of windows in each text."""
        return np.maximum(np.diff(units.bounds) - self.width + 1, 0)

    def runs(self, units: ByteUnits | WordUnits) -> tuple[np.ndarray, ...]:
        """Group consecutive windows that share an anchor into runs.

        Returns each run's text index, start, exclusive end, anchor hash and anchor offset.
        """
        hashes = units.hashes(self.anchor_width)
        anchors = hashing.window_argmin(hashes, self.width - self.anchor_width + 1)
        starts = np.union1d(
            ragged.run_starts(anchors), units.bounds[units.bounds < len(anchors)]
        )
        text_ids = np.searchsorted(units.bounds, starts, "right") - 1
        ends = starts + np.diff(starts, append=len(anchors))
        ends = np.minimum(ends, units.bounds[text_ids + 1] - self.width + 1)
        non_empty = ends > starts
        text_ids = text_ids[non_empty]
        starts = starts[non_empty]
        ends = ends[non_empty]
        # Minimizer hashes are biased towards small values, so rehash them.
        anchor_hashes = hashing.mix64(hashes[anchors[starts]]).view(np.int64)
        return text_ids, starts, ends, anchor_hashes, anchors[starts] - starts

    def singly(self, units: ByteUnits | WordUnits) -> tuple[np.ndarray, ...]:
        """Return the same arrays as ``runs``, treating each window as its own run and anchor."""
        counts = self.counts(units)
        starts = ragged.concat_ranges(units.bounds[:-1], counts)
        hashes = units.hashes(self.width)[starts].view(np.int64)
        return (
            ragged.segment_ids(counts),
            starts,
            starts + 1,
            hashes,
            np.zeros_like(starts),
        )


@stores_only_result
def recurring_stretches(docs: DataFrame, windows: Windows) -> DataFrame:
    """Find each document's window ranges with repeated anchors, returning ``origin, regions``.

    A region's ``start`` and ``end`` bound its window positions. ``crowding`` is its highest anchor
    frequency divided by ``CROWDED`` and rounded up, so a value above 1 indicates hot anchors.
    """

    def compute_anchors(batches):
        for block in split_text_batches(batches, BLOCK_BYTES):
            parts = []
            for batch in split_text_batches([block], windows.units.portion_bytes):
                units = windows.units(batch["text"])
                _, starts, ends, anchors, _ = windows.runs(units)
                parts.append(
                    (windows.counts(units), (ends - starts).astype(np.uint16), anchors)
                )
            n_windows, run_lengths, anchors = map(np.concatenate, zip(*parts))
            yield pa.record_batch(
                {
                    "origins": to_lists(block["origin"], [block.num_rows]),
                    "n_windows": [n_windows.tobytes()],
                    "run_lengths": [run_lengths.tobytes()],
                    **count_block_hashes(anchors),
                }
            )

    def find_recurring_regions(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                yield _find_block_regions(
                    {name: batch[name][row] for name in batch.schema.names}
                )

    origin_type = documents.ORIGIN_TYPE
    schema = f"origins array<{origin_type}>, n_windows binary, run_lengths binary, {HASH_COUNT_COLUMNS}"
    blocks = docs.select(documents.origin_key(), documents.text()).mapInArrow(
        compute_anchors, schema
    )
    blocks = materialize_to_storage(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )
    schema = f"origin {origin_type}, regions array<struct<start: int, end: int, crowding: long>>"
    return (
        with_corpus_counts(blocks)
        .mapInArrow(find_recurring_regions, schema)
        .dropDuplicates(["origin"])
    )


def join_regions(docs: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner-join documents to their regions, returning ``origin, text, regions``."""
    return docs.select(documents.origin_key(), documents.text()).join(regions, "origin")


def extract_regions(
    batches: Iterable[pa.RecordBatch], windows: Windows
) -> Iterator[pa.RecordBatch]:
    """Explode the output of ``join_regions`` into one ``REGION_COLUMNS`` row per region.

    Each region's text extends to the end of its last window.
    """
    for batch in split_text_batches(batches):
        units = windows.units(batch["text"])
        text_ids = ragged.segment_ids(
            np.asarray(pc.list_value_length(batch["regions"]))
        )
        regions = pa.RecordBatch.from_struct_array(batch["regions"].flatten())
        starts, ends = (
            units.bounds[text_ids] + regions[column] for column in ("start", "end")
        )
        texts = units.cut(starts, ends + windows.width - 1)
        origins = batch["origin"].take(text_ids)
        yield regions.add_column(0, "origin", origins).append_column("text", texts)


def extract_excerpts(
    batches: Iterable[pa.RecordBatch], windows: Windows
) -> Iterator[pa.RecordBatch]:
    """Split each region's ``text`` into excerpts, passing the other columns through.

    Adds ``shift`` (the excerpt's offset in its region), ``route`` (the shuffle key) and ``lead``
    (the anchor's offset in the excerpt), and replaces ``text`` with the excerpt's text.
    """
    for batch in split_text_batches(batches, windows.units.portion_bytes):
        is_hot = pc.greater(batch["crowding"], 1)
        yield from _extract_batch_excerpts(
            batch.filter(pc.invert(is_hot)), windows, single=False
        )
        yield from _extract_batch_excerpts(batch.filter(is_hot), windows, single=True)


def _find_block_regions(block: dict[str, pa.Scalar]) -> pa.RecordBatch:
    """Merge a block's runs with repeated anchors into regions for each document.

    Runs are contiguous, so their offsets can be recovered from their lengths.
    """
    text_offsets = ragged.lengths_to_offsets(
        np.frombuffer(block["n_windows"].as_buffer(), np.int64)
    )
    run_offsets = ragged.lengths_to_offsets(
        np.frombuffer(block["run_lengths"].as_buffer(), np.uint16)
    )
    text_ids = np.searchsorted(text_offsets, run_offsets[:-1], "right") - 1
    counts = corpus_counts(block)
    skew = np.where(counts > 1, -(-counts // CROWDED), 0)

    first_runs = ragged.run_starts(text_ids, np.minimum(skew, 2))
    ends = run_offsets[first_runs + np.diff(first_runs, append=len(text_ids))]
    skew = np.maximum.reduceat(skew, first_runs)
    first_runs, ends, skew = (values[skew > 0] for values in (first_runs, ends, skew))
    bounds = [
        (pos - text_offsets[text_ids[first_runs]]).astype(np.int32)
        for pos in (run_offsets[first_runs], ends)
    ]
    regions = pa.StructArray.from_arrays([*bounds, skew], ["start", "end", "crowding"])
    rows, lengths = np.unique(text_ids[first_runs], return_counts=True)
    origins = block["origins"].values.take(rows)
    return pa.record_batch({"origin": origins, "regions": to_lists(regions, lengths)})


def _extract_batch_excerpts(
    batch: pa.RecordBatch, windows: Windows, single: bool
) -> Iterator[pa.RecordBatch]:
    if not batch.num_rows:
        return
    units = windows.units(batch["text"])
    text_ids, starts, ends, shuffle_keys, anchor_offsets = (
        windows.singly if single else windows.runs
    )(units)
    ends = ends + windows.width - 1
    excerpt_offsets = (starts - units.bounds[text_ids]).astype(np.int32)
    for batch_slice in ragged.batch_slices(ends - starts, BATCH_BYTES):
        yield (
            batch.drop_columns("text")
            .take(text_ids[batch_slice])
            .append_column("shift", pa.array(excerpt_offsets[batch_slice]))
            .append_column("route", pa.array(shuffle_keys[batch_slice]))
            .append_column(
                "lead", pa.array(anchor_offsets[batch_slice].astype(np.int32))
            )
            .append_column("text", units.cut(starts[batch_slice], ends[batch_slice]))
        )
