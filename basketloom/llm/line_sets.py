"""Token-set sketches of lines and similarity join filters, for use inside Spark tasks.

When tokens follow one global order, two similar sets must share a token within short prefixes. An
*entry* adds a line to the posting list of one of its prefix tokens. Within a posting list, length
and positional filters (PPJoin: Xiao et al., 2008) and a bitmap filter over all tokens (Sandes et
al., 2020) prune nearly all pairs. None of the filters produces false negatives.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketloom.functions import ragged
from basketloom.functions.arrays import to_lists
from basketloom.llm.rarity import counter_indices
from basketloom.llm.words import (
    Lines,
    Words,
    flatten_bytes,
    compute_set_digests,
    to_binary,
)

# Sizes and tokens are packed 32-bit integers, so Spark copies them in bulk rather than per element.
LINE_SKETCH_COLUMNS = (
    "n_lines long, sizes binary, digests array<binary>, tokens binary, bitmaps binary"
)
TOKEN_BYTES = 4
ENTRIES_PER_BATCH = 1 << 16
PAIRS_AT_ONCE = 1 << 17
BITMAP_WORDS = (2, 8, 32)


def entry_dtype(width: int) -> np.dtype:
    """Return the dtype of an index entry with a bitmap of ``width`` 64-bit words.

    ``reach`` is the size of the largest set that the line can match if this token is the first
    they share. It implements both the length filter and the positional filter.
    """
    scalar_fields = [
        ("line", "<i8"),
        ("token", "<i4"),
        ("size", "<i4"),
        ("reach", "<i4"),
    ]
    return np.dtype([*scalar_fields, ("bitmap", "<u8", (width,))])


def sketch_lines(
    texts: pa.Array, levels: np.ndarray, threshold: Fraction
) -> dict[str, pa.Array]:
    """Compute each line's set size, 128-bit digest, prefix and bitmap, concatenated per text."""
    words = Words(pc.ascii_lower(texts))
    lines = Lines(words)
    tokens, sizes = _sort_by_rarity(words.hashes(), lines.word_counts, levels)
    line_offsets = ragged.lengths_to_offsets(sizes)
    text_offsets = ragged.lengths_to_offsets(lines.counts)
    prefix_sizes = _prefix_sizes(sizes, threshold)
    prefixes = tokens[ragged.concat_ranges(line_offsets[:-1], prefix_sizes)]

    # Each token flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    # size of their sets' symmetric difference.
    bit_counts = 64 * _bitmap_widths(sizes)
    bit_offsets = ragged.lengths_to_offsets(bit_counts)
    token_bits = (tokens >> 29).view(np.int64) & np.repeat(bit_counts - 1, sizes)
    flips = np.bincount(
        np.repeat(bit_offsets[:-1], sizes) + token_bits, minlength=bit_offsets[-1]
    )
    return {
        "n_lines": pa.array(lines.counts),
        "sizes": _pack_int32(sizes, text_offsets),
        "digests": to_lists(compute_set_digests(tokens, line_offsets), lines.counts),
        "tokens": _pack_int32(
            prefixes, ragged.lengths_to_offsets(prefix_sizes)[text_offsets]
        ),
        "bitmaps": to_binary(
            np.packbits(flips.astype(np.uint8) & 1), bit_offsets[text_offsets] // 8
        ),
    }


def build_index_entries(
    batches: Iterable[pa.RecordBatch], threshold: Fraction, token_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the bitmap width and index entries of the lines listed in the ``numbers`` column.

    Each text's line ids start at ``base``. ``token_mask`` has one flag per ``rarity`` counter,
    indicating whether its tokens are indexed.
    """
    for batch in batches:
        counts = np.asarray(pc.binary_length(batch["tokens"])) // TOKEN_BYTES
        for chunk in ragged.batch_slices(counts, ENTRIES_PER_BATCH):
            yield from _entries(batch[chunk], threshold, token_mask)


def find_candidate_pairs(
    blocks: pa.Table, threshold: Fraction, limit: int | None
) -> pa.Table:
    """Return ``line, earlier, place`` for pairs that pass all filters, ranked best first per line.

    Each row of ``blocks`` holds the ``entries`` of one bitmap ``width`` and their posting list
    partition (``piece``). ``probes`` marks entries that search for earlier lines, and ``indexed``
    marks those that can be found. ``limit`` caps the candidates per line, so the results for a line
    that reaches it may be truncated.
    """
    candidates = [np.empty((3, 0), np.int64)]
    candidates += (
        _top_candidates(pairs, limit)[0] for pairs in _filtered_pairs(blocks, threshold)
    )
    (later, _, earlier), ranks = _top_candidates(
        np.concatenate(candidates, axis=1), limit
    )
    return pa.table({"line": later, "earlier": earlier, "place": ranks})


def are_similar(line: bytes, other: bytes, threshold: Fraction) -> bool:
    """Return whether the exact Jaccard similarity of two lines' word sets meets ``threshold``."""
    line = set(line.lower().split())
    other = set(other.lower().split())
    overlap = len(line & other)
    return (
        overlap * threshold.denominator
        >= (len(line) + len(other) - overlap) * threshold.numerator
    )


def _pack_int32(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return to_binary(values.astype(np.int32).view(np.uint8), TOKEN_BYTES * offsets)


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    content, offsets = flatten_bytes(column)
    return content.view(np.int32).astype(np.int64), offsets // TOKEN_BYTES


def _entries(
    sketches: pa.RecordBatch, threshold: Fraction, token_mask: np.ndarray
) -> Iterator:
    sizes, text_offsets = _unpacked(sketches["sizes"])
    parent_idx = ragged.segment_ids(
        np.asarray(pc.list_value_length(sketches["numbers"]))
    )
    line_nums = np.asarray(sketches["numbers"].flatten())
    ids = np.asarray(sketches["base"])[parent_idx] + line_nums
    line_idx = text_offsets[parent_idx] + line_nums

    tokens = _unpacked(sketches["tokens"])[0]
    prefix_sizes = _prefix_sizes(sizes, threshold)
    bitmaps = flatten_bytes(sketches["bitmaps"])[0].view(np.uint64)
    widths = _bitmap_widths(sizes)
    for width in BITMAP_WORDS:
        lines = line_idx[widths[line_idx] == width]
        parent_idx = ragged.segment_ids(prefix_sizes[lines])
        ranks = ragged.concat_ranges(np.zeros_like(lines), prefix_sizes[lines])
        prefix_tokens = tokens[
            ragged.lengths_to_offsets(prefix_sizes)[lines][parent_idx] + ranks
        ]
        selected = np.flatnonzero(token_mask[counter_indices(prefix_tokens)])

        templates = np.zeros(len(lines), entry_dtype(width))
        templates["line"], templates["size"] = (
            ids[widths[line_idx] == width],
            sizes[lines],
        )
        templates["bitmap"] = bitmaps[
            ragged.lengths_to_offsets(widths)[lines, None] + np.arange(width)
        ]
        entries = templates.take(parent_idx[selected])
        size = sizes[lines][parent_idx[selected]]
        entries["token"], remaining = prefix_tokens[selected], size - ranks[selected]
        max_size = (
            remaining
            * (threshold.numerator + threshold.denominator)
            // threshold.numerator
            - size
        )
        entries["reach"] = np.minimum(max_size, 2**31 - 1)
        yield width, entries


def _sort_by_rarity(hashes: np.ndarray, counts: np.ndarray, levels: np.ndarray):
    """Return each line's distinct hashes in global token order, and the distinct count per line."""
    line_ids = ragged.segment_ids(counts)
    keys = (line_ids << 8 | levels[counter_indices(hashes)]) << 30 | (
        hashes >> 34
    ).view(np.int64)
    order = np.argsort(keys)
    starts = ragged.run_starts(line_ids, hashes[order])
    if len(starts) != len(ragged.run_starts(keys[order])):
        # Rare case: two tokens in a line collide on the sort key. Fall back to a slower full sort.
        order = np.lexsort((hashes, keys))
        starts = ragged.run_starts(line_ids, hashes[order])
    return hashes[order[starts]], np.diff(
        np.searchsorted(starts, ragged.lengths_to_offsets(counts))
    )


def _prefix_sizes(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.minimum(sizes - min_overlap + 1, sizes)


def _bitmap_widths(sizes: np.ndarray) -> np.ndarray:
    choices = np.array(BITMAP_WORDS)
    return choices[np.searchsorted(64 * choices[:-1], sizes)]


def _filtered_pairs(blocks: pa.Table, threshold: Fraction) -> Iterator[np.ndarray]:
    """Yield matrices whose rows are the later line, bitmap Hamming distance and earlier line."""
    groups, columns = [], []
    for width in BITMAP_WORDS:
        chunk = blocks.filter(pc.equal(blocks["width"], width))
        content, offsets = flatten_bytes(chunk["entries"].combine_chunks())
        groups.append(content.view(entry_dtype(width)))
        counts = np.diff(offsets) // groups[-1].itemsize
        labels = [
            chunk[name].to_numpy().repeat(counts)
            for name in ("piece", "probes", "indexed")
        ]
        columns.append(
            [groups[-1][name] for name in ("line", "token", "size", "reach")] + labels
        )
    line, token, size, max_size, partition, is_probe, is_indexed = map(
        np.concatenate, zip(*columns)
    )

    # Posting lists whose keys collide are searched together, which can only add candidates.
    keys = (token + partition * np.int64(0x9E3779B1)) << 32 | size
    order = np.argsort(keys)
    keys = keys[order]
    size = size[order].astype(np.int64)
    max_size = max_size[order]
    pair_counts = (
        np.searchsorted(keys, keys - size + max_size, "right")
        - np.arange(len(keys))
        - 1
    )

    num = threshold.numerator
    denom = threshold.denominator
    group_start = 0
    for i, width in enumerate(BITMAP_WORDS):
        # Compare each pair at the bitmap width of its smaller set, folding wider bitmaps to match.
        bitmaps = np.hstack(
            [_fold_bitmaps(group["bitmap"].T, width) for group in groups[i:]]
        )
        in_group = (order >= group_start) & (order < group_start + len(groups[i]))
        queries = np.flatnonzero(in_group & (pair_counts > 0))
        for chunk in ragged.batch_slices(pair_counts[queries], PAIRS_AT_ONCE):
            counts = pair_counts[queries[chunk]]
            small = np.repeat(queries[chunk], counts)
            large = ragged.concat_ranges(queries[chunk] + 1, counts)
            size_ok = size[small] <= max_size[large]
            small, large = small[size_ok], large[size_ok]
            max_distances = (size[small] + size[large]) * (denom - num) // (denom + num)
            small = order[small]
            large = order[large]
            distances = np.zeros_like(max_distances)
            for word in bitmaps:
                distances += np.bitwise_count(
                    word[small - group_start] ^ word[large - group_start]
                )
            bitmap_ok = distances <= max_distances
            small = small[bitmap_ok]
            large = large[bitmap_ok]
            distances = distances[bitmap_ok]
            later = np.where(line[small] > line[large], small, large)
            earlier = small + large - later
            is_candidate = (
                is_probe[later] & is_indexed[earlier] & (line[later] != line[earlier])
            )
            yield np.stack([line[later], distances, line[earlier]])[:, is_candidate]
        group_start += len(groups[i])


def _fold_bitmaps(words: np.ndarray, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(np.split(words, len(words) // width))


def _top_candidates(
    pairs: np.ndarray, limit: int | None
) -> tuple[np.ndarray, np.ndarray]:
    pairs = pairs[:, np.lexsort(pairs[::-1])]
    pairs = pairs[:, ragged.run_starts(*pairs)]
    counts = np.diff(ragged.run_starts(pairs[0]), append=pairs.shape[1])
    ranks = ragged.concat_ranges(np.ones_like(counts), counts)
    within_limit = ranks <= (limit or len(ranks))
    return pairs[:, within_limit], ranks[within_limit]
