"""Blocked ALS iterations that keep each user vector local to the task that solves it.

Sending a user vector to every product tile that needs it would shuffle it nearly once per rating.
Instead, each task solves a large block of users for one rank and emits one partial sum of the
normal equations per product. If a product has too few cells in the block for the sum to be smaller,
the task emits the raw cells and their user vectors.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions import arrays
from basketloom.functions.columns import hash_bucket, explode_range
from basketloom.functions.ridge import (
    pad_cells,
    rank_spans,
    solve_ridge_batches,
    solve_systems,
    build_normal_systems,
    system_width,
)
from basketloom.operators.dictionaries import build_dictionary
from basketloom.operators.equations import CELL_VALUE_COLUMNS, Loss
from basketloom.operators.tiles import apply_to_tiles, partition_by_tile
from basketloom.parallel import task_count
from basketloom.scratch import Spool, materialize

# Without its ids, a cell uses less than 100 bytes in a Python worker.
CELLS_PER_BLOCK = 2_500_000
CELLS_PER_CHUNK = 125_000
TERMS_PER_SHARD = 8_000_000

_CELL_DTYPE = np.dtype(
    [("user", "i4"), ("item", "i4"), *((name, "f8") for name in CELL_VALUE_COLUMNS)]
)
# Packed cells for one chunk (``parcel``) of a block's users, who are indexed in id order.
_CHUNKS_SCHEMA = "parcel int, cells binary"
# Serialized arrays sent to a tile. ``kind`` determines ``keys`` / ``values``: "users" is empty /
# a chunk's user vectors; "products" is items / product vectors; "sums" is items / partial sums;
# "cells" is raw cells / user vectors; "gram" is empty / the sender's partial Gram matrix.
_MESSAGES_SCHEMA = "tile int, sender int, kind string, keys binary, values binary"
_RESULT_TILE = -1


class UserBlocks:
    """Materialized ``Loss.cells``, partitioned into blocks by user and cached until ``release``."""

    def __init__(self, cells: DataFrame, ranks: Sequence[int], loss: Loss) -> None:
        spark, n_cells = cells.sparkSession, cells.count()
        self._cells = cells
        self._items = build_dictionary(cells, "pid", "item")
        n_items = self._items.count()
        # Each rank runs in separate tasks, since fewer, larger blocks emit fewer partial sums.
        n_blocks = math.ceil(
            task_count(spark, n_cells * len(ranks), CELLS_PER_BLOCK) / len(ranks)
        )
        n_shards = task_count(
            spark, n_items * sum(map(system_width, ranks)), TERMS_PER_SHARD
        )
        self._solver = _BlockSolver(
            tuple(ranks), loss, n_blocks, n_shards, n_items // n_shards + 1
        )
        self._tasks = task_count(spark, n_cells, 4 * CELLS_PER_CHUNK)
        self._parcel = hash_bucket(
            "uid", n_blocks * math.ceil(n_cells / n_blocks / CELLS_PER_CHUNK)
        )

        indexed_cells = self._by_parcel(cells.join(self._items, "pid").drop("pid"))
        chunks = indexed_cells.groupBy("tile").applyInArrow(_pack_cells, _CHUNKS_SCHEMA)
        tile = F.col("copy") * n_blocks + F.col("parcel") % n_blocks
        replicated = chunks.withColumn("copy", explode_range(len(ranks))).withColumn(
            "tile", tile
        )
        self._blocks = partition_by_tile(
            replicated.drop("copy"), n_blocks * len(ranks)
        ).persist()

    def release(self) -> None:
        """Unpersist the cached blocks."""
        self._blocks.unpersist()

    def iterate(
        self, users: DataFrame, checkpoints: Sequence[int]
    ) -> Iterator[tuple[int, DataFrame]]:
        """Run ALS from ``users``, yielding the iteration and ``pid, features`` at ``checkpoints``."""
        solver, spool = self._solver, Spool()
        user_ids = self._by_parcel(self._cells.select("uid").distinct())
        fixed = apply_to_tiles(
            user_ids, self._by_parcel(users), partial(solver.deal), _MESSAGES_SCHEMA
        )
        for iteration in range(1, max(checkpoints, default=0) + 1):
            block_inputs = fixed.filter(F.col("tile") != _RESULT_TILE)
            block_inputs = partition_by_tile(
                block_inputs, solver.blocks * len(solver.ranks)
            )
            contributions = apply_to_tiles(
                self._blocks, block_inputs, partial(solver.share), _MESSAGES_SCHEMA
            )
            solved = partition_by_tile(contributions, solver.shards).mapInArrow(
                solver.solve, _MESSAGES_SCHEMA
            )
            fixed = spool.advance(solved)
            if iteration in checkpoints:
                result = fixed.filter(F.col("tile") == _RESULT_TILE)
                result = result.mapInArrow(
                    solver.unpack, "item int, features array<float>"
                )
                product_factors = result.join(self._items, "item").select(
                    "pid", "features"
                )
                yield iteration, materialize(product_factors)

    def _by_parcel(self, rows: DataFrame) -> DataFrame:
        return partition_by_tile(rows.withColumn("tile", self._parcel), self._tasks)


@dataclass(frozen=True)
class _BlockSolver:
    """Executor-side solver for one user block at one rank, or for one product shard.

    A product belongs to shard ``item % shards``, at index ``item // shards`` of its ``slots``.
    """

    ranks: tuple[int, ...]
    loss: Loss
    blocks: int
    shards: int
    slots: int

    def deal(self, user_ids: pa.Table, users: pa.Table) -> pa.Table:
        """Send the initial vectors of one chunk's ``user_ids`` to its block, once per rank."""
        chunk_id = user_ids["tile"][0].as_py()
        indices = arrays.find_indices(user_ids["uid"].sort(), users["uid"])
        if indices.min() < 0:
            raise ValueError("the given factors do not cover every rated id")
        vectors = arrays.to_matrix(users["features"])[indices]
        spans = rank_spans(self.ranks)
        return pa.Table.from_batches(
            _build_message(
                tile,
                chunk_id,
                "users",
                vectors[:, spans[self._model(tile)]].astype(np.float32),
            )
            for tile in range(
                chunk_id % self.blocks, self.blocks * len(self.ranks), self.blocks
            )
        )

    def share(self, block: pa.Table, fixed: pa.Table) -> pa.Table:
        """Compute the contribution of the users in ``block`` to each shard's normal equations."""
        tile = block["tile"][0].as_py()
        rank = self.ranks[self._model(tile)]
        chunks, user_factors = self._solve_users(block, fixed, rank)
        offsets = np.cumsum([0, *map(len, user_factors[:-1])], dtype=np.int32)
        gram, user_factors = sum(map(self._gram, user_factors)), np.vstack(user_factors)
        messages = []
        # Cells stay in their input buffers; only one shard's cells are copied at a time.
        for shard, indices in enumerate(zip(*map(self._by_shard, chunks))):
            cells = np.concatenate(
                [chunk[cell_idx] for chunk, cell_idx in zip(chunks, indices)]
            )
            cells["user"] += np.repeat(offsets, list(map(len, indices)))
            to_message = partial(_build_message, shard, tile)
            messages += [
                to_message("gram", gram),
                *(
                    to_message(*payload)
                    for payload in _encode_payloads(cells, user_factors)
                ),
            ]
        return pa.Table.from_batches(messages)

    def solve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Solve one shard's product vectors and send them to the contributing blocks."""
        grams = [np.zeros((rank, rank)) for rank in self.ranks]
        totals = [np.zeros((self.slots, 1 + system_width(rank))) for rank in self.ranks]
        slot_masks = defaultdict(partial(np.zeros, self.slots, bool))
        shard = None
        for shard, sender, kind, keys, values in _unpack_messages(batches):
            gram, total = grams[self._model(sender)], totals[self._model(sender)]
            slot_mask = slot_masks[sender]
            if kind == "gram":
                gram += np.frombuffer(values).reshape(gram.shape)
                continue
            for items, sums in _decode_partial_sums(kind, keys, values):
                total[items // self.shards] += sums
                slot_mask[items // self.shards] = True

        slots = np.flatnonzero(sum(slot_masks.values()))
        if not len(slots):
            return
        items = (slots * self.shards + shard).astype(np.int32)
        solved = [
            solve_systems(total[:, 1:], gram, self.loss.ridges(total[:, 0]))[
                slots
            ].astype("f4")
            for total, gram in zip(totals, grams)
        ]
        grams = [self._gram(vectors) for vectors in solved]
        yield _build_message(_RESULT_TILE, shard, "products", np.hstack(solved), items)
        for tile, slot_mask in slot_masks.items():
            model_idx = self._model(tile)
            item_mask = slot_mask[slots]
            yield _build_message(tile, shard, "gram", grams[model_idx])
            yield _build_message(
                tile, shard, "products", solved[model_idx][item_mask], items[item_mask]
            )

    def unpack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Decode the result messages, which contain all ranks, into ``item, features``."""
        for *_, keys, values in _unpack_messages(batches):
            vectors = np.frombuffer(values, np.float32).reshape(-1, sum(self.ranks))
            items = np.frombuffer(keys, np.int32)
            yield pa.record_batch(
                {"item": items, "features": arrays.to_vectors(vectors)}
            )

    def _model(self, tile: int) -> int:
        """Return the tile's model index; ranks usually ascend, so reversing starts slow tasks first."""
        return len(self.ranks) - 1 - tile // self.blocks

    def _gram(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Gram matrix of ``vectors`` for implicit feedback, or zeros otherwise."""
        factors = (vectors if self.loss.implicit else vectors[:0]).astype(np.float64)
        return factors.T @ factors

    def _by_shard(self, cells: np.ndarray) -> list[np.ndarray]:
        """Group the indices of ``cells`` by shard."""
        shard_ids = (cells["item"] % self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        return arrays.split_by_group(
            np.arange(len(cells), dtype="i4"), shard_ids, self.shards
        )

    def _solve_users(
        self, block: pa.Table, fixed: pa.Table, rank: int
    ) -> tuple[list, list]:
        """Return each chunk's cells and user vectors, solving for vectors that are not provided."""
        initial_factors = {}
        items = []
        product_factors = []
        gram = np.zeros((rank, rank))
        for _, sender, kind, keys, values in _unpack_messages(fixed.to_batches()):
            if kind == "gram":
                gram += np.frombuffer(values).reshape(rank, rank)
            elif kind == "users":
                initial_factors[sender] = np.frombuffer(values, np.float32).reshape(
                    -1, rank
                )
            else:
                items.append(np.frombuffer(keys, np.int32))
                product_factors.append(
                    np.frombuffer(values, np.float32).reshape(-1, rank)
                )
        if product_factors:
            items = pa.array(np.concatenate(items))
            product_factors = np.vstack(product_factors)

        chunks = [
            np.frombuffer(packed.as_buffer(), _CELL_DTYPE) for packed in block["cells"]
        ]
        user_factors = []
        for chunk_id, cells in zip(block["parcel"].to_pylist(), chunks):
            if chunk_id in initial_factors:
                user_factors.append(initial_factors[chunk_id])
                continue
            if not len(product_factors):
                raise ValueError("the given factors do not cover every rated id")
            encoded_items = pa.array(cells["item"]).dictionary_encode()
            vectors = product_factors[
                arrays.find_indices(encoded_items.dictionary, items)
            ]
            terms = (
                cells["user"],
                np.asarray(encoded_items.indices),
                cells["weight"],
                cells["target"],
            )
            ridges = self.loss.ridges(np.bincount(cells["user"], cells["counted"]))
            solved = solve_ridge_batches(vectors, gram, ridges, list(pad_cells(*terms)))
            user_factors.append(solved.astype(np.float32))
        return chunks, user_factors


def _pack_cells(rows: pa.Table) -> pa.Table:
    cells = np.empty(len(rows), _CELL_DTYPE)
    cells["user"] = arrays.find_indices(rows["uid"], pc.unique(rows["uid"]).sort())
    for name in _CELL_DTYPE.names[1:]:
        cells[name] = np.asarray(rows[name])
    cells = cells[np.argsort(cells["user"], kind="stable")]
    return pa.table({"parcel": rows["tile"][:1], "cells": [cells.tobytes()]})


def _encode_payloads(
    cells: np.ndarray, user_factors: np.ndarray
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield ``(kind, values, keys)``, using the smaller of raw cells or a partial sum per item."""
    rank = user_factors.shape[1]
    _, item_idx, cell_counts = np.unique(
        cells["item"], return_inverse=True, return_counts=True
    )
    is_rare = (
        cell_counts * (4 * rank + _CELL_DTYPE.itemsize) < 8 * system_width(rank)
    )[item_idx]
    if is_rare.any():
        yield "cells", user_factors[cells["user"][is_rare]], cells[is_rare]
    if not is_rare.all():
        items, sums = zip(*_compute_partial_sums(cells[~is_rare], user_factors))
        yield "sums", np.vstack(sums), np.concatenate(items)


def _decode_partial_sums(
    kind: str, keys: pa.Buffer, values: pa.Buffer
) -> Iterable[tuple]:
    """Decode either ``_encode_payloads`` format into ``_compute_partial_sums`` batches."""
    if kind == "sums":
        items = np.frombuffer(keys, np.int32)
        return [(items, np.frombuffer(values).reshape(len(items), -1))]
    cells = np.frombuffer(keys, _CELL_DTYPE).copy()
    cells["user"] = np.arange(len(cells))
    return _compute_partial_sums(
        cells, np.frombuffer(values, np.float32).reshape(len(cells), -1)
    )


def _compute_partial_sums(
    cells: np.ndarray, user_factors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of items, each with its ``counted`` total followed by its normal equations."""
    items, item_idx = np.unique(cells["item"], return_inverse=True)
    counts = np.bincount(item_idx, cells["counted"])
    for batch, *terms in pad_cells(
        item_idx, cells["user"], cells["weight"], cells["target"]
    ):
        yield items[batch], np.column_stack(
            [counts[batch], build_normal_systems(user_factors, *terms)]
        )


def _build_message(
    tile: int,
    sender: int,
    kind: str,
    values: np.ndarray,
    keys: np.ndarray | None = None,
) -> pa.RecordBatch:
    packed = [b"" if keys is None else keys.tobytes()], [values.tobytes()]
    columns = [np.int32([tile]), np.int32([sender]), [kind], *packed]
    return pa.record_batch(columns, ["tile", "sender", "kind", "keys", "values"])


def _unpack_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the fields of each message, with its keys and values as buffers."""
    for batch in batches:
        for tile, sender, kind, keys, values in zip(*batch.columns):
            yield tile.as_py(), sender.as_py(), kind.as_py(), keys.as_buffer(), values.as_buffer()
