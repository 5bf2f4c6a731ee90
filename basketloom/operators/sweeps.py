"""Alternating least squares (ALS) from initial factors, which Spark ML's ALS does not accept.

Warm starts, new-user fold-in, loss tracking and resumable tuning all need initial factors. A sweep
solves one side with the other fixed: the ratings stay partitioned into tiles by the id being solved,
and each fixed vector is shuffled once to every tile that needs it. When the ratings exceed one tile,
this replicates the user vectors too many times, so the iterations run in ``UserBlocks`` instead.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions import arrays
from basketloom.functions.columns import hash_bucket
from basketloom.functions.ridge import (
    gram_root,
    pad_cells,
    rank_spans,
    solve_ridge_batches,
)
from basketloom.operators.equations import (
    CELL_VALUE_COLUMNS,
    Loss,
    gram_matrices,
    solve_terms,
    compute_terms,
)
from basketloom.operators.tiles import apply_to_tiles, partition_by_tile
from basketloom.operators.user_blocks import UserBlocks
from basketloom.parallel import task_count
from basketloom.scratch import Spool, materialize, releasing_shuffles

FACTORS_PER_TILE = 50_000_000
# A cell uses several hundred bytes in a Python worker, including its ids and its partner's vector.
CELLS_PER_TILE = 250_000
MAX_TILES_SHARING_GRAMS = 64
ITERATIONS_PER_PLAN = 3

MaterializeFunction = Callable[[DataFrame], DataFrame]

_OPPOSITE_KEY = {"uid": "pid", "pid": "uid"}
# A packed factor vector and its destination tiles.
_ROUTED_VECTORS_SCHEMA = "id string, vector binary, tiles array<int>"
# One tile's partial sum of the normal equation terms for a hot id.
_PARTIAL_SUMS_SCHEMA = "id string, tile int, terms binary"


class Sweeps:
    """Context manager that partitions and caches ``Loss.cells`` for ALS sweeps.

    Models of several ``ranks`` are trained together, as consecutive slices of one ``features``
    vector, so they share every shuffle. To handle skew, a hot id (one with more cells than fit in a
    tile) has its cells partitioned by partner id, and only their partial sums are shuffled.
    """

    def __init__(
        self,
        cells: DataFrame,
        ranks: Sequence[int],
        loss: Loss,
        cells_per_tile: int | None = None,
    ) -> None:
        max_cells = cells_per_tile or min(
            CELLS_PER_TILE, FACTORS_PER_TILE // sum(ranks)
        )
        cells = materialize(cells)
        n_cells = cells.count()
        n_tiles = task_count(cells.sparkSession, n_cells, max_cells)
        self._hot: dict[str, DataFrame] = {}
        tiled_df = cells.withColumns(
            {f"{key}_tile": hash_bucket(key, n_tiles) for key in _OPPOSITE_KEY}
        )
        if n_cells > max_cells:
            for key in _OPPOSITE_KEY:
                tiled_df = self._set_hot_ids_aside(tiled_df, key, max_cells, n_tiles)
        self._tiled = {
            key: _partition_cells_by(tiled_df, key, n_tiles).persist()
            for key in _OPPOSITE_KEY
        }
        # Hot ids read the fixed side twice, and an all-to-all exchange of partial Gram matrices does
        # not scale to many tiles. In both cases, materialize each sweep and sum them in a separate job.
        self._stepwise = bool(self._hot) or n_tiles > MAX_TILES_SHARING_GRAMS
        self._solver = _TileSolver(tuple(ranks), loss, n_tiles, not self._stepwise)
        # A user's cells cannot be split across blocks, so blocks cannot handle hot users.
        use_blocks = n_cells > max_cells and "uid" not in self._hot
        self._blocks = UserBlocks(cells, ranks, loss) if use_blocks else None
        self._releasing = releasing_shuffles(cells.sparkSession)

    def __enter__(self) -> "Sweeps":
        self._releasing.__enter__()
        return self

    def __exit__(self, *exc_info) -> None:
        self._releasing.__exit__(None, None, None)
        for cells in (*self._tiled.values(), *self._hot.values()):
            cells.unpersist()
        if self._blocks:
            self._blocks.release()

    def solve_users(
        self, products: DataFrame, materialize_fn: MaterializeFunction = materialize
    ) -> DataFrame:
        """Solve for ``uid, features`` given ``products``, which must cover every rated product."""
        return self._plain(
            materialize_fn(self._sweep("uid", self._route(products, "pid"))), "uid"
        )

    def iterate(
        self,
        users: DataFrame,
        checkpoints: Sequence[int],
        materialize_fn: MaterializeFunction = materialize,
    ) -> Iterator[tuple[int, DataFrame, DataFrame]]:
        """Run ALS from ``users``, yielding ``(iteration, users, products)`` at ``checkpoints``.

        The user factors at each checkpoint are written by ``materialize_fn``.
        """
        if self._blocks:
            for iteration, products in self._blocks.iterate(users, checkpoints):
                yield iteration, self.solve_users(products, materialize_fn), products
            return
        spool = Spool()
        factors = self._route(users, "uid")
        # Chaining iterations in one plan reduces overhead, but retains all of their shuffle files.
        is_small = (
            self._solver.tiles <= users.sparkSession.sparkContext.defaultParallelism
        )
        for iteration in range(1, max(checkpoints, default=0) + 1):
            if iteration in checkpoints:
                products = materialize(self._sweep("pid", factors))
                factors = materialize_fn(self._sweep("uid", products))
                yield iteration, self._plain(factors, "uid"), self._plain(
                    products, "pid"
                )
            else:
                # Truncate lineage after the product sweep: users usually far outnumber products.
                factors = self._sweep("pid", factors)
                if (
                    self._stepwise
                    or not is_small
                    or iteration % ITERATIONS_PER_PLAN == 0
                ):
                    factors = spool.advance(factors)
                factors = self._sweep("uid", factors)
                if self._stepwise:
                    factors = spool.advance(factors)

    def _set_hot_ids_aside(
        self, cells: DataFrame, key: str, max_cells: int, n_tiles: int
    ) -> DataFrame:
        hot_ids = materialize(
            cells.groupBy(key).count().filter(F.col("count") > max_cells)
        )
        if hot_ids.isEmpty():
            return cells
        cells = cells.join(hot_ids, key, "left")
        is_hot = F.col("count").isNotNull()
        partner_tile = hash_bucket(_OPPOSITE_KEY[key], n_tiles).alias("tile")
        hot_cells = cells.filter(is_hot).select(*_cell_columns_for(key), partner_tile)
        self._hot[key] = partition_by_tile(hot_cells, n_tiles).persist()
        return cells.withColumn(
            f"{key}_tile", F.when(~is_hot, F.col(f"{key}_tile"))
        ).drop("count")

    def _sweep(self, key: str, fixed: DataFrame) -> DataFrame:
        """Solve the factors for every ``key``, holding the other side's routed vectors fixed."""
        solver, grams = self._solver, None
        if self._stepwise:
            gram_roots = self._unpacked(fixed.filter(F.col("id").isNull()))
            grams = gram_matrices(gram_roots, solver.ranks, solver.loss)
        replicated = fixed.select("id", "vector", F.explode("tiles").alias("tile"))
        replicated = partition_by_tile(replicated, solver.tiles)
        solved = apply_to_tiles(
            self._tiled[key],
            replicated,
            partial(solver.solve, grams),
            _ROUTED_VECTORS_SCHEMA,
        )
        if key not in self._hot:
            return solved
        # Each fixed vector is shuffled only once more, however many hot ids it is paired with.
        tile_col = hash_bucket("id", solver.tiles).alias("tile")
        tiled_vectors = fixed.filter(F.col("id").isNotNull()).select(
            "id", "vector", tile_col
        )
        tiled_vectors = partition_by_tile(tiled_vectors, solver.tiles)
        partial_sums = apply_to_tiles(
            self._hot[key],
            tiled_vectors,
            partial(solver.sum_shares),
            _PARTIAL_SUMS_SCHEMA,
        )

        def solve_hot_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from solver.solve_from_shares(grams, batches)

        return solved.union(
            partial_sums.groupBy("id").applyInArrow(
                solve_hot_id, _ROUTED_VECTORS_SCHEMA
            )
        )

    def _route(self, factors: DataFrame, key: str) -> DataFrame:
        """Pack each vector with its destinations: the other side's tiles that contain its cells."""
        routes = self._tiled[_OPPOSITE_KEY[key]].groupBy(F.col("partner").alias("id"))
        routes = routes.agg(F.collect_set("tile").alias("tiles"))
        routed = factors.withColumnRenamed(key, "id").join(routes, "id", "left")
        return routed.mapInArrow(self._solver.pack, _ROUTED_VECTORS_SCHEMA)

    def _plain(self, routed: DataFrame, key: str) -> DataFrame:
        return self._unpacked(routed.filter(F.col("id").isNotNull())).withColumnRenamed(
            "id", key
        )

    def _unpacked(self, routed: DataFrame) -> DataFrame:
        width = sum(self._solver.ranks)

        @F.arrow_udf("array<float>")
        def unpack(packed: pa.Array) -> pa.Array:
            return arrays.to_vectors(arrays.unpack_rows(packed, width))

        return routed.select("id", unpack("vector").alias("features"))


@dataclass(frozen=True)
class _TileSolver:
    """Executor-side solver for a single tile.

    Implicit feedback needs the Gram matrix of all fixed vectors, so each tile emits its contribution
    as rows with a null id. ``shares_grams`` sends them to every tile, which saves one job per sweep.
    """

    ranks: tuple[int, ...]
    loss: Loss
    tiles: int
    shares_grams: bool

    def solve(
        self, grams: list[np.ndarray] | None, cells: pa.Table, fixed: pa.Table
    ) -> pa.Table:
        """Solve and route the vector of each id in ``cells``, given the ``fixed`` partner vectors."""
        spans = rank_spans(self.ranks)
        vectors = arrays.unpack_rows(fixed["vector"], sum(self.ranks))
        if grams is None:
            gram_roots = vectors[np.asarray(fixed["id"].is_null())].astype(np.float64)
            grams = [gram_roots[:, span].T @ gram_roots[:, span] for span in spans]

        ids = pc.unique(cells["id"])
        id_idx = arrays.find_indices(cells["id"], ids)
        partner_idx = arrays.find_indices(cells["partner"], fixed["id"])
        if partner_idx.min() < 0:
            raise ValueError("the given factors do not cover every rated id")
        weights = np.asarray(cells["weight"])
        targets = np.asarray(cells["target"])
        batches = list(pad_cells(id_idx, partner_idx, weights, targets))
        ridges = self.loss.ridges(np.bincount(id_idx, np.asarray(cells["counted"])))
        solved = [
            solve_ridge_batches(vectors[:, span], gram, ridges, batches)
            for span, gram in zip(spans, grams)
        ]

        dest_tiles = np.asarray(cells["partner_tile"].fill_null(-1))
        source_idx, tile = np.divmod(
            np.unique((id_idx * self.tiles + dest_tiles)[dest_tiles >= 0]), self.tiles
        )
        routes = arrays.to_lists(
            tile.astype(np.int32), np.bincount(source_idx, minlength=len(ids))
        )
        return pa.Table.from_batches(
            self._routed(ids, np.hstack(solved, dtype=np.float32), routes)
        )

    def sum_shares(self, cells: pa.Table, fixed: pa.Table) -> pa.Table:
        """Compute this tile's partial sum of the normal equations for each hot id in ``cells``."""
        spans = rank_spans(self.ranks)
        vectors = arrays.unpack_rows(fixed["vector"], sum(self.ranks))
        partner_idx = arrays.find_indices(cells["partner"], fixed["id"])
        ids = pc.unique(cells["id"])
        if partner_idx.min() < 0:
            raise ValueError("the given factors do not cover every rated id")
        id_idx = arrays.find_indices(cells["id"], ids)
        terms = [
            compute_terms(
                cells.take(cell_idx), vectors[partner_idx[cell_idx]], spans
            ).tobytes()
            for cell_idx in arrays.split_by_group(
                np.arange(len(cells)), id_idx, len(ids)
            )
        ]
        return pa.table({"id": ids, "tile": cells["tile"][: len(ids)], "terms": terms})

    def solve_from_shares(
        self, grams: list[np.ndarray], batches: Iterator[pa.RecordBatch]
    ) -> list[pa.RecordBatch]:
        """Solve one hot id from its partial sums and route the vector to the contributing tiles."""
        terms, tiles = 0, []
        for batch in batches:
            terms += sum(
                np.frombuffer(partial_sum.as_py()) for partial_sum in batch["terms"]
            )
            tiles += batch["tile"].to_pylist()
        vector = solve_terms(terms[None], grams, self.loss)
        return self._routed(
            batch["id"][:1], vector, pa.array([tiles], pa.list_(pa.int32()))
        )

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert ``id, features, tiles`` rows to the routed format ``solve`` takes and returns."""
        for batch in batches:
            vectors = arrays.to_matrix(batch["features"])
            yield from self._routed(
                batch["id"], vectors, batch["tiles"].cast(pa.list_(pa.int32()))
            )

    def _routed(
        self, ids: pa.Array, vectors: np.ndarray, routes: pa.Array
    ) -> list[pa.RecordBatch]:
        parts = [(ids, arrays.pack_rows(vectors), routes)]
        if self.loss.implicit:
            root = gram_root(vectors, rank_spans(self.ranks))
            dest_tiles = np.arange(
                self.tiles if self.shares_grams else 0, dtype=np.int32
            )
            gram_routes = np.tile(dest_tiles, (len(root), 1))
            null_ids = pa.nulls(len(root), ids.type)
            parts.append(
                (null_ids, arrays.pack_rows(root), arrays.to_vectors(gram_routes))
            )
        return [
            pa.record_batch(list(part), names=["id", "vector", "tiles"])
            for part in parts
        ]


def _partition_cells_by(tiled_df: DataFrame, key: str, n_tiles: int) -> DataFrame:
    cells = tiled_df.select(
        *_cell_columns_for(key),
        F.col(f"{key}_tile").alias("tile"),
        F.col(f"{_OPPOSITE_KEY[key]}_tile").alias("partner_tile"),
    )
    return partition_by_tile(cells.filter(F.col("tile").isNotNull()), n_tiles)


def _cell_columns_for(key: str) -> list:
    return [
        F.col(key).alias("id"),
        F.col(_OPPOSITE_KEY[key]).alias("partner"),
        *CELL_VALUE_COLUMNS,
    ]
