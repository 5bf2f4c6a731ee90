"""Cogroup two DataFrames in bounded tiles, for computations that would fan out as a join."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

TileFunction = Callable[[pa.Table, pa.Table], pa.Table]


def partition_by_tile(df: DataFrame, n_tiles: int) -> DataFrame:
    """Use the int column ``tile`` as the partition id; hashing would distribute tiles unevenly."""
    return df.repartitionById(n_tiles, "tile")


def apply_to_tiles(
    left: DataFrame, right: DataFrame, tile_fn: TileFunction, schema: str
) -> DataFrame:
    """Cogroup by ``tile`` and apply ``tile_fn`` to each tile that has rows on both sides."""

    def process_tile(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        both_non_empty = left_rows.num_rows and right_rows.num_rows
        return tile_fn(left_rows, right_rows) if both_non_empty else pa.table({})

    # Renaming assigns new column ids, which avoids ambiguity when both sides share a source.
    right = right.toDF(*right.columns)
    return (
        left.groupBy("tile")
        .cogroup(right.groupBy("tile"))
        .applyInArrow(process_tile, schema)
    )
