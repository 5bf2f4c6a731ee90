"""The loss function of a factor model, and its normal equations stored as additive rows.

Because the rows are additive, a hot product's equations can be computed across many tasks, and a
stream can update them incrementally without rereading that product's history.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.arrays import to_matrix, to_vectors
from basketloom.functions.columns import hash_bucket
from basketloom.functions.ridge import gram_root, rank_spans
from basketloom.scratch import materialize

CELL_VALUE_COLUMNS = ("weight", "target", "counted")
MAX_SALT_BUCKETS = 512
CELLS_PER_SALT_BUCKET = 2_000_000


@dataclass(frozen=True)
class Loss:
    """The objective function of a factor model, as defined by Spark ML's ALS.

    Explicit feedback fits the quantities of the order rows. Implicit feedback (Hu, Koren and
    Volinsky) fits 1 for rows with a positive quantity and 0 for every other pair, with a row's
    weight increasing with ``confidence`` times its absolute quantity.
    """

    implicit: bool = True
    regularisation: float = 0.01
    confidence: float = 1.0

    def __post_init__(self) -> None:
        if self.regularisation <= 0:
            raise ValueError(
                "regularisation must be positive, or short histories have no solution"
            )

    def cells(self, orders: DataFrame) -> DataFrame:
        """Aggregate orders into rating matrix cells: ``uid, pid, weight, target, counted``."""
        quantity = F.col("order_count").cast("double")
        weight = F.lit(1.0)
        target = quantity
        counted = F.lit(1.0)
        if self.implicit:
            weight = self.confidence * F.abs(quantity)
            counted = (quantity > 0).cast("double")
            target = counted * (1 + weight)
        return orders.groupBy("uid", "pid").agg(
            F.sum(weight).alias("weight"),
            F.sum(target).alias("target"),
            F.sum(counted).alias("counted"),
        )

    def ridges(self, rating_counts: np.ndarray) -> np.ndarray:
        """Return each id's L2 penalty. With no counted ratings, any positive one solves to zero."""
        return self.regularisation * np.maximum(rating_counts, 1.0)


def salt_hot_keys(
    cells: DataFrame, key_col: str, cells_per_bucket: int = CELLS_PER_SALT_BUCKET
) -> DataFrame:
    """Add a salt column ``piece`` that splits each hot key's cells and is null for other keys."""
    num_buckets = F.least(
        F.ceil(F.count("*") / cells_per_bucket), F.lit(MAX_SALT_BUCKETS)
    ).alias("pieces")
    hot_keys = materialize(
        cells.groupBy(key_col).agg(num_buckets).filter(F.col("pieces") > 1)
    )
    salt = hash_bucket(F.struct("uid", "pid"), F.col("pieces"))
    return (
        cells.join(hot_keys, key_col, "left").withColumn("piece", salt).drop("pieces")
    )


def normal_equations(cells: DataFrame, ranks: Sequence[int]) -> DataFrame:
    """Build ``id, terms`` from cells with ``id``, ``piece`` and the fixed side's ``features``.

    ``terms`` holds the rating count and then, per rank, the matrix with its right-hand side as the
    last row. An id's salt buckets, at most ``MAX_SALT_BUCKETS``, stream through separate tasks.
    """
    spans = rank_spans(ranks)

    def sum_bucket(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        terms = sum(
            compute_terms(batch, to_matrix(batch["features"]), spans)
            for batch in batches
        )
        yield pa.record_batch(
            {"id": [key[0].as_py()], "terms": to_vectors(terms[None])}
        )

    salted_cells = cells.select("id", "piece", *CELL_VALUE_COLUMNS, "features")
    schema = "id string, terms array<double>"
    return add_equations(
        salted_cells.groupBy("id", "piece").applyInArrow(sum_bucket, schema)
    )


def add_equations(equations: DataFrame) -> DataFrame:
    """Sum ``terms`` element-wise for each ``id``. Assumes only a few rows per id."""
    partials = equations.groupBy("id").agg(F.collect_list("terms").alias("parts"))
    zeros = F.array_repeat(F.lit(0.0), F.size(F.col("parts")[0]))
    total = F.aggregate(
        "parts", zeros, lambda acc, xs: F.zip_with(acc, xs, lambda x, y: x + y)
    )
    return partials.select("id", total.alias("terms"))


def gram_matrices(
    factors: DataFrame, ranks: Sequence[int], loss: Loss
) -> list[np.ndarray]:
    """Compute, per rank, the Gram matrix that ``factors`` add to every equation of the other side.

    This is Y' Y for implicit feedback, where unobserved pairs count too, and zero otherwise. At
    most ``MAX_SALT_BUCKETS`` tasks each return one small matrix to the driver.
    """
    spans = rank_spans(ranks)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = np.zeros((0, sum(ranks)))
        for batch in batches:
            root = gram_root(np.vstack([root, to_matrix(batch["features"])]), spans)
        yield pa.record_batch({"root": [root.tobytes()]})

    grams = [np.zeros((rank, rank)) for rank in ranks]
    if loss.implicit:
        vectors = factors.select("features").coalesce(MAX_SALT_BUCKETS)
        for (root_bytes,) in vectors.mapInArrow(sum_partition, "root binary").collect():
            root = np.frombuffer(root_bytes).reshape(-1, sum(ranks))
            for gram, span in zip(grams, spans):
                gram += root[:, span].T @ root[:, span]
    return grams


def solve_equations(
    equations: DataFrame, grams: list[np.ndarray], loss: Loss
) -> DataFrame:
    """Solve each id's normal equations and return ``id, features``."""

    @F.arrow_udf("array<float>")
    def solve(column: pa.Array) -> pa.Array:
        return to_vectors(solve_terms(to_matrix(column), grams, loss))

    return equations.select("id", solve("terms").alias("features"))


def solve_terms(terms: np.ndarray, grams: list[np.ndarray], loss: Loss) -> np.ndarray:
    """Solve the equations in each row of ``terms``, returning one factor vector per row."""
    penalties = loss.ridges(terms[:, 0])[:, None, None]
    solutions = []
    for system, gram in zip(
        _unpack_systems(terms, [len(gram) for gram in grams]), grams
    ):
        matrices = system[:, :-1] + gram + penalties * np.eye(len(gram))
        solutions.append(np.linalg.solve(matrices, system[:, -1, :, None]))
    return np.concatenate(solutions, axis=1)[:, :, 0].astype(np.float32)


def compute_terms(
    cells: pa.RecordBatch | pa.Table, vectors: np.ndarray, spans: list[slice]
) -> np.ndarray:
    """Compute the equation terms for a batch of one id's cells and the fixed side's ``vectors``."""
    vectors = vectors.astype(np.float64)
    weights = np.asarray(cells["weight"])
    targets = np.asarray(cells["target"])
    terms = [[np.sum(cells["counted"].to_numpy())]]
    for span in spans:
        factors = vectors[:, span]
        terms.append((np.vstack([factors.T * weights, targets]) @ factors).ravel())
    return np.concatenate(terms)


def _unpack_systems(terms: np.ndarray, ranks: Sequence[int]) -> list[np.ndarray]:
    spans = rank_spans([(rank + 1) * rank for rank in ranks])
    return [
        terms[:, 1:][:, span].reshape(-1, rank + 1, rank)
        for span, rank in zip(spans, ranks)
    ]
