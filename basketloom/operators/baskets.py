"""Per-user basket aggregations that split large baskets across tasks to avoid skew."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.columns import hash_bucket, explode_range
from basketloom.operators.dictionaries import build_dictionary
from basketloom.parallel import run_concurrently, task_count
from basketloom.scratch import materialize

BASKET_CHUNK_SIZE = 256
PURCHASES_PER_TASK = 1_000_000

_NUMBER_BITS = 32


@dataclass(frozen=True)
class Baskets:
    """User baskets: ``purchases``, unique by ``uid, pid``, and each ``large`` basket's ``size``."""

    purchases: DataFrame
    n_purchases: int
    large: DataFrame
    chunk: int

    @classmethod
    def of(cls, purchases: DataFrame, chunk_size: int = BASKET_CHUNK_SIZE) -> "Baskets":
        """Build baskets, treating those with more than ``chunk_size`` products as large."""
        sizes = purchases.groupBy("uid").agg(F.count("*").alias("size"))
        n_purchases, large_baskets = run_concurrently(
            purchases.sparkSession,
            purchases.count,
            lambda: materialize(sizes.filter(F.col("size") > chunk_size)),
        )
        return cls(purchases, n_purchases, large_baskets, chunk_size)

    def giants(self) -> DataFrame:
        """Return the ``uid`` of each large basket with more pairs than the total purchase count."""
        return self.large.filter(F.col("size") ** 2 > 2 * self.n_purchases).select(
            "uid"
        )

    def without(self, users: DataFrame) -> "Baskets":
        """Return a copy that excludes the purchases of ``users``."""
        return replace(self, purchases=self.purchases.join(users, "uid", "left_anti"))

    def sum_over_pairs(self, term: Column, output_col: str, where: Column) -> DataFrame:
        """Sum ``term`` over each user's purchase pairs ``a``, ``b``, grouped by ``pid1 <= pid2``.

        Large baskets are split into chunks, and each pair of chunks forms its own group, so no
        group exceeds two chunks. Pairs are aggregated map-side, and only partial sums are shuffled.

        Pairs far outnumber purchases, so the grouping key is packed into one bigint. In ``term``
        and ``where``, ``pid`` is a dictionary code that sorts like the original pid.
        """
        products = build_dictionary(self.purchases, "pid", "number")
        encoded = self.purchases.join(products, "pid").withColumn(
            "pid", F.col("number")
        )
        entry = F.struct("chunk", *self.purchases.drop("uid").columns)
        min_pid = F.least("a.pid", "b.pid")
        max_pid = F.greatest("a.pid", "b.pid")
        pair_sums = (
            self._chunked(encoded)
            .withColumn("other", explode_range(F.col("chunks")))
            .withColumns(
                {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
            )
            .repartition(self._tasks(), "uid", "low", "high")
            .groupBy("uid", "low", "high")
            .agg(F.collect_list(entry).alias("entries"))
            .withColumn("a", F.explode("entries"))
            .withColumn("b", F.explode("entries"))
            .filter(
                (F.col("low") == F.col("high")) | (F.col("a.chunk") != F.col("b.chunk"))
            )
            .filter(where)
            .groupBy(
                (F.shiftleft(min_pid.cast("bigint"), _NUMBER_BITS) + max_pid).alias(
                    "pair"
                )
            )
            .agg(F.sum(term).alias(output_col))
            .withColumn("number1", F.shiftright("pair", _NUMBER_BITS).cast("int"))
            .withColumn(
                "number2", F.col("pair").bitwiseAND(2**_NUMBER_BITS - 1).cast("int")
            )
        )
        return (
            pair_sums.join(products.toDF("pid1", "number1"), "number1")
            .join(products.toDF("pid2", "number2"), "number2")
            .select("pid1", "pid2", output_col)
        )

    def _chunked(self, purchases: DataFrame) -> DataFrame:
        """Add the basket's chunk count as ``chunks`` and the pid's hash bucket as ``chunk``."""
        n_chunks = F.coalesce(F.ceil(F.col("size") / self.chunk), F.lit(1))
        with_sizes = purchases.join(self.large, "uid", "left")
        return with_sizes.withColumns(
            {"chunks": n_chunks, "chunk": hash_bucket("pid", n_chunks)}
        )

    def _tasks(self) -> int:
        return task_count(
            self.purchases.sparkSession, self.n_purchases, PURCHASES_PER_TASK
        )
