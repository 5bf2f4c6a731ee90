"""Dictionary encoding of string ids as integer indices, using joins against lookup tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.operators.ranking import add_row_number
from basketloom.parallel import run_concurrently

MAX_INDEX = 2**31 - 1


def build_dictionary(
    df: DataFrame, key_col: str, index_col: str, first: int = 0
) -> DataFrame:
    """Index the distinct values of ``key_col`` in ascending order, as the int column ``index_col``.

    The indices depend only on the set of values. Evaluating one beyond 32 bits raises an error.
    """
    indexed = add_row_number(df.select(key_col).distinct(), [key_col], index_col, first)
    return indexed.withColumn(index_col, to_int_index(index_col, key_col))


def to_int_index(index_col: str, key_col: str) -> Column:
    """Cast ``index_col`` to int, raising an error that names ``key_col`` on overflow."""
    overflow = F.raise_error(
        f"too many distinct values of {key_col} to number in 32 bits"
    )
    return F.when(
        F.col(index_col) <= MAX_INDEX, F.col(index_col).cast("int")
    ).otherwise(overflow)


def build_new_entries(dictionary: DataFrame, df: DataFrame) -> DataFrame:
    """Build entries for ids in ``df`` missing from ``dictionary``, starting after its max index."""
    key_col, index_col = dictionary.columns
    last_index = dictionary.agg(F.max(index_col)).first()[0]
    new_ids = df.select(key_col).distinct().join(dictionary, key_col, "left_anti")
    return build_dictionary(
        new_ids, key_col, index_col, first=0 if last_index is None else last_index + 1
    )


@dataclass(frozen=True)
class IdDictionaries:
    """Lookup tables for ``users`` (``uid, user_idx``) and ``products`` (``pid, item_idx``)."""

    users: DataFrame
    products: DataFrame

    @classmethod
    def of(cls, orders: DataFrame) -> "IdDictionaries":
        """Build the dictionaries for all users and products in ``orders``."""
        users, products = run_concurrently(
            orders.sparkSession,
            lambda: build_dictionary(orders, "uid", "user_idx"),
            lambda: build_dictionary(orders, "pid", "item_idx"),
        )
        return cls(users, products)

    def encode(self, orders: DataFrame) -> DataFrame:
        """Encode each order row as ``user_idx, item_idx, rating``, with quantity as the rating."""
        joined = orders.join(self.users, "uid").join(self.products, "pid")
        rating = F.col("order_count").cast("float").alias("rating")
        return joined.select("user_idx", "item_idx", rating)

    def decode(self, df: DataFrame) -> DataFrame:
        """Add the original ``uid`` and ``pid`` by looking up ``user_idx`` and ``item_idx``."""
        joined = df.join(self.users, "user_idx").join(self.products, "item_idx")
        return joined.select(*df.columns, "uid", "pid")


def union_dictionaries(users: DataFrame, products: DataFrame) -> DataFrame:
    """Union both dictionaries by position, as ``kind``, ``raw_id`` and the remaining columns."""

    def with_kind(df: DataFrame, kind: str, key_col: str) -> DataFrame:
        other_cols = df.drop(key_col).columns
        return df.select(
            F.lit(kind).alias("kind"), F.col(key_col).alias("raw_id"), *other_cols
        )

    return with_kind(users, "user", "uid").union(with_kind(products, "product", "pid"))
