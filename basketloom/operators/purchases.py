"""Purchase history transformations shared by several jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.columns import deterministic_rand, expand_runs
from basketloom.operators.ranking import LIST_LENGTH

SEED = 42
TRAIN_FRACTION = 0.6
TEST_FRACTION = 0.2


def purchase_totals(orders: DataFrame) -> DataFrame:
    """Aggregate orders by user and product into ``uid, pid, n_rows, quantity``.

    The summed quantity represents the user's preference for the product. Aggregating before any
    join reduces a high-volume account to one row per product.
    """
    return orders.groupBy("uid", "pid").agg(
        F.count("*").alias("n_rows"), F.sum("order_count").alias("quantity")
    )


def exclude_purchased(
    df: DataFrame, purchases: DataFrame, by_user: bool = False
) -> DataFrame:
    """Drop rows whose user-product pair occurs in ``purchases``, regardless of quantity.

    ``by_user`` uses ``mark_purchased`` instead of an anti join, which suits a few rows per user.
    """
    if by_user:
        return mark_purchased(df, purchases).filter(~F.col("bought")).drop("bought")
    return df.join(purchases, ["uid", "pid"], "left_anti")


def mark_purchased(df: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add a ``bought`` flag for whether each user-product pair occurs in ``purchases``.

    Expects a few rows per user in ``df`` and deduplicated ``purchases``. The join key is ``uid``
    alone, so input that is already partitioned by user is not shuffled again.
    """
    basket = F.collect_list("pid").alias("basket")
    baskets = purchases.repartition("uid").groupBy("uid").agg(basket)
    is_purchased = F.coalesce(F.array_contains("basket", F.col("pid")), F.lit(False))
    return df.join(baskets, "uid", "left").select(
        *df.columns, is_purchased.alias("bought")
    )


def order_history(orders: DataFrame) -> DataFrame:
    """Collect each buyer's order rows into a sorted array, returning ``uid, orders, n_orders``.

    Duplicate rows are shuffled once, with a count, and expanded only in the result.
    """
    entries = orders.groupBy("uid", "pid", "order_count").agg(
        F.count("*").alias("copies")
    )
    run = F.struct(F.struct("pid", "order_count").alias("entry"), "copies")
    history = expand_runs(F.sort_array(F.collect_list(run)), "entry")
    return entries.groupBy("uid").agg(
        history.alias("orders"), F.sum("copies").alias("n_orders")
    )


def bestsellers(totals: DataFrame, n: int = LIST_LENGTH) -> list[tuple[str, int]]:
    """Return the top ``n`` products by order rows, with their counts; ties go to the smaller pid."""
    counts = totals.groupBy("pid").agg(F.sum("n_rows").alias("n_rows"))
    return [tuple(row) for row in counts.orderBy(F.desc("n_rows"), "pid").take(n)]


def split_orders(
    orders: DataFrame,
    seed: int = SEED,
    train_fraction: float = TRAIN_FRACTION,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Add a random ``split`` column: ``train``, ``test`` or, for the remainder, ``validation``.

    Splits are assigned per user-product pair, so held-out pairs never leak into training.
    """
    rand = deterministic_rand(seed, "uid", "pid")
    split = F.when(rand < train_fraction, "train").when(
        rand < train_fraction + test_fraction, "test"
    )
    return orders.withColumn("split", split.otherwise("validation"))
