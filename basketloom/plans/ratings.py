"""Jobs that prepare purchases for matrix factorisation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.dictionaries import (
    IdDictionaries,
    build_new_entries,
    union_dictionaries,
)
from basketloom.operators.purchases import SEED, split_orders
from basketloom.parallel import run_concurrently
from basketloom.sources.store import Transaction, TableReader, open_store
from basketloom.sources.tables import Source, read_events, read_orders


def id_dictionaries(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Assign a 32-bit index to every user and product, and save both dictionaries."""
    store = open_store(spark, target, "dictionaries")
    with store.draft() as txn:
        _save_dictionaries(txn, read_orders(spark, source))
    return _entries(_load_dictionaries(store))


def extend_id_dictionaries(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the feed's new users and products to the dictionaries, preserving existing indices."""
    store = open_store(spark, target, "dictionaries")
    if not store.has("users"):
        with store.draft() as txn:
            _save_dictionaries(txn, read_orders(spark, source))
    existing = _load_dictionaries(store)
    events = read_events(spark, source)
    with store.draft() as txn:
        run_concurrently(
            spark,
            lambda: txn.append("users", build_new_entries(existing.users, events)),
            lambda: txn.append(
                "products", build_new_entries(existing.products, events)
            ),
        )
    # IDs from the order table have contiguous indices starting at 0.
    n_users, n_products = store.notes["ids_from_orders"]
    is_new = F.col("idx") >= F.when(F.col("kind") == "user", n_users).otherwise(
        n_products
    )
    old_idx = F.when(~is_new, F.col("idx")).alias("old_idx")
    entries = _entries(_load_dictionaries(store))
    return entries.select("kind", "raw_id", is_new.alias("is_new"), old_idx, "idx")


def encode_ratings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Save the purchases as integer-keyed ratings, and return them with their IDs decoded."""
    orders = read_orders(spark, source)
    store = open_store(spark, target, "ratings")
    with store.draft() as txn:
        txn.replace("ratings", _save_dictionaries(txn, orders).encode(orders))
    return _load_dictionaries(store).decode(store.read("ratings"))


def split_ratings(
    spark: SparkSession, source: Source, *, seed: int = SEED
) -> DataFrame:
    """Split the purchases deterministically into 60% train, 20% test and 20% validation."""
    return split_orders(read_orders(spark, source), seed)


def _save_dictionaries(txn: Transaction, orders: DataFrame) -> IdDictionaries:
    id_dicts = IdDictionaries.of(orders)
    txn.notes["ids_from_orders"] = run_concurrently(
        txn.spark,
        lambda: txn.replace("users", id_dicts.users).count(),
        lambda: txn.replace("products", id_dicts.products).count(),
    )
    return _load_dictionaries(txn)


def _load_dictionaries(reader: TableReader) -> IdDictionaries:
    return IdDictionaries(reader.read("users"), reader.read("products"))


def _entries(id_dicts: IdDictionaries) -> DataFrame:
    return union_dictionaries(id_dicts.users, id_dicts.products).toDF(
        "kind", "raw_id", "idx"
    )
