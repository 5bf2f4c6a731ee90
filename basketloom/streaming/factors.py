"""Incremental ALS model updates from the order feed."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators import equations, factors
from basketloom.operators.factors import IMPLICIT, ITERATIONS, RANK
from basketloom.operators.increments import define_upsert_table, define_sum_table
from basketloom.operators.ranking import LIST_LENGTH
from basketloom.operators.retrieval import best_matches
from basketloom.operators.sweeps import Sweeps
from basketloom.parallel import run_concurrently
from basketloom.scratch import materialize
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.store import Transaction, open_store
from basketloom.sources.tables import Source, read_orders, filter_valid_orders
from basketloom.streaming.orders import run_deduplicated_feed
from basketloom.streaming.runner import AVAILABLE_NOW, TriggerConfig, next_revision

CELLS = define_sum_table("cells", "uid", "pid")
USERS = define_upsert_table("users", "uid")
PRODUCTS = define_upsert_table("products", "pid")
LISTS = define_upsert_table("lists", "uid")
# Each product's normal equations, summed over its interactions with users who have factors.
PRODUCT_EQUATIONS = KeyedTable("product_equations", "id", equations.add_equations)


def stream_als_update(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rank: int = RANK,
    iterations: int = ITERATIONS,
    n: int = LIST_LENGTH,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update ALS factors from the feed between full refits and return its buyers' recommendations.

    The first run fits the implicit-feedback model on the order table. Each micro-batch then
    recomputes its buyers' factors from their full histories, updates the factors of the products
    they bought, and refreshes their recommendations, excluding purchased products. Each product's
    normal equations are persisted and updated with deltas from the affected buyers only, which
    avoids rereading all other buyers of a bestseller.

    A new product gets its factors from buyers who already have factors, and its other buyers are
    then recomputed. Until it has such a buyer, its purchases are buffered in the ``waiting`` table.
    """
    store = open_store(spark, target, "moving_factors")
    if not store.has(CELLS.name):
        with store.draft() as pending:
            _initialize_model(pending, read_orders(spark, source), rank, iterations)
    run_deduplicated_feed(source, store, partial(_update_model, n), pace)
    return LISTS.read(store).select("uid", F.inline("products"))


def _initialize_model(
    pending: Transaction, orders: DataFrame, rank: int, iterations: int
) -> None:
    model, cells = run_concurrently(
        pending.spark,
        lambda: factors.fit(orders, rank, iterations),
        lambda: CELLS.replace(pending, IMPLICIT.cells(orders)),
    )
    pending.notes["rank"] = rank
    user_gram, *_ = run_concurrently(
        pending.spark,
        lambda: _gram(model.users, rank),
        lambda: _upsert_with_revision(pending, USERS, model.users),
        lambda: _upsert_with_revision(pending, PRODUCTS, model.products),
        lambda: _add_to_equations(pending, cells.join(model.users, "uid")),
    )
    pending.notes["user_gram"] = user_gram.tolist()


def _update_model(n: int, pending: Transaction, events: DataFrame) -> None:
    deltas = materialize(IMPLICIT.cells(filter_valid_orders(events)))
    deferred = deltas.select("uid", "pid")
    if pending.has("waiting"):
        deferred = deferred.union(pending.read("waiting")).distinct()
    buyers = updated_uids = deltas.select("uid").distinct()
    pids = deltas.select("pid")
    while True:
        deferred = materialize(
            deferred.join(PRODUCTS.read(pending), "pid", "left_anti")
        )
        _solve_buyers(pending, buyers, deltas)
        _solve_products(pending, pids.union(deferred.select("pid")).distinct())
        resolved = deferred.join(PRODUCTS.read(pending), "pid", "left_semi")
        buyers = materialize(resolved.select("uid").distinct())
        if buyers.isEmpty():
            break
        updated_uids, deltas, pids = (
            updated_uids.union(buyers),
            deltas.limit(0),
            pids.limit(0),
        )

    cells, users, _ = run_concurrently(
        pending.spark,
        lambda: materialize(CELLS.read(pending, only=updated_uids)),
        lambda: _read_vectors(pending, USERS, only=updated_uids),
        lambda: pending.replace("waiting", deferred),
    )
    # Users with only returns have a zero vector, which scores every product equally.
    nonzero_users = users.filter(F.exists("features", lambda factor: factor != 0))
    top_products = best_matches(
        nonzero_users, _read_vectors(pending, PRODUCTS), n, excluded=cells
    )
    entries = F.sort_array(F.collect_list(F.struct("place", "pid", "score"))).alias(
        "products"
    )
    recs = users.select("uid").join(
        top_products.groupBy("uid").agg(entries), "uid", "left"
    )
    _upsert_with_revision(pending, LISTS, recs)


def _solve_buyers(pending: Transaction, buyers: DataFrame, deltas: DataFrame) -> None:
    """Upsert ``deltas`` into ``CELLS`` and recompute factors for ``buyers`` from full histories.

    Their old contributions to the products' normal equations are subtracted and the new ones added.
    """
    spark, rank = pending.spark, pending.notes["rank"]
    old_cells, old_users, products = run_concurrently(
        spark,
        lambda: materialize(CELLS.read(pending, only=buyers)),
        lambda: _read_vectors(pending, USERS, only=buyers),
        lambda: _read_vectors(pending, PRODUCTS),
    )
    cells = materialize(CELLS.merge(old_cells.unionByName(deltas)))
    with Sweeps(cells.join(products, "pid", "left_semi"), [rank], IMPLICIT) as solver:
        users = materialize(solver.solve_users(products))

    retractions = old_cells.withColumns(
        {name: -F.col(name) for name in equations.CELL_VALUE_COLUMNS}
    )
    corrections = retractions.join(old_users, "uid").unionByName(
        cells.join(users, "uid")
    )
    new_gram, old_gram, *_ = run_concurrently(
        spark,
        lambda: _gram(users, rank),
        lambda: _gram(old_users, rank),
        lambda: _add_to_equations(pending, corrections),
        lambda: _upsert_with_revision(pending, USERS, users),
        lambda: CELLS.upsert(pending, deltas),
    )
    pending.notes["user_gram"] = (
        np.array(pending.notes["user_gram"]) + new_gram - old_gram
    ).tolist()


def _solve_products(pending: Transaction, pids: DataFrame) -> None:
    product_equations = PRODUCT_EQUATIONS.read(pending, only=pids.toDF("id"))
    grams = [np.array(pending.notes["user_gram"])]
    product_factors = equations.solve_equations(product_equations, grams, IMPLICIT)
    _upsert_with_revision(
        pending, PRODUCTS, product_factors.withColumnRenamed("id", "pid")
    )


def _add_to_equations(pending: Transaction, cells: DataFrame) -> None:
    """Add ``cells``, already joined to user ``features``, to the products' normal equations."""
    salted_cells = equations.salt_hot_keys(cells, "pid").withColumnRenamed("pid", "id")
    terms = equations.normal_equations(salted_cells, [pending.notes["rank"]])
    PRODUCT_EQUATIONS.upsert(pending, terms)


def _upsert_with_revision(
    pending: Transaction, table: KeyedTable, df: DataFrame
) -> None:
    key, *value_columns = df.columns
    table.upsert(pending, df.select(key, next_revision(pending, table), *value_columns))


def _read_vectors(
    pending: Transaction, table: KeyedTable, only: DataFrame | None = None
) -> DataFrame:
    return materialize(table.read(pending, only).drop("revision"))


def _gram(user_factors: DataFrame, rank: int) -> np.ndarray:
    return equations.gram_matrices(user_factors, [rank], IMPLICIT)[0]
