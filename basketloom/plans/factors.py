"""Jobs that train an ALS model on all purchases and use it for inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators import factors, retrieval
from basketloom.operators.dictionaries import union_dictionaries
from basketloom.operators.equations import Loss
from basketloom.operators.evaluation import squared_error
from basketloom.operators.factors import (
    EXPLICIT,
    IMPLICIT,
    ITERATIONS,
    RANK,
    FactorModel,
)
from basketloom.operators.ranking import LIST_LENGTH
from basketloom.parallel import run_concurrently
from basketloom.scratch import materialize
from basketloom.sources.store import TableStore, open_store
from basketloom.sources.tables import (
    Source,
    fingerprint,
    read_events,
    read_orders,
    read_product_views,
)


def als_implicit_factors(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rank: int = RANK,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Fit and save user and product factors that predict whether a product is purchased."""
    model = _fit_and_save(spark, source, target, rank, iterations, IMPLICIT)
    return union_dictionaries(model.users, model.products)


def als_explicit_factors(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    rank: int = RANK,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Fit and save user and product factors that predict the quantity purchased."""
    model = _fit_and_save(spark, source, target, rank, iterations, EXPLICIT)
    return union_dictionaries(model.users, model.products)


def als_convergence(
    spark: SparkSession,
    source: Source,
    *,
    rank: int = RANK,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Report the explicit model's training loss per iteration, to help tune the iteration count."""
    return factors.explicit_loss_by_iteration(
        read_orders(spark, source), rank, iterations
    )


def als_predict_requests(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    any_saved: bool = False,
) -> DataFrame:
    """Score page views with the saved model, dropping those with an unknown user or product."""
    model = load_or_fit_model(spark, source, target, any_saved=any_saved)
    return model.predict(read_product_views(spark, source))


def als_feed_mse(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    any_saved: bool = False,
) -> DataFrame:
    """Compute both saved models' MSE on the feed's quantities, to compare with ``baseline_mse``."""
    events = read_events(spark, source)

    def compute_mse(name: str, loss: Loss) -> DataFrame:
        predictions = load_or_fit_model(spark, source, target, loss, any_saved).predict(
            events
        )
        return predictions.agg(
            F.lit(name).alias("predictor"), *squared_error(F.col("prediction"))
        )

    explicit_mse, implicit_mse = run_concurrently(
        spark,
        lambda: compute_mse("explicit", EXPLICIT),
        lambda: compute_mse("implicit", IMPLICIT),
    )
    return explicit_mse.union(implicit_mse)


def als_recommend_unseen(
    spark: SparkSession, source: Source, *, n: int = LIST_LENGTH
) -> DataFrame:
    """Fit on all purchases and recommend the top ``n`` unpurchased products to each buyer."""
    orders = read_orders(spark, source)
    purchased = orders.select("uid", "pid").distinct()
    return retrieval.products_for_users(factors.fit(orders), n, excluded=purchased)


def als_product_audience(
    spark: SparkSession, source: Source, *, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` users for each product by predicted score."""
    return retrieval.users_for_products(factors.fit(read_orders(spark, source)), n)


def als_similar_products(
    spark: SparkSession, source: Source, *, n: int = LIST_LENGTH
) -> DataFrame:
    """Find each product's nearest neighbours in factor space, with or without common buyers."""
    return retrieval.nearest_products(factors.fit(read_orders(spark, source)), n)


def approx_als_top_products(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    n: int = LIST_LENGTH,
    any_saved: bool = False,
) -> DataFrame:
    """Approximate each user's top ``n`` products by scoring a shortlist with the saved model."""
    model = load_or_fit_model(spark, source, target, any_saved=any_saved)
    return retrieval.best_matches(
        model.users, retrieval.shortlist_products(model, n), n
    )


def als_fold_in_users(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    n: int = LIST_LENGTH,
    any_saved: bool = False,
) -> DataFrame:
    """Recommend to the feed's first-time buyers from the saved model, without retraining it."""
    model = load_or_fit_model(spark, source, target, any_saved=any_saved)
    events = materialize(
        read_events(spark, source)
        .join(model.users, "uid", "left_anti")
        .join(model.products, "pid", "left_semi")
    )
    new_users = materialize(
        events.filter(F.col("order_count") > 0).select("uid").distinct()
    )
    return retrieval.products_for_users(
        factors.fold_in(model, events.join(new_users, "uid")), n
    )


def als_warm_start(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    iterations: int = 3,
    any_saved: bool = False,
) -> DataFrame:
    """Warm-start from the saved model on old and new purchases, keeping the factors comparable.

    The updated model is saved separately from the base model.
    """
    base_model = load_or_fit_model(spark, source, target, any_saved=any_saved)
    purchases = read_orders(spark, source).unionByName(
        read_events(spark, source).drop("event_id")
    )
    store = open_store(spark, target, "als_continued_model")
    model = _save_model(
        store, factors.continue_training(base_model, purchases, iterations)
    )
    old_factors = union_dictionaries(
        base_model.users, base_model.products
    ).withColumnRenamed("features", "old_features")
    joined = union_dictionaries(model.users, model.products).join(
        old_factors, ["kind", "raw_id"], "left"
    )
    return joined.select("kind", "raw_id", "old_features", "features")


def load_or_fit_model(
    spark: SparkSession,
    source: Source,
    target: str | None,
    loss: Loss = IMPLICIT,
    any_saved: bool = False,
) -> FactorModel:
    """Load a model fitted on the source's orders with default hyperparameters, or fit and save one.

    A saved model with different training data or hyperparameters is not overwritten, and is used
    only if ``any_saved`` is set.
    """
    store = _open_model_store(spark, target, loss)
    if any_saved and store.version:
        return FactorModel.load(store)
    orders = read_orders(spark, source)
    cache_key = [fingerprint(orders), RANK, ITERATIONS]
    if store.version and store.notes["fitted_on"] != cache_key:
        store = _open_model_store(spark, target, loss, "default_model")
    if store.notes.get("fitted_on") == cache_key:
        return FactorModel.load(store)
    return _save_model(store, factors.fit(orders, loss=loss), fitted_on=cache_key)


def _fit_and_save(
    spark: SparkSession,
    source: Source,
    target: str | None,
    rank: int,
    iterations: int,
    loss: Loss,
) -> FactorModel:
    orders = read_orders(spark, source)
    model, digest = run_concurrently(
        spark,
        lambda: factors.fit(orders, rank, iterations, loss),
        lambda: fingerprint(orders),
    )
    return _save_model(
        _open_model_store(spark, target, loss),
        model,
        fitted_on=[digest, rank, iterations],
    )


def _save_model(store: TableStore, model: FactorModel, **metadata) -> FactorModel:
    with store.draft() as txn:
        model.save(txn)
        txn.notes.update(metadata)
    return FactorModel.load(store)


def _open_model_store(
    spark: SparkSession, target: str | None, loss: Loss, name: str = "model"
) -> TableStore:
    return open_store(
        spark, target, f"als_{'implicit' if loss.implicit else 'explicit'}_{name}"
    )
