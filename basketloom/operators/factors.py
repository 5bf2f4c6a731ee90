"""Matrix factorisation: a vector per user and product, whose dot product scores the pair."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.columns import dot, deterministic_rand
from basketloom.operators.dictionaries import IdDictionaries
from basketloom.operators.equations import Loss
from basketloom.operators.purchases import SEED
from basketloom.operators.sweeps import Sweeps
from basketloom.parallel import run_concurrently, task_count
from basketloom.scratch import materialize
from basketloom.sources.store import Transaction, TableReader

RANK = 10
ITERATIONS = 10
IMPLICIT = Loss(implicit=True)
EXPLICIT = Loss(implicit=False)
RATINGS_PER_BLOCK = 5_000_000
NEW_USER_NORM = 0.01


@dataclass(frozen=True)
class FactorModel:
    """User (``uid, features``) and product (``pid, features``) factors, with hyperparameters."""

    users: DataFrame
    products: DataFrame
    rank: int
    iterations: int
    loss: Loss

    def predict(self, pairs: DataFrame, keep_untrained: bool = False) -> DataFrame:
        """Add a ``prediction``; cold-start pairs are dropped, or get null if ``keep_untrained``."""
        joined = with_factors(
            pairs, self.users, self.products, "left" if keep_untrained else "inner"
        )
        prediction = dot("user_features", "product_features").alias("prediction")
        return joined.select(*pairs.columns, prediction)

    def save(self, txn: Transaction, name: str = "model") -> None:
        """Save the factors under their original ids, along with the hyperparameters."""
        run_concurrently(
            txn.spark,
            lambda: txn.replace(f"{name}_users", self.users),
            lambda: txn.replace(f"{name}_products", self.products),
        )
        params = {
            "rank": self.rank,
            "iterations": self.iterations,
            "loss": asdict(self.loss),
        }
        txn.notes[name] = params

    @classmethod
    def load(cls, tables: TableReader, name: str = "model") -> "FactorModel":
        """Load the model saved under ``name``."""
        users = tables.read(f"{name}_users")
        products = tables.read(f"{name}_products")
        params = tables.notes[name]
        return cls(
            users,
            products,
            params["rank"],
            params["iterations"],
            Loss(**params["loss"]),
        )


def fit(
    orders: DataFrame,
    rank: int = RANK,
    iterations: int = ITERATIONS,
    loss: Loss = IMPLICIT,
    seed: int = SEED,
) -> FactorModel:
    """Fit a model from random initial factors, using each order row's quantity as a rating.

    Initialisation depends only on ``seed`` and the user ids. Apart from rounding, the factors are
    therefore the same for any partitioning, and whether or not hot products are salted.
    """
    return _run_als_iterations(
        orders, init_user_factors(orders, [rank], seed), rank, iterations, loss
    )


def fit_with_spark_ml(
    orders: DataFrame,
    rank: int = RANK,
    iterations: int = ITERATIONS,
    loss: Loss = IMPLICIT,
    seed: int = SEED,
) -> FactorModel:
    """Minimise the same loss as ``fit`` with Spark ML's ALS.

    Its initialisation depends on the block count, and it holds all ratings of an id in one task.
    """
    # Under implicit feedback an id without a positive rating solves to zero, and can make Spark
    # ML's equations singular, so such ids are excluded from the fit and zero-filled afterwards.
    ids = IdDictionaries.of(
        orders.filter(F.col("order_count") > 0) if loss.implicit else orders
    )
    num_blocks = task_count(orders.sparkSession, orders.count(), RATINGS_PER_BLOCK)
    als_model = ALS(
        userCol="user_idx",
        itemCol="item_idx",
        rank=rank,
        maxIter=iterations,
        implicitPrefs=loss.implicit,
        regParam=loss.regularisation,
        alpha=loss.confidence,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(materialize(ids.encode(orders)))

    def decode_factors(
        key_col: str, dictionary: DataFrame, factors: DataFrame
    ) -> DataFrame:
        decoded = dictionary.toDF(key_col, "id").join(factors, "id")
        features = F.coalesce(
            "features", F.array_repeat(F.lit(0.0).cast("float"), rank)
        )
        all_factors = orders.select(key_col).distinct().join(decoded, key_col, "left")
        return materialize(all_factors.select(key_col, features.alias("features")))

    users, products = run_concurrently(
        orders.sparkSession,
        partial(decode_factors, "uid", ids.users, als_model.userFactors),
        partial(decode_factors, "pid", ids.products, als_model.itemFactors),
    )
    return FactorModel(users, products, rank, iterations, loss)


def continue_training(
    model: FactorModel, orders: DataFrame, iterations: int, seed: int = SEED
) -> FactorModel:
    """Warm-start training on ``orders`` from the model's factors; new users start near zero."""
    random_factors = init_user_factors(orders, [model.rank], seed, NEW_USER_NORM).toDF(
        "uid", "fresh"
    )
    start = random_factors.join(model.users, "uid", "left")
    start = start.select("uid", F.coalesce("features", "fresh").alias("features"))
    trained = _run_als_iterations(orders, start, model.rank, iterations, model.loss)
    return replace(trained, iterations=model.iterations + iterations)


def fold_in(model: FactorModel, orders: DataFrame) -> FactorModel:
    """Return a model of only the users in ``orders``, solved with the product factors fixed."""
    matched_orders = orders.join(model.products, "pid", "left_semi")
    with Sweeps(model.loss.cells(matched_orders), [model.rank], model.loss) as solver:
        return replace(model, users=solver.solve_users(model.products))


def explicit_loss_by_iteration(
    orders: DataFrame, rank: int = RANK, iterations: int = ITERATIONS, seed: int = SEED
) -> DataFrame:
    """Return ``iteration, n_ratings, train_mse, loss`` for each iteration of one explicit fit."""
    with Sweeps(EXPLICIT.cells(orders), [rank], EXPLICIT) as solver:
        steps = list(
            solver.iterate(
                init_user_factors(orders, [rank], seed), range(1, iterations + 1)
            )
        )

    ratings = materialize(orders.groupBy("uid", "pid", "order_count").count())
    losses = [
        _explicit_loss(ratings, users, products).select(
            F.lit(iteration).alias("iteration"), "*"
        )
        for iteration, users, products in steps
    ]
    return reduce(DataFrame.union, losses)


def init_user_factors(
    orders: DataFrame, ranks: Sequence[int], seed: int, norm: float = 1.0
) -> DataFrame:
    """Return ``uid, features`` with deterministic random factors.

    ``features`` concatenates one vector per rank, each with an L2 norm of about ``norm``.
    """
    positions = F.sequence(F.lit(1), F.lit(max(ranks)))
    noise = F.transform(
        positions, lambda position: deterministic_rand(seed, "uid", position) - 0.5
    )

    def build_vector(rank: int) -> Column:
        return F.transform(
            F.slice("noise", 1, rank), lambda x: x * (norm * (12 / rank) ** 0.5)
        )

    features = (
        F.concat(*map(build_vector, ranks)).cast("array<float>").alias("features")
    )
    return (
        orders.select("uid")
        .distinct()
        .withColumn("noise", noise)
        .select("uid", features)
    )


def with_factors(
    pairs: DataFrame, users: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``pairs`` with their ``user_features`` and ``product_features``."""
    joined = pairs.join(
        users.withColumnRenamed("features", "user_features"), "uid", how
    )
    return joined.join(
        products.withColumnRenamed("features", "product_features"), "pid", how
    )


def _explicit_loss(
    ratings: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    sq_norm = dot("features", "features")
    count = F.col("count")
    joined = with_factors(
        ratings,
        users.withColumn("user_square", sq_norm),
        products.withColumn("square", sq_norm),
    )
    sse = F.sum(
        count * (F.col("order_count") - dot("user_features", "product_features")) ** 2
    )
    penalty = EXPLICIT.regularisation * F.sum(
        count * (F.col("user_square") + F.col("square"))
    )
    return joined.agg(
        F.sum(count).alias("n_ratings"),
        (sse / F.sum(count)).alias("train_mse"),
        (sse + penalty).alias("loss"),
    )


def _run_als_iterations(
    orders: DataFrame, start: DataFrame, rank: int, iterations: int, loss: Loss
) -> FactorModel:
    with Sweeps(loss.cells(orders), [rank], loss) as solver:
        [(_, users, products)] = solver.iterate(start, [iterations])
    return FactorModel(users, products, rank, iterations, loss)
