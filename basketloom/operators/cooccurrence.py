"""Product co-occurrence counts and cosine similarity.

With m(u, i) the number of order rows of user u for product i, the co-occurrence C(i, j) sums
m(u, i) * m(u, j) over users. A product's support is C(i, i), and the similarity of two products
is the cosine C(i, j) / sqrt(C(i, i) * C(j, j)).

Both are symmetric, so tables store each pair once, with ``pid1 <= pid2``. Use ``both_directions``
to add the reversed pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.columns import (
    order_by_score_desc,
    deterministic_rand,
    explode_range,
)
from basketloom.operators.baskets import BASKET_CHUNK_SIZE, Baskets
from basketloom.operators.purchases import SEED
from basketloom.operators.ranking import top_n
from basketloom.parallel import run_concurrently
from basketloom.scratch import materialize

SAMPLED_BUYERS = 2_048


def product_supports(totals: DataFrame) -> DataFrame:
    """Return ``pid, support, buyers, n_rows, quantity`` per product, without generating pairs."""
    return totals.groupBy("pid").agg(
        _support(),
        F.count("*").alias("buyers"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("quantity").alias("quantity"),
    )


def pair_counts(totals: DataFrame, chunk: int = BASKET_CHUNK_SIZE) -> DataFrame:
    """Return co-occurrence counts ``pid1, pid2, n``, including the diagonal."""
    return _count_pairs(_build_baskets(totals, chunk))


def pair_count_changes(existing: DataFrame, added: DataFrame) -> DataFrame:
    """Return the ``pair_counts`` deltas (``pid1, pid2, n``) caused by the ``added`` totals.

    Only pairs that involve an added purchase are generated, so the ``existing`` totals only need to
    cover the users in ``added``. With m existing and d added rows, (m + d)(m + d)' - mm' is the
    symmetric part of d(2m + d)'.
    """
    old = existing.select("uid", "pid", F.col("n_rows").alias("m"), F.lit(0).alias("d"))
    new = added.select("uid", "pid", F.lit(0).alias("m"), F.col("n_rows").alias("d"))
    merged = (
        old.union(new)
        .groupBy("uid", "pid")
        .agg(F.sum("m").alias("m"), F.sum("d").alias("d"))
    )
    term = F.col("a.d") * (2 * F.col("b.m") + F.col("b.d"))
    sums = Baskets.of(materialize(merged)).sum_over_pairs(
        term, "n", where=F.col("a.d") > 0
    )
    on_diagonal = F.col("pid1") == F.col("pid2")
    return sums.withColumn(
        "n", F.when(on_diagonal, F.col("n")).otherwise(F.shiftright("n", 1))
    )


def with_similarity(counts: DataFrame, supports: DataFrame) -> DataFrame:
    """Drop self-pairs from ``counts`` and add a cosine ``similarity`` column."""
    supports = supports.select("pid", F.col("support").cast("double"))
    cosine = F.col("n") / F.sqrt(F.col("support1") * F.col("support2"))
    return (
        counts.filter(F.col("pid1") != F.col("pid2"))
        .join(supports.toDF("pid1", "support1"), "pid1")
        .join(supports.toDF("pid2", "support2"), "pid2")
        .select(*counts.columns, F.least(cosine, F.lit(1.0)).alias("similarity"))
    )


def pair_similarities(totals: DataFrame) -> DataFrame:
    """Return ``pid1, pid2, similarity`` for all pairs of distinct products with a common buyer."""
    counts, supports = run_concurrently(
        totals.sparkSession,
        lambda: pair_counts(totals),
        lambda: _materialize_supports(totals),
    )
    return with_similarity(counts, supports).drop("n")


def factored_similarities(totals: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return ``pair_similarities`` excluding oversized baskets, and their loadings (or None).

    An account that has bought most of the catalogue would make the similarity matrix dense. Its
    contribution to a pair is the product of the two ``loading`` values in its ``uid, pid, loading``
    rows, so a caller that only sums similarities never has to generate its pairs.
    """
    baskets, supports = run_concurrently(
        totals.sparkSession,
        lambda: _build_baskets(totals),
        lambda: _materialize_supports(totals),
    )
    oversized, loadings = baskets.giants(), None
    if not oversized.isEmpty():
        oversized_totals = totals.join(oversized, "uid").join(supports, "pid")
        loadings = materialize(
            oversized_totals.select("uid", "pid", _normalised_weight().alias("loading"))
        )
        baskets = baskets.without(oversized)
    return with_similarity(_count_pairs(baskets), supports).drop("n"), loadings


def estimate_similarities(
    totals: DataFrame, sample_size: int = SAMPLED_BUYERS, seed: int = SEED
) -> DataFrame:
    """Estimate ``pair_similarities`` from about ``sample_size`` buyers per product.

    Uses threshold sampling (Daliri et al., "Sampling Methods for Inner Product Sketching"): a
    purchase is sampled with probability proportional to its share of the product's support, and all
    of a user's purchases share one random draw. The standard error is at most
    sqrt(2 / sample_size), results are exact for products with a support up to ``sample_size``, and
    the cost of pair generation is bounded regardless of the number of users.
    """
    supports = _materialize_supports(totals)
    probability = F.least(sample_size * _normalised_weight() ** 2, F.lit(1.0))
    sample = materialize(
        totals.join(supports, "pid")
        .filter(deterministic_rand(seed, "uid") < probability)
        .select(
            "uid",
            "pid",
            _normalised_weight().alias("loading"),
            probability.alias("chance"),
        )
    )
    term = F.col("a.loading") * F.col("b.loading") / F.least("a.chance", "b.chance")
    sums = Baskets.of(sample).sum_over_pairs(
        term, "similarity", F.col("a.pid") < F.col("b.pid")
    )
    return sums.withColumn("similarity", F.least("similarity", F.lit(1.0)))


def both_directions(pairs: DataFrame) -> DataFrame:
    """Add the reversed pair for every row whose ``pid1`` and ``pid2`` differ."""
    first = F.col("pid1")
    second = F.col("pid2")
    is_reversed = F.col("direction") == 1
    directions = explode_range(F.when(first == second, 1).otherwise(2))
    return pairs.withColumn("direction", directions).select(
        F.when(is_reversed, second).otherwise(first).alias("pid1"),
        F.when(is_reversed, first).otherwise(second).alias("pid2"),
        *pairs.drop("pid1", "pid2").columns,
    )


def most_similar(similarities: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most similar ``pid2`` for each ``pid1``, with their rank in ``place``."""
    return top_n(
        both_directions(similarities),
        ["pid1"],
        order_by_score_desc("similarity", "pid2"),
        n,
    )


def _support() -> Column:
    return F.sum(F.col("n_rows") * F.col("n_rows")).alias("support")


def _materialize_supports(totals: DataFrame) -> DataFrame:
    return materialize(totals.groupBy("pid").agg(_support()))


def _normalised_weight() -> Column:
    return F.col("n_rows") / F.sqrt("support")


def _build_baskets(totals: DataFrame, chunk: int = BASKET_CHUNK_SIZE) -> Baskets:
    return Baskets.of(totals.select("uid", "pid", "n_rows"), chunk)


def _count_pairs(baskets: Baskets) -> DataFrame:
    term = F.col("a.n_rows") * F.col("b.n_rows")
    return baskets.sum_over_pairs(term, "n", where=F.col("a.pid") <= F.col("b.pid"))
