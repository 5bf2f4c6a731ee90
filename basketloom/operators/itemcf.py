"""Item-to-item collaborative filtering.

A user's score for a product sums, over the user's other products, the quantity bought times the
similarity of the two. It is not normalised, and returns can make it negative.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.operators.cooccurrence import (
    both_directions,
    factored_similarities,
    pair_counts,
    pair_similarities,
)
from basketloom.operators.dictionaries import build_dictionary
from basketloom.operators.purchases import exclude_purchased
from basketloom.operators.ranking import LIST_LENGTH
from basketloom.operators.scoring import (
    compute_all_scores,
    compute_top_n_scores,
    compute_pair_scores,
)
from basketloom.parallel import run_concurrently
from basketloom.scratch import materialize


def similarity_table(totals: DataFrame) -> DataFrame:
    """Return ``pid1, pid2, similarity`` in both directions for distinct co-purchased products."""
    return both_directions(materialize(pair_similarities(totals)))


def recommend(
    totals: DataFrame,
    similarity: DataFrame | None = None,
    n: int = LIST_LENGTH,
    users: DataFrame | None = None,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Return each user's top ``n`` unpurchased products as ``uid, place, pid, score``.

    Pass ``similarity`` to reuse a stored table. ``users`` and ``candidates`` limit the result to
    their uids and pids, while all purchases still contribute to the scores.
    """
    target_totals = (
        totals if users is None else materialize(totals.join(users, "uid", "left_semi"))
    )
    (weights, edges), products = run_concurrently(
        totals.sparkSession,
        lambda: _paths(totals, target_totals, similarity),
        lambda: build_dictionary(
            totals if candidates is None else candidates, "pid", "item_idx"
        ),
    )
    return compute_top_n_scores(weights, edges, products, n, excluded=target_totals)


def candidate_scores(totals: DataFrame, similarity: DataFrame) -> DataFrame:
    """Return ``uid, pid, score`` for every unpurchased product similar to one the user bought."""
    return exclude_purchased(
        compute_all_scores(_preferences(totals), _similarity_edges(similarity)), totals
    )


def score_pairs(
    pairs: DataFrame, totals: DataFrame, similarity: DataFrame
) -> DataFrame:
    """Return ``uid, pid, score, already_bought`` for distinct ``pairs``; scores default to 0."""
    scores = compute_pair_scores(
        _preferences(totals), _similarity_edges(similarity), pairs
    )
    return (
        pairs.join(scores.select("uid", "pid", "score"), ["uid", "pid"], "left")
        .join(totals, ["uid", "pid"], "left")
        .select(
            "uid",
            "pid",
            F.coalesce("score", F.lit(0.0)).alias("score"),
            F.col("n_rows").isNotNull().alias("already_bought"),
        )
    )


def explain_scores(
    pairs: DataFrame, totals: DataFrame, similarity: DataFrame
) -> DataFrame:
    """Return each pair's ``score``, top contributing purchase and number of contributors."""
    scores = compute_pair_scores(
        _preferences(totals), _similarity_edges(similarity), pairs
    )
    explanations = scores.select("uid", "pid", "score", "via", "term", "n_paths")
    return explanations.toDF(
        "uid", "pid", "score", "because_pid", "contribution", "n_reasons"
    )


def buyers_without_candidates(totals: DataFrame) -> DataFrame:
    """Return ``uid, reason`` for the buyers for whom ``recommend`` has no candidates.

    No scoring is needed. Each product co-occurs with every product in the user's basket, so it
    yields a new candidate if and only if its co-occurrence degree exceeds the basket size.
    """
    degrees = (
        both_directions(pair_counts(totals)).groupBy(F.col("pid1").alias("pid")).count()
    )
    reason = F.when(F.col("reach") == 1, "no_similar_products").otherwise(
        "owns_all_similar"
    )
    return (
        totals.join(materialize(degrees), "pid")
        .groupBy("uid")
        .agg(F.max("count").alias("reach"), F.count("*").alias("basket"))
        .filter(F.col("reach") == F.col("basket"))
        .select("uid", reason.alias("reason"))
    )


def _paths(
    totals: DataFrame, target_totals: DataFrame, similarity: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Build the user weights and edges whose paths sum to each unpurchased product's score.

    Paths go through a user's purchases, and through each oversized basket containing one of them.
    """
    if similarity is not None:
        return _preferences(target_totals), _similarity_edges(similarity)
    pairs, loadings = factored_similarities(totals)
    weights = _preferences(target_totals)
    edges = _similarity_edges(both_directions(materialize(pairs)))
    if loadings is None:
        return weights, edges

    def prefix_via(kind: str, df: DataFrame) -> DataFrame:
        return df.withColumn("via", F.concat(F.lit(f"{kind}:"), "via"))

    basket_edges = prefix_via("basket", loadings.toDF("via", "pid", "strength"))
    weight = F.sum(F.col("quantity") * F.col("strength")).alias("weight")
    basket_weights = materialize(
        target_totals.join(basket_edges, "pid").groupBy("uid", "via").agg(weight)
    )
    return prefix_via("pid", weights).union(basket_weights), prefix_via(
        "pid", edges
    ).union(basket_edges)


def _preferences(totals: DataFrame) -> DataFrame:
    return totals.select(
        "uid", F.col("pid").alias("via"), F.col("quantity").alias("weight")
    )


def _similarity_edges(similarity: DataFrame) -> DataFrame:
    return similarity.select("pid1", "pid2", "similarity").toDF(
        "via", "pid", "strength"
    )
