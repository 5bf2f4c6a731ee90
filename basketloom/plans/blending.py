"""Jobs that combine the recommenders."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketloom.functions.columns import deterministic_rand
from basketloom.operators import blending, factors, itemcf, voting
from basketloom.operators.centres import TaggedUsers
from basketloom.operators.evaluation import first_time_purchases, list_accuracy
from basketloom.operators.kmeans import TagClusterer
from basketloom.operators.purchases import (
    SEED,
    bestsellers,
    exclude_purchased,
    mark_purchased,
)
from basketloom.operators.ranking import LIST_LENGTH, top_n_per_user
from basketloom.operators.retrieval import products_for_users
from basketloom.operators.tags import build_group_members
from basketloom.parallel import run_concurrently
from basketloom.plans.inputs import (
    load_known_users,
    load_members_and_totals,
    load_totals,
)
from basketloom.scratch import create_local_dataframe, materialize
from basketloom.sources.store import open_store
from basketloom.sources.tables import Source, read_events, read_orders, read_user_tags

HELD_OUT_SHARE = 0.2

_WEIGHTS_SCHEMA = "signal string, weight double"


def blend_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    """Blend ItemCF and tag recommendations by Borda count, as their scores are not comparable."""
    recs, totals = _itemcf_and_tag_lists(spark, source)
    candidates = exclude_purchased(blending.pool_candidates(recs), totals, by_user=True)
    blended = blending.rank_by_borda_count(candidates, list(recs))
    return blended.select("uid", "place", "pid", "points", "itemcf_place", "tag_place")


def recommend_with_fallback(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Save recommendations for all known users, falling back from ItemCF to tags to bestsellers."""
    recs, totals = _itemcf_and_tag_lists(spark, source)
    final_recs = blending.coalesce_recommendations(
        load_known_users(spark, source), recs, bestsellers(totals)
    )
    return open_store(spark, target, "fallback").replace("recommendations", final_recs)


def rerank_with_als(spark: SparkSession, source: Source) -> DataFrame:
    """Rerank each user's unpurchased ItemCF and tag candidates by ALS score."""
    (recs, totals), model = run_concurrently(
        spark,
        lambda: _itemcf_and_tag_lists(spark, source),
        lambda: factors.fit(read_orders(spark, source)),
    )
    candidates = exclude_purchased(blending.pool_candidates(recs), totals, by_user=True)
    rank_window = Window.partitionBy("uid").orderBy(
        F.desc_nulls_last("prediction"), "pid"
    )
    return model.predict(candidates, keep_untrained=True).select(
        "uid",
        "pid",
        F.col("itemcf_place").isNotNull().alias("from_itemcf"),
        F.col("tag_place").isNotNull().alias("from_tag"),
        F.col("prediction").alias("als_score"),
        F.row_number().over(rank_window).alias("place"),
    )


def learn_blend_weights(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    n: int = LIST_LENGTH,
    seed: int = SEED,
) -> DataFrame:
    """Fit blend weights for the three recommenders on the feed and rank their pooled candidates.

    ``score`` is the estimated probability of a first-time purchase. Also saves the weights and the
    accuracy of the blend and of each individual ``recommender``, all evaluated on the same 20% of
    users held out from the weight fitting.
    """
    totals = load_totals(spark, source)
    recs, targets = run_concurrently(
        spark,
        lambda: _lists_of_all_recommenders(spark, source, totals),
        lambda: materialize(first_time_purchases(read_events(spark, source), totals)),
    )
    candidates = exclude_purchased(blending.pool_candidates(recs), totals, by_user=True)
    labelled = materialize(mark_purchased(candidates, targets))
    is_held_out = deterministic_rand(seed, "uid") < HELD_OUT_SHARE
    weights = blending.learn_weights(labelled.filter(~is_held_out), list(recs))
    scored = labelled.withColumn(
        "score", blending.purchase_probability(weights, list(recs))
    )
    ranked = top_n_per_user(scored, n).select(
        "uid", "place", "pid", "score", *(f"{name}_score" for name in recs)
    )
    store = open_store(spark, target, "learned_blend")
    with store.draft() as txn:
        ranked = txn.replace("recommendations", ranked)
        txn.replace(
            "weights", create_local_dataframe(spark, weights.items(), _WEIGHTS_SCHEMA)
        )
        metrics = _evaluate_recommenders(
            recs | {"blend": ranked}, targets.filter(is_held_out), n
        )
        txn.replace("held_out_accuracy", metrics)
    return store.read("recommendations")


def _evaluate_recommenders(
    recs: dict[str, DataFrame], targets: DataFrame, n: int
) -> DataFrame:
    metric_dfs = (
        list_accuracy(df, targets, n).select(F.lit(name).alias("recommender"), "*")
        for name, df in recs.items()
    )
    return reduce(DataFrame.union, metric_dfs)


def _itemcf_and_tag_lists(
    spark: SparkSession, source: Source
) -> tuple[dict[str, DataFrame], DataFrame]:
    members, totals = load_members_and_totals(spark, source)
    itemcf_recs, tag_recs = run_concurrently(
        spark,
        lambda: itemcf.recommend(totals),
        lambda: materialize(voting.recommend_by_profile(members, totals)),
    )
    return {"itemcf": itemcf_recs, "tag": tag_recs}, totals


def _lists_of_all_recommenders(
    spark: SparkSession, source: Source, totals: DataFrame
) -> dict[str, DataFrame]:
    def build_als_recs() -> DataFrame:
        model = factors.fit(read_orders(spark, source))
        return materialize(products_for_users(model, excluded=totals))

    def build_tag_recs() -> DataFrame:
        user_tags = read_user_tags(spark, source)
        users = TaggedUsers.of(user_tags)
        groups = users.assign(TagClusterer(users.points).fit().centres)
        members = voting.with_order_counts(
            build_group_members(user_tags, groups), totals
        )
        return materialize(voting.recommend_by_profile(members, totals))

    recs = run_concurrently(
        spark, lambda: itemcf.recommend(totals), build_als_recs, build_tag_recs
    )
    return dict(zip(("itemcf", "als", "tag"), recs))
