"""Jobs that evaluate recommendation accuracy and user and product coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators import factors, itemcf, voting
from basketloom.operators.evaluation import (
    baseline_errors,
    first_time_purchases,
    list_accuracy,
)
from basketloom.operators.profiling import catalogue_coverage
from basketloom.operators.ranking import LIST_LENGTH
from basketloom.operators.retrieval import best_matches
from basketloom.parallel import run_concurrently
from basketloom.plans.inputs import (
    load_known_users,
    load_members_and_totals,
    load_totals,
)
from basketloom.scratch import materialize
from basketloom.sources.tables import (
    PRODUCTS,
    Source,
    read_events,
    read_orders,
    read_table,
    read_user_tags,
)


def baseline_mse(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the MSE of four baseline quantity predictors on the feed, for comparison with ALS."""
    return baseline_errors(read_orders(spark, source), read_events(spark, source))


def itemcf_evaluation(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate ItemCF recommendations against the feed's first-time purchases."""
    totals = load_totals(spark, source)
    targets = _load_targets(spark, source, totals)
    return list_accuracy(itemcf.recommend(totals, users=targets), targets)


def tag_evaluation(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the segments' tag recommendations against the feed's first-time purchases."""
    members, totals = load_members_and_totals(spark, source)
    targets = _load_targets(spark, source, totals)
    return list_accuracy(voting.recommend_by_profile(members, totals), targets)


def als_evaluation(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate ALS recommendations of unpurchased products against first-time purchases."""
    model, totals = run_concurrently(
        spark,
        lambda: factors.fit(read_orders(spark, source)),
        lambda: load_totals(spark, source),
    )
    targets = _load_targets(spark, source, totals)
    user_factors = materialize(model.users.join(targets, "uid", "left_semi"))
    purchased = totals.join(user_factors, "uid", "left_semi")
    return list_accuracy(
        best_matches(user_factors, model.products, LIST_LENGTH, purchased), targets
    )


def recommendation_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the products sold and the products recommended by ItemCF in each category."""
    totals = load_totals(spark, source)
    return catalogue_coverage(
        read_table(spark, source, PRODUCTS), totals, itemcf.recommend(totals)
    )


def unserved_users(spark: SparkSession, source: Source) -> DataFrame:
    """List known users with no recommendations, per job (ItemCF or tag), with the reason."""
    members, totals = load_members_and_totals(spark, source)
    known, tagged, without_candidates, without_votes = run_concurrently(
        spark,
        lambda: materialize(load_known_users(spark, source)),
        lambda: materialize(read_user_tags(spark, source).select("uid").distinct()),
        lambda: itemcf.buyers_without_candidates(totals),
        lambda: voting.members_without_votes(members),
    )

    def find_missing(users: DataFrame, reference: DataFrame, reason: str) -> DataFrame:
        return users.join(reference, "uid", "left_anti").withColumn(
            "reason", F.lit(reason)
        )

    itemcf_unserved = find_missing(known, totals, "no_orders").union(without_candidates)
    tag_unserved = find_missing(known, tagged, "no_tags").union(
        find_missing(tagged, members, "no_group")
    )
    return (
        itemcf_unserved.withColumn("job", F.lit("itemcf"))
        .union(tag_unserved.union(without_votes).withColumn("job", F.lit("tag")))
        .select("uid", "job", "reason")
    )


def _load_targets(spark: SparkSession, source: Source, totals: DataFrame) -> DataFrame:
    return materialize(first_time_purchases(read_events(spark, source), totals))
