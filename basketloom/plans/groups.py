"""Jobs that profile the shop's predefined user segments."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators import groups
from basketloom.operators.centres import TaggedUsers
from basketloom.operators.purchases import purchase_totals
from basketloom.operators.ranking import LIST_LENGTH
from basketloom.parallel import run_concurrently
from basketloom.sources.store import open_store
from basketloom.sources.tables import (
    SEGMENTS,
    Source,
    read_orders,
    read_table,
    read_user_tags,
)


def group_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each segment's clustering cost, for comparison with fitted clusters."""
    return groups.clustering_costs(
        read_user_tags(spark, source), read_table(spark, source, SEGMENTS)
    )


def assign_nearest_group(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each tagged user to the nearest segment centroid and include their current segment."""
    user_tags = read_user_tags(spark, source)
    segments = read_table(spark, source, SEGMENTS)
    users, centroids = run_concurrently(
        spark,
        lambda: TaggedUsers.of(user_tags),
        lambda: groups.group_centroids(user_tags, segments),
    )
    return users.assign(centroids).join(
        segments.toDF("uid", "current_group_id"), "uid", "left"
    )


def group_summary(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export members partitioned by segment, and report each segment's size and tag overlap."""
    segments = read_table(spark, source, SEGMENTS)
    store = open_store(spark, target, "segments")
    user_tags = read_user_tags(spark, source)
    orders = read_orders(spark, source)
    summary, _ = run_concurrently(
        spark,
        lambda: groups.summarise_groups(user_tags, segments, orders),
        lambda: store.replace(
            "members", segments.hint("rebalance", "group_id"), ["group_id"]
        ),
    )
    return summary


def group_top_tags(
    spark: SparkSession, source: Source, *, n: int = LIST_LENGTH
) -> DataFrame:
    """List each segment's most frequent tags with their lift."""
    return groups.top_tags(
        read_user_tags(spark, source), read_table(spark, source, SEGMENTS), n
    )


def group_top_products(
    spark: SparkSession, source: Source, *, n: int = LIST_LENGTH
) -> DataFrame:
    """List each segment's most frequently purchased products."""
    totals = purchase_totals(read_orders(spark, source))
    return groups.top_products(read_table(spark, source, SEGMENTS), totals, n)
