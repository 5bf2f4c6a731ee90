"""Streaming jobs that consume the tag change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators import increments
from basketloom.operators.centres import (
    TaggedUsers,
    assign_points,
    centres_from,
    nearest_centre,
    tag_holders,
)
from basketloom.operators.groups import group_centroids
from basketloom.operators.increments import define_upsert_table
from basketloom.operators.kmeans import MAX_ITERATIONS, K, TagClusterer
from basketloom.parallel import run_concurrently
from basketloom.scratch import materialize
from basketloom.sources.store import Transaction, open_store
from basketloom.sources.tables import (
    SEGMENTS,
    TAG_CHANGES,
    Source,
    read_table,
    read_user_tags,
    filter_valid_tags,
)
from basketloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    next_revision,
    run_stream,
)

# Columns: uid, revision, tags, group_id. group_id is null for users with no remaining tags.
MEMBERS = define_upsert_table("members", "uid")


def stream_assign_groups(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the tags and nearest segment of each user with a tag change.

    Segment centroids are computed from the initial tags and stay fixed.
    """
    store = open_store(spark, target, "nearest_segments")
    if not store.has("centres"):
        user_tags = read_user_tags(spark, source)
        segments = read_table(spark, source, SEGMENTS)
        with store.draft() as pending:
            run_concurrently(
                spark,
                lambda: increments.init_tag_pairs(pending, user_tags),
                lambda: pending.replace(
                    "centres", group_centroids(user_tags, segments)
                ),
            )
    run_stream(
        filter_valid_tags(pace.read(spark, source, TAG_CHANGES)),
        store,
        _reassign_members,
        pace,
    )
    return MEMBERS.read(store).drop("revision")


def stream_kmeans(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    k: int = K,
    max_iterations: int = MAX_ITERATIONS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update k-means centroids from tag changes between full refits and return them.

    The first run fits k-means on the tag table. After that, users whose tags change are reassigned
    to the nearest cluster, and each centroid remains the exact mean of its current members.
    """
    store = open_store(spark, target, "moving_clusters")
    if not store.has("holders"):
        with store.draft() as pending:
            _initialize_clusters(
                pending, read_user_tags(spark, source), k, max_iterations
            )
    run_stream(
        filter_valid_tags(pace.read(spark, source, TAG_CHANGES)),
        store,
        _update_centres,
        pace,
    )
    return centres_from(store.read("holders"))


def _reassign_members(pending: Transaction, changes: DataFrame) -> None:
    MEMBERS.upsert(
        pending, _apply_member_changes(pending, changes, pending.read("centres"))
    )


def _initialize_clusters(
    pending: Transaction, user_tags: DataFrame, k: int, max_iterations: int
) -> None:
    users = TaggedUsers.of(increments.init_tag_pairs(pending, user_tags))
    centroids = TagClusterer(users.points).fit(k, max_iterations).centres
    points = materialize(assign_points(users.points, centroids))
    members = users.sets.join(points.select("tags", "group_id"), "tags")
    members = members.select("uid", next_revision(pending, MEMBERS), "tags", "group_id")
    MEMBERS.replace(pending, members)
    pending.replace("holders", tag_holders(points))


def _update_centres(pending: Transaction, changes: DataFrame) -> None:
    tag_counts = pending.read("holders")
    new_rows = materialize(
        _apply_member_changes(pending, changes, centres_from(tag_counts))
    )
    retractions = MEMBERS.read(pending, only=new_rows.select("uid")).withColumn(
        "users", F.lit(-1)
    )
    deltas = new_rows.withColumn("users", F.lit(1)).unionByName(retractions)
    updated_counts = (
        tag_counts.unionByName(
            tag_holders(deltas.filter(F.col("group_id").isNotNull()))
        )
        .groupBy("group_id", "tag")
        .agg(F.sum("holders").alias("holders"))
    )
    pending.replace("holders", updated_counts.filter(F.col("holders") > 0))
    MEMBERS.upsert(pending, new_rows)


def _apply_member_changes(
    pending: Transaction, changes: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Apply tag ``changes`` and return updated ``MEMBERS`` rows for the affected users."""
    increments.apply_tag_changes(pending, changes)
    changed_users = materialize(changes.select("uid").distinct())
    tag_sets = increments.get_current_tag_sets(pending, changed_users)
    return (
        changed_users.join(tag_sets, "uid", "left")
        .join(nearest_centre(tag_sets, centroids), "uid", "left")
        .withColumn("tags", F.coalesce("tags", F.array()))
        .select("uid", next_revision(pending, MEMBERS), "tags", "group_id")
    )
