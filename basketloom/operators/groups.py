"""Tag and purchase statistics for user groups and for the users of each tag."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.operators.centres import (
    as_points,
    group_centres,
    group_sizes,
    nearest_centre,
    tag_holders,
)
from basketloom.operators.ranking import LIST_LENGTH, top_n
from basketloom.operators.tags import collect_tag_sets, build_user_profiles
from basketloom.scratch import materialize


def group_centroids(user_tags: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``group_id, tag, weight, members``: each group's mean tag vector over tagged users."""
    return group_centres(_member_tag_sets(user_tags, groups))


def clustering_costs(user_tags: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum each group's squared member distances to the assigned and to the nearest centroid.

    Returns ``group_id, members, own_cost, nearest_cost``.
    """
    points = as_points(_member_tag_sets(user_tags, groups), "group_id")
    centroids = materialize(group_centres(points))
    tag_sse = F.col("members") * F.col("weight") * (1 - F.col("weight"))
    assigned_costs = centroids.groupBy("group_id", "members").agg(
        F.sum(tag_sse).alias("own_cost")
    )
    nearest_costs = (
        points.join(nearest_centre(points, centroids).drop("group_id"), "uid")
        .groupBy("group_id")
        .agg(F.sum(F.col("users") * F.col("squared_distance")).alias("nearest_cost"))
    )
    # The two sums are computed differently, so equal costs could differ by floating-point error.
    costs = assigned_costs.join(nearest_costs, "group_id")
    return costs.withColumn("nearest_cost", F.least("nearest_cost", "own_cost"))


def summarise_groups(
    user_tags: DataFrame, groups: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return ``group_id, users, tagged, buyers, profiles, mean_overlap`` for each group."""
    buyers = orders.select("uid").distinct().withColumn("is_buyer", F.lit(True))
    profiles = build_user_profiles(user_tags)
    users = materialize(
        groups.join(profiles, "uid", "left").join(buyers, "uid", "left")
    )
    counts = users.groupBy("group_id").agg(
        F.count("*").alias("users"),
        F.count("profile").alias("tagged"),
        F.count("is_buyer").alias("buyers"),
        F.count_distinct("profile").alias("profiles"),
    )
    mean_overlap = F.try_divide("overlap", _num_pairs(F.col("tagged")))
    joined = counts.join(_sum_pairwise_overlap(users), "group_id", "left")
    return joined.select(*counts.columns, mean_overlap.alias("mean_overlap"))


def top_tags(
    user_tags: DataFrame, groups: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return each group's top ``n`` tags as ``group_id, place, tag, holders, lift``.

    Lift is relative to the tag's frequency among the members of all groups.
    """
    tag_counts = materialize(tag_holders(_member_tag_sets(user_tags, groups)))
    sizes = group_sizes(tag_counts)
    total_members = sizes.agg(F.sum("members")).first()[0] or 1
    baseline = tag_counts.groupBy("tag").agg(
        (F.sum("holders") / total_members).alias("overall_share")
    )
    top = top_n(
        tag_counts.dropna(subset=["tag"]), ["group_id"], [F.desc("holders"), "tag"], n
    )
    lift = F.col("holders") / F.col("members") / F.col("overall_share")
    enriched = top.join(sizes, "group_id").join(baseline, "tag")
    return enriched.select("group_id", "place", "tag", "holders", lift.alias("lift"))


def top_products(
    groups: DataFrame, totals: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return each group's top ``n`` products as ``group_id, place, pid, votes, buyers``.

    Products are ranked by ``votes``, the number of order rows from the group's users.
    """
    order_counts = (
        totals.join(groups, "uid")
        .groupBy("group_id", "pid")
        .agg(F.sum("n_rows").alias("votes"), F.count("*").alias("buyers"))
    )
    top = top_n(order_counts, ["group_id"], [F.desc("votes"), "pid"], n)
    return top.select("group_id", "place", "pid", "votes", "buyers")


def top_products_by_tag(
    user_tags: DataFrame, totals: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Return ``tag, place, pid, buyers, share``: each tag's top ``n`` products by buyer count."""
    tag_pairs = materialize(user_tags.select("uid", "tag").distinct())
    buyers = (
        tag_pairs.join(totals, "uid")
        .groupBy("tag", "pid")
        .agg(F.count("*").alias("buyers"))
    )
    top = top_n(buyers, ["tag"], [F.desc("buyers"), "pid"], n)
    share = (F.col("buyers") / F.col("count")).alias("share")
    enriched = top.join(tag_pairs.groupBy("tag").count(), "tag")
    return enriched.select("tag", "place", "pid", "buyers", share)


def _member_tag_sets(user_tags: DataFrame, groups: DataFrame) -> DataFrame:
    return collect_tag_sets(user_tags).join(groups, "uid").withColumn("users", F.lit(1))


def _sum_pairwise_overlap(users: DataFrame) -> DataFrame:
    """Return ``group_id, overlap``, summed over a group's user pairs without generating them.

    Two users share exactly c copies of a tag if both have at least c but not both have more.
    """
    user_tags = users.select("group_id", F.inline("profile"))
    histogram = user_tags.groupBy("group_id", "tag", "copies").count()
    cum_count = F.sum("count").over(
        Window.partitionBy("group_id", "tag").orderBy(F.desc("copies"))
    )
    pair_count = _num_pairs(cum_count) - _num_pairs(cum_count - F.col("count"))
    overlaps = histogram.select(
        "group_id", (pair_count * F.col("copies")).alias("shared")
    )
    return overlaps.groupBy("group_id").agg(F.sum("shared").alias("overlap"))


def _num_pairs(count: Column) -> Column:
    return count.cast("double") * (count - 1) / 2
