"""Jobs that build user tag features and find similar users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators import tags
from basketloom.operators.groups import top_products_by_tag
from basketloom.operators.neighbours import NUM_NEIGHBOURS, find_neighbours
from basketloom.operators.ranking import LIST_LENGTH
from basketloom.plans.inputs import (
    load_members_and_totals,
    load_segment_members,
    load_totals,
)
from basketloom.scratch import materialize
from basketloom.sources.tables import Source, read_user_tags


def tag_vocabulary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct tags with their feature indices and usage counts."""
    return tags.vocabulary(read_user_tags(spark, source))


def user_tag_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Build the sparse binary user-tag matrix."""
    user_tags = read_user_tags(spark, source)
    vocabulary = tags.vocabulary(user_tags)
    vectors = tags.encode_tag_vectors(user_tags, vocabulary)
    return vectors.withColumn("dimension", F.lit(vocabulary.count()).cast("int"))


def tag_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Group each segment's users by identical tags and pick one representative per profile."""
    return load_segment_members(spark, source).select(
        "uid",
        "group_id",
        tags.profile_to_tags("profile").alias("tags"),
        "representative",
        "profile_size",
    )


def tag_neighbours(
    spark: SparkSession, source: Source, *, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each user's ``k`` nearest neighbours by tag overlap within the same segment."""
    members, _ = load_members_and_totals(spark, source)
    return find_neighbours(members, k)


def approx_tag_neighbours(
    spark: SparkSession, source: Source, *, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Return each user's nearest neighbours by tag overlap across all users, without clustering.

    Candidates are matched on shared tag subsets instead of by pairwise comparison. Overlap counts
    remain exact; only tie-breaking is arbitrary.
    """
    user_tags = read_user_tags(spark, source)
    all_users = user_tags.select("uid").distinct().withColumn("group_id", F.lit(0))
    members = tags.build_group_members(user_tags, all_users)
    members = materialize(members.withColumn("n_orders", F.lit(0).cast("bigint")))
    return find_neighbours(members, k, max_scanned_group=0).drop("n_orders")


def tag_top_products(
    spark: SparkSession, source: Source, *, n: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``n`` products per tag by buyer count, for cold-start users with one tag."""
    return top_products_by_tag(
        read_user_tags(spark, source), load_totals(spark, source), n
    )
