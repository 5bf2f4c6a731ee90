"""User tags as sets for clustering, and as multisets for neighbour search.

A ``profile`` is a multiset of tags, stored as a sorted array of ``tag, copies`` structs. Its length
is the user's number of distinct tags, regardless of how often each one repeats.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.columns import expand_runs
from basketloom.operators.ranking import add_row_number
from basketloom.scratch import materialize

PROFILE_KEY = ["group_id", "profile"]


def vocabulary(user_tags: DataFrame) -> DataFrame:
    """Return ``tag, tag_idx, n_rows, n_users``, indexed from 0 in ascending tag order."""
    tag_stats = (
        count_user_tags(user_tags)
        .groupBy("tag")
        .agg(F.sum("copies").alias("n_rows"), F.count("*").alias("n_users"))
    )
    indexed = add_row_number(tag_stats, ["tag"], "tag_idx", first=0)
    return indexed.select("tag", F.col("tag_idx").cast("int"), "n_rows", "n_users")


def count_user_tags(user_tags: DataFrame) -> DataFrame:
    """Count the rows per user and tag, returning ``uid, tag, copies``."""
    return user_tags.groupBy("uid", "tag").agg(F.count("*").alias("copies"))


def collect_tag_sets(user_tags: DataFrame) -> DataFrame:
    """Return ``uid, tags`` with each user's distinct tags in ascending order."""
    return user_tags.groupBy("uid").agg(
        F.sort_array(F.collect_set("tag")).alias("tags")
    )


def encode_tag_vectors(user_tags: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Return ``uid, tags, positions``: each user's sparse binary vector over a ``vocabulary``."""
    entries = F.sort_array(F.collect_set(F.struct("tag_idx", "tag"))).alias("entries")
    vectors = user_tags.join(vocabulary_df, "tag").groupBy("uid").agg(entries)
    return vectors.select("uid", "entries.tag", "entries.tag_idx").toDF(
        "uid", "tags", "positions"
    )


def build_user_profiles(user_tags: DataFrame) -> DataFrame:
    """Aggregate each user's tags into ``uid, profile``."""
    return _aggregate_profiles(count_user_tags(user_tags))


def profile_to_tags(profile_col: str) -> Column:
    """Expand a profile into an ascending array of tags, including duplicates."""
    return expand_runs(F.col(profile_col), "tag")


def build_group_members(user_tags: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``uid, group_id, profile, representative, profile_size`` for tagged users in ``groups``.

    The representative is the smallest uid among the users with the same group and profile.
    """
    return build_group_members_from_counts(count_user_tags(user_tags), groups)


def build_group_members_from_counts(
    tag_counts: DataFrame, groups: DataFrame
) -> DataFrame:
    """Like ``build_group_members``, but from pre-aggregated ``uid, tag, copies`` rows."""
    members = materialize(
        _aggregate_profiles(tag_counts).join(groups.select("uid", "group_id"), "uid")
    )
    profile_stats = members.groupBy(PROFILE_KEY).agg(
        F.min("uid").alias("representative"), F.count("*").alias("profile_size")
    )
    joined = members.join(materialize(profile_stats), PROFILE_KEY)
    return joined.select("uid", *PROFILE_KEY, "representative", "profile_size")


def _aggregate_profiles(tag_counts: DataFrame) -> DataFrame:
    profile = F.sort_array(F.collect_list(F.struct("tag", "copies"))).alias("profile")
    return tag_counts.groupBy("uid").agg(profile)
