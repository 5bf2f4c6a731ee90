"""Input loaders shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.operators.purchases import purchase_totals
from basketloom.operators.tags import build_group_members
from basketloom.operators.voting import with_order_counts
from basketloom.parallel import run_concurrently
from basketloom.scratch import materialize
from basketloom.sources.tables import (
    ORDERS,
    SEGMENTS,
    USER_TAGS,
    Source,
    read_groups,
    read_orders,
    read_table,
    read_user_tags,
)


def load_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Load purchases aggregated by user and product."""
    return materialize(purchase_totals(read_orders(spark, source)))


def load_segment_members(
    spark: SparkSession, source: Source, groups: Source | None = None
) -> DataFrame:
    """Load tagged members and their profiles for stored ``groups``, or the predefined segments."""
    segments = (
        read_groups(spark, groups) if groups else read_table(spark, source, SEGMENTS)
    )
    return build_group_members(read_user_tags(spark, source), segments)


def load_members_and_totals(
    spark: SparkSession, source: Source, groups: Source | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load the segment members with their order row counts, and the purchase totals."""
    members, totals = run_concurrently(
        spark,
        lambda: load_segment_members(spark, source, groups),
        lambda: load_totals(spark, source),
    )
    return with_order_counts(members, totals), totals


def load_known_users(spark: SparkSession, source: Source) -> DataFrame:
    """Load each distinct ``uid`` in the order, tag and segment tables, even from invalid rows."""
    order_uids, tag_uids, segment_uids = (
        read_table(spark, source, table).select("uid")
        for table in (ORDERS, USER_TAGS, SEGMENTS)
    )
    return order_uids.union(tag_uids).union(segment_uids).dropna().distinct()
