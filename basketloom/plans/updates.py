"""Jobs that incrementally update stored tables from the purchase feed and the tag change log.

On its first run against a target, each job initializes its tables from the order or tag table.
Later runs apply only new records, so a feed can arrive in batches, overlap or be replayed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators import increments, itemcf, voting
from basketloom.operators.cooccurrence import both_directions, with_similarity
from basketloom.operators.increments import (
    PAIR_COUNTS,
    TAG_PAIRS,
    TOTALS,
    register_new_events,
)
from basketloom.operators.neighbours import NUM_NEIGHBOURS
from basketloom.operators.ranking import LIST_LENGTH
from basketloom.operators.tags import build_group_members_from_counts
from basketloom.plans.itemcf import STORE, write_lists
from basketloom.plans.tag_lists import SEGMENT_STORE
from basketloom.scratch import materialize
from basketloom.sources.results import write_recommendations
from basketloom.sources.store import TableReader, open_store
from basketloom.sources.tables import (
    SEGMENTS,
    TAG_CHANGES,
    Source,
    read_events,
    read_groups,
    read_orders,
    read_table,
    read_user_tags,
    filter_valid_tags,
)


def merge_order_feed(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored totals per user and product."""
    store = open_store(spark, target, "totals")
    with store.draft() as txn:
        if not txn.has(TOTALS.name):
            increments.init_totals(txn, read_orders(spark, source))
        increments.add_to_totals(
            txn, register_new_events(txn, read_events(spark, source))
        )
    outcome = (
        F.when(F.col("old_rows") == 0, "inserted")
        .when(F.col("old_rows") < F.col("n_rows"), "updated")
        .otherwise("unchanged")
    )
    return TOTALS.read(store).withColumn("outcome", outcome).drop("old_rows")


def merge_tag_changes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge tag additions and removals into the stored tags, using the latest change per key."""
    store = open_store(spark, target, "tags")
    with store.draft() as txn:
        if not txn.has(TAG_PAIRS.name):
            increments.init_tag_pairs(txn, read_user_tags(spark, source))
        increments.apply_tag_changes(
            txn, filter_valid_tags(read_table(spark, source, TAG_CHANGES))
        )
    active_tags = increments.get_active_tags(store)
    return active_tags.select(
        "uid", "tag", "copies", F.col("change_id").alias("last_change_id")
    )


def update_item_similarity(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update the stored co-occurrence counts from the feed, recounting only the affected users."""
    store = open_store(spark, target, "pair_counts")
    with store.draft() as txn:
        if not txn.has(PAIR_COUNTS.name):
            increments.init_pair_counts(txn, read_orders(spark, source))
        events = register_new_events(txn, read_events(spark, source))
        increments.add_to_pair_counts(txn, events)
    return both_directions(
        _compute_similarities(store).select("pid1", "pid2", "old_n", "n", "similarity")
    )


def update_itemcf_results(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update the stored ItemCF recommendations from the feed and report added/kept/dropped rows.

    These recommendations are written by ``itemcf_recommend`` and served by the request streams.
    The diff baseline comes from the order table alone, regardless of how the feed was batched.
    Counts are updated incrementally, but all users are rescored: a single purchase changes the
    product's support, which affects a score for nearly every user.
    """
    store = open_store(spark, target, STORE)
    n = store.notes.get("list_length", LIST_LENGTH)
    with store.draft() as txn:
        is_first_run = not txn.notes.get("has_counts")
        if is_first_run:
            increments.init_pair_counts(txn, read_orders(spark, source))
            baseline = itemcf.recommend(
                TOTALS.read(txn), _build_similarity_table(txn), n
            )
            txn.replace("before_feed", baseline.drop("place"))
            txn.notes["has_counts"] = True
        events = register_new_events(txn, read_events(spark, source))
        if is_first_run or not events.isEmpty():
            increments.add_to_pair_counts(txn, events)
            new_recs = write_lists(
                txn, TOTALS.read(txn), n, _build_similarity_table(txn)
            )
            txn.replace(
                "changes", _diff_recommendations(txn.read("before_feed"), new_recs)
            )
    return store.read("changes")


def update_tag_results(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    groups: Source | None = None,
) -> DataFrame:
    """Update the stored tag recommendations from the change log and feed, and return the diff.

    These recommendations are written by ``tag_recommend_given_groups``, and ``groups`` must match
    the value used there. Group assignments stay fixed, but all neighbours are recomputed, since a
    change to one user can affect anyone in the group. The diff baseline is the result before any
    tag change or purchase event was applied.
    """
    store = open_store(spark, target, SEGMENT_STORE)
    if store.notes.get("on_segments", not groups) != (not groups):
        raise ValueError("the stored lists were made from other groups")
    num_neighbours = store.notes.get("neighbours", NUM_NEIGHBOURS)
    n = store.notes.get("list_length", LIST_LENGTH)
    membership = (
        read_groups(spark, groups) if groups else read_table(spark, source, SEGMENTS)
    )

    def compute_recommendations(tables: TableReader) -> DataFrame:
        totals = TOTALS.read(tables)
        members = build_group_members_from_counts(
            increments.get_active_tags(tables), membership
        )
        members = voting.with_order_counts(members, totals)
        return voting.recommend_by_profile(members, totals, num_neighbours, n).drop(
            "place"
        )

    with store.draft() as txn:
        if not txn.notes.get("has_counts"):
            increments.init_totals(txn, read_orders(spark, source))
            increments.init_tag_pairs(txn, read_user_tags(spark, source))
            txn.replace("before_feed", compute_recommendations(txn))
            txn.notes.update(has_counts=True, on_segments=not groups)
        increments.add_to_totals(
            txn, register_new_events(txn, read_events(spark, source))
        )
        increments.apply_tag_changes(
            txn, filter_valid_tags(read_table(spark, source, TAG_CHANGES))
        )
        new_recs = write_recommendations(txn, compute_recommendations(txn))
        txn.replace("changes", _diff_recommendations(txn.read("before_feed"), new_recs))
    return store.read("changes")


def _compute_similarities(tables: TableReader) -> DataFrame:
    counts = PAIR_COUNTS.read(tables)
    diagonal = counts.filter(F.col("pid1") == F.col("pid2")).select("pid1", "n")
    return with_similarity(counts, materialize(diagonal.toDF("pid", "support")))


def _build_similarity_table(tables: TableReader) -> DataFrame:
    return both_directions(
        materialize(_compute_similarities(tables).select("pid1", "pid2", "similarity"))
    )


def _diff_recommendations(old_recs: DataFrame, new_recs: DataFrame) -> DataFrame:
    """Diff two results by ``(uid, pid)``, shuffling each user's short list as a single row."""

    def collect_by_user(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy("uid").agg(
            F.collect_list(F.struct("pid", "score")).alias(column)
        )

    def extract_score(column: str) -> Column:
        return F.explode_outer(
            F.filter(column, lambda entry: entry.pid == F.col("pid"))["score"]
        )

    pids = F.array_union(
        *(F.coalesce(f"{column}.pid", F.array()) for column in ("old", "new"))
    )
    outcome = (
        F.when(F.col("old_score").isNull(), "added")
        .when(F.col("new_score").isNull(), "dropped")
        .otherwise("kept")
    )
    return (
        collect_by_user(old_recs, "old")
        .join(collect_by_user(new_recs, "new"), "uid", "full")
        .withColumn("pid", F.explode(pids))
        .withColumn("old_score", extract_score("old"))
        .withColumn("new_score", extract_score("new"))
        .select("uid", "pid", "old_score", "new_score", outcome.alias("outcome"))
    )
