"""State tables updated incrementally from purchases and tag changes by batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.operators.cooccurrence import pair_count_changes, pair_counts
from basketloom.operators.purchases import purchase_totals
from basketloom.operators.tags import count_user_tags, collect_tag_sets
from basketloom.scratch import materialize
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.store import Transaction, TableReader


def define_sum_table(name: str, *keys: str) -> KeyedTable:
    """Define a table that merges rows with the same ``keys`` by summing every non-key column."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in df.drop(*keys).columns)
        )

    return KeyedTable(name, keys[0], sum_by_key)


def define_upsert_table(name: str, *keys: str) -> KeyedTable:
    """Define a table that keeps the lexicographically greatest row per key; nulls sort lowest."""

    def keep_latest(df: DataFrame) -> DataFrame:
        latest = F.max(F.struct(*df.drop(*keys).columns)).alias("latest")
        return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")

    return KeyedTable(name, keys[0], keep_latest)


# uid, pid, n_rows, quantity, and old_rows: the part of n_rows that came from the order table.
TOTALS = define_sum_table("totals", "uid", "pid")
# pid1 <= pid2, n, and old_n: the part of n that came from the order table.
PAIR_COUNTS = define_sum_table("pair_counts", "pid1", "pid2")
# uid, tag, changed_at, change_id, copies. A removed pair is kept as a tombstone (copies = 0) so
# that a late-arriving older change cannot restore it.
TAG_PAIRS = define_upsert_table("tag_pairs", "uid", "tag")


def register_new_events(txn: Transaction, events: DataFrame) -> DataFrame:
    """Return the ``events`` that have not been applied yet, and record them as applied.

    ``events`` must already be deduplicated. Ids are mostly increasing, so filtering on their range
    lets Parquet skip nearly all stored data.
    """
    if txn.has("applied_events"):
        min_id, max_id = events.agg(F.min("event_id"), F.max("event_id")).first()
        applied = txn.read("applied_events").filter(
            F.col("event_id").between(min_id, max_id)
        )
        events = events.join(applied, "event_id", "left_anti")
    events = materialize(events)
    txn.append("applied_events", events.select("event_id"))
    return events


def init_totals(txn: Transaction, orders: DataFrame) -> DataFrame:
    """Initialise the totals from the order table and clear the log of applied events."""
    if txn.has("applied_events"):
        txn.replace("applied_events", txn.read("applied_events").limit(0))
    totals = purchase_totals(orders).withColumn("old_rows", F.col("n_rows"))
    return TOTALS.replace(txn, totals)


def add_to_totals(txn: Transaction, events: DataFrame) -> None:
    """Add ``events`` to the totals, counting each as one order row."""
    TOTALS.upsert(
        txn, purchase_totals(events).withColumn("old_rows", F.lit(0).cast("bigint"))
    )


def init_pair_counts(txn: Transaction, orders: DataFrame) -> None:
    """Initialise the totals and the co-occurrence counts from the order table."""
    counts = pair_counts(init_totals(txn, orders))
    PAIR_COUNTS.replace(txn, counts.withColumn("old_n", F.col("n")))


def add_to_pair_counts(txn: Transaction, events: DataFrame) -> None:
    """Add ``events`` to the totals and pair counts, generating pairs only for affected users."""
    added = materialize(purchase_totals(events))
    if txn.has(TOTALS.name):
        deltas = pair_count_changes(TOTALS.read(txn, only=added.select("uid")), added)
    else:
        deltas = pair_counts(added)
    PAIR_COUNTS.upsert(txn, deltas.withColumn("old_n", F.lit(0).cast("bigint")))
    add_to_totals(txn, events)


def init_tag_pairs(txn: Transaction, user_tags: DataFrame) -> DataFrame:
    """Initialise the user-tag pairs with null timestamps, so that any change supersedes them."""
    null = F.lit(None)
    pairs = count_user_tags(user_tags).select(
        "uid",
        "tag",
        null.cast("timestamp_ntz").alias("changed_at"),
        null.cast("bigint").alias("change_id"),
        "copies",
    )
    return TAG_PAIRS.replace(txn, pairs)


def apply_tag_changes(txn: Transaction, changes: DataFrame) -> None:
    """Upsert the latest change for each user-tag pair. This is idempotent and order-independent."""
    copies = (~F.col("removed")).cast("bigint").alias("copies")
    updates = changes.select("uid", "tag", "changed_at", "change_id", copies)
    TAG_PAIRS.upsert(txn, TAG_PAIRS.merge(updates))


def get_active_tags(tables: TableReader, users: DataFrame | None = None) -> DataFrame:
    """Return the stored user-tag pairs, excluding tombstones, optionally filtered to ``users``."""
    return TAG_PAIRS.read(tables, users).filter(F.col("copies") > 0)


def get_current_tag_sets(tables: TableReader, users: DataFrame) -> DataFrame:
    """Return the current ``uid, tags`` for the ``users`` with at least one active tag."""
    return materialize(collect_tag_sets(get_active_tags(tables, users.select("uid"))))
