"""Streaming jobs that consume the order feed.

The feed has at-least-once delivery, and events or their duplicates can arrive arbitrarily late. A
watermark would drop or double-count them, so each micro-batch is deduplicated against a stored
table of processed event IDs. Spark's state store is not used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.cooccurrence import both_directions
from basketloom.operators.increments import (
    PAIR_COUNTS,
    add_to_pair_counts,
    register_new_events,
    define_sum_table,
)
from basketloom.operators.ranking import LIST_LENGTH, top_n
from basketloom.scratch import materialize
from basketloom.sources.store import Transaction, TableStore, open_store
from basketloom.sources.tables import (
    ORDER_FEED,
    Source,
    find_incomplete_rows,
    filter_valid_orders,
)
from basketloom.streaming.runner import (
    AVAILABLE_NOW,
    BatchFunction,
    TriggerConfig,
    run_stream,
)

DAILY_SALES = define_sum_table("daily_sales", "order_day", "pid")
LATENESS_THRESHOLD = "INTERVAL 1 HOUR"


def stream_order_ingest(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest deduplicated orders into a table partitioned by day; quarantine rows with null IDs."""
    store = open_store(spark, target, "landed_orders")
    run_deduplicated_feed(source, store, _ingest_batch, pace)
    return store.read("orders")


def stream_daily_bestsellers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    n: int = LIST_LENGTH,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the daily top ``n`` products by order count, updating past days for late events."""
    key = ["order_day", "pid"]

    def update_bestsellers(pending: Transaction, events: DataFrame) -> None:
        sales = materialize(
            filter_valid_orders(events)
            .filter(F.col("ordered_at").isNotNull())
            .withColumn("order_day", F.to_date("ordered_at"))
            .groupBy(key)
            .agg(F.count("*").alias("n_orders"), F.sum("order_count").alias("quantity"))
        )
        DAILY_SALES.upsert(pending, sales)
        # Counts never decrease, so only the previous top N and this batch's products need ranking.
        candidates = DAILY_SALES.read(pending, only=sales.select(key))
        if pending.has("bestsellers"):
            unchanged = pending.read("bestsellers").join(sales, key, "left_anti")
            candidates = candidates.unionByName(unchanged.drop("place"))
        bestsellers = top_n(candidates, ["order_day"], [F.desc("n_orders"), "pid"], n)
        pending.replace("bestsellers", bestsellers)

    store = open_store(spark, target, "daily_bestsellers")
    run_deduplicated_feed(source, store, update_bestsellers, pace)
    return store.read("bestsellers").select(
        "order_day", "place", "pid", "n_orders", "quantity"
    )


def stream_cooccurrence(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update co-occurrence counts from the feed, with no time limit between a user's events."""
    store = open_store(spark, target, "feed_pair_counts")
    run_deduplicated_feed(source, store, _update_pair_counts, pace)
    return both_directions(PAIR_COUNTS.read(store).drop("old_n"))


def run_deduplicated_feed(
    source: Source, store: TableStore, batch_fn: BatchFunction, pace: TriggerConfig
) -> None:
    """Run ``batch_fn`` on each micro-batch of the feed, deduplicated within and across batches."""

    def process_new_events(pending: Transaction, batch_df: DataFrame) -> None:
        batch_fn(pending, register_new_events(pending, batch_df.distinct()))

    run_stream(
        pace.read(store.spark, source, ORDER_FEED), store, process_new_events, pace
    )


def _update_pair_counts(pending: Transaction, events: DataFrame) -> None:
    add_to_pair_counts(pending, filter_valid_orders(events))


def _ingest_batch(pending: Transaction, events: DataFrame) -> None:
    is_late = F.col("logged_at") > F.col("ordered_at") + F.expr(LATENESS_THRESHOLD)
    orders = filter_valid_orders(events).select(
        "event_id",
        "uid",
        "pid",
        "order_count",
        F.to_date(F.coalesce("ordered_at", "logged_at")).alias("order_day"),
        F.coalesce(is_late, F.lit(False)).alias("is_late"),
    )
    pending.append(
        "orders", orders.hint("rebalance", "order_day"), partition_by=["order_day"]
    )
    pending.append("quarantine", find_incomplete_rows(events, ["uid", "pid"]))
