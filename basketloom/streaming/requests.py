"""Streaming jobs that consume recommendation requests (page views)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.conversions import (
    earliest_matches,
    match_views,
    filter_matchable_activity,
)
from basketloom.operators.ranking import collect_ranked_pids
from basketloom.plans import itemcf
from basketloom.scratch import materialize, new_scratch_path
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.results import RECOMMENDATIONS, fetch_many
from basketloom.sources.store import Transaction, open_store, open_store_read_only
from basketloom.sources.tables import ORDER_FEED, REQUESTS, Source, drop_null_ids
from basketloom.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

MATCHES = KeyedTable("matches", "request_id", earliest_matches)


def stream_serve_requests(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Serve the user's ItemCF recommendations for each page view, falling back to bestsellers.

    The viewed product is excluded. Each micro-batch reads the latest recommendations written to
    ``target`` by ``itemcf_recommend`` or ``update_itemcf_results``. If none exist, they are
    computed first.
    """
    target = _ensure_recommendations(spark, source, target)
    store = open_store(spark, target, "served_requests")
    run_stream(
        pace.read(spark, source, REQUESTS),
        store,
        partial(_answer_requests, target),
        pace,
    )
    return store.read("answers")


def stream_request_conversions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Match each product view to its first purchase within an hour and flag recommended products.

    Late data must be kept on both sides, which rules out a watermarked stream-stream join. Both
    streams are persisted instead, and each micro-batch is joined to stored rows close in time.
    """
    target = _ensure_recommendations(spark, source, target)
    store = open_store(spark, target, "conversions")
    views = pace.read(spark, source, REQUESTS).withColumnRenamed("requested_at", "at")
    purchases = pace.read(spark, source, ORDER_FEED).withColumnRenamed(
        "ordered_at", "at"
    )
    purchases = purchases.select("event_id", "uid", "pid", "at").filter(
        F.col("at").isNotNull()
    )
    activity = drop_null_ids(views.unionByName(purchases, allowMissingColumns=True))
    run_stream(activity, store, partial(_match_conversions, target), pace)
    return MATCHES.read(store).select("request_id", "recommended", "purchase.event_id")


def _ensure_recommendations(
    spark: SparkSession, source: Source, target: str | None
) -> str:
    target = target or new_scratch_path(spark, "serving")
    if not open_store_read_only(spark, target, itemcf.STORE).has(RECOMMENDATIONS):
        itemcf.itemcf_recommend(spark, source, target)
    return target


def _answer_requests(target: str, pending: Transaction, requests: DataFrame) -> None:
    store = open_store_read_only(pending.spark, target, itemcf.STORE)
    signed_in = requests.filter("uid IS NOT NULL")
    anonymous = requests.filter("uid IS NULL")
    recs = (
        fetch_many(store, "uid", signed_in)
        .groupBy("uid")
        .agg(collect_ranked_pids().alias("pids"))
    )
    with_recs = signed_in.join(materialize(recs), "uid", "left")

    fallback = F.lit(store.notes["bestsellers"]).cast("array<string>")
    pids = F.filter(
        F.coalesce("pids", fallback), lambda pid: ~pid.eqNullSafe(F.col("pid"))
    )
    source = F.when(F.col("pids").isNull(), "bestsellers").otherwise("itemcf")
    responses = with_recs.unionByName(anonymous, allowMissingColumns=True).select(
        "request_id", source.alias("source"), pids.alias("pids")
    )
    pending.append("answers", responses)


def _match_conversions(target: str, pending: Transaction, activity: DataFrame) -> None:
    pending.append("activity", activity)
    views = materialize(
        match_views(filter_matchable_activity(pending.read("activity"), activity))
    )
    recs = fetch_many(
        open_store_read_only(pending.spark, target, itemcf.STORE), "uid", views
    )
    with_recs = views.join(recs, ["uid", "pid"], "left")
    recommended = F.col("score").isNotNull().alias("recommended")
    MATCHES.upsert(
        pending,
        earliest_matches(with_recs.select("request_id", recommended, "purchase")),
    )
