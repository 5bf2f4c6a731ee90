"""Tests that incremental and streaming results are unaffected by batching, replays or failures."""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from basketloom.operators import increments
from basketloom.operators.factors import IMPLICIT
from basketloom.plans import ingest_sql, updates, updates_sql
from basketloom.sources import keyed
from basketloom.sources.store import TableStore, open_store, open_store_read_only
from basketloom.sources.tables import read_events
from basketloom.streaming import (
    factors,
    orders,
    orders_sql,
    requests,
    requests_sql,
    tags,
    tags_sql,
)
from basketloom.streaming.runner import TriggerConfig
from tests.brute_force import assert_same_vectors, solve_factors
from tests.odd_shop import START, make_edge_case_tables
from tests.support import (
    Stop,
    add_file,
    assert_matches_sql,
    assert_same_rows,
    collect_ranked_lists,
    make_orders_df,
    collect_rows,
    run_sql,
    shuffle_file_sizes,
    fail_on_call,
    collect_vectors,
    write_shop,
)

INCREMENTAL_TABLES = ("order_feed", "tag_changes", "requests")


class IncrementalShop:
    """Edge-case dataset whose incremental tables arrive in two batches, in random row order."""

    def __init__(self, folder):
        rows_by_table = make_edge_case_tables()
        self._waiting = {name: rows_by_table.pop(name) for name in INCREMENTAL_TABLES}
        for rows in self._waiting.values():
            random.Random(5).shuffle(rows)
        first_batch = {name: rows[::2] for name, rows in self._waiting.items()}
        self.path = write_shop(folder, **rows_by_table, **first_batch)

    def deliver_the_rest(self):
        for name, rows in self._waiting.items():
            add_file(self.path, name, rows[1::2])


@pytest.fixture
def shop(tmp_path, monkeypatch):
    # Use small buckets so the test tables span multiple buckets, as large tables would.
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 150)
    return IncrementalShop(tmp_path / "shop")


UPDATES = {
    updates.merge_order_feed: updates_sql.UPDATED_TOTALS,
    updates.merge_tag_changes: updates_sql.UPDATED_TAGS,
    updates.update_item_similarity: updates_sql.UPDATED_SIMILARITIES,
}
STREAMS = {
    orders.stream_order_ingest: orders_sql.LANDED_ORDERS,
    orders.stream_daily_bestsellers: orders_sql.DAILY_BESTSELLERS,
    orders.stream_cooccurrence: orders_sql.FEED_COOCCURRENCE_COUNTS,
    requests.stream_serve_requests: requests_sql.REQUEST_ANSWERS,
    requests.stream_request_conversions: requests_sql.REQUEST_CONVERSIONS,
    tags.stream_assign_groups: tags_sql.CHANGED_USERS_SEGMENTS,
}


@pytest.mark.parametrize("job", UPDATES)
def test_update_with_overlapping_batches_matches_full_recompute(
    spark, job, shop, target, monkeypatch
):
    job(spark, shop.path, target)
    shop.deliver_the_rest()
    fail_on_call(monkeypatch, TableStore, "_publish")
    with pytest.raises(Stop):
        job(spark, shop.path, target)
    assert_matches_sql(job(spark, shop.path, target), shop.path, UPDATES[job])


def test_pair_counts_are_aggregated_without_shuffling_ids_per_pair(spark, target):
    rng = random.Random(8)
    pids = sorted(rng.randbytes(500).hex() for _ in range(100))
    orders_df = make_orders_df(spark, [(uid, pid, 1) for uid in "aab" for pid in pids])
    store = open_store(spark, target, "counts")
    existing_files = shuffle_file_sizes(spark)
    with store.draft() as draft:
        increments.init_pair_counts(draft, orders_df)
    shuffle_bytes = sum(
        size
        for path, size in shuffle_file_sizes(spark).items()
        if path not in existing_files
    )

    expected = [(a, b, 5, 5) for i, a in enumerate(pids) for b in pids[i:]]
    assert sorted(collect_rows(increments.PAIR_COUNTS.read(store))) == expected
    assert shuffle_bytes < 400 * len(expected)


def test_incremental_tag_results_match_full_recompute_after_failure(
    spark, shop, target, monkeypatch
):
    updates.update_tag_results(spark, shop.path, target)
    shop.deliver_the_rest()
    fail_on_call(monkeypatch, updates, "write_recommendations")
    with pytest.raises(Stop):
        updates.update_tag_results(spark, shop.path, target)
    changes_df = updates.update_tag_results(spark, shop.path, target)
    assert_matches_sql(changes_df, shop.path, updates_sql.TAG_RECOMMENDATION_CHANGES)
    expected = collect_rows(
        changes_df.filter("outcome != 'dropped'").select("uid", "pid", "new_score")
    )
    store = open_store_read_only(spark, target, "tag_by_segment")
    for table in ("recommendations", "by_uid", "by_pid"):
        assert_same_rows(collect_rows(store.read(table).drop("bucket")), expected)


def test_restarted_stream_serves_updated_recommendations(spark, tmp_path, target):
    shop = write_shop(
        tmp_path / "shop",
        orders=[("old", "A", 1), ("old", "B", 1)],
        order_feed=[(1, "new", "A", 1, START, START)],
        requests=[(1, "new", None, START)],
    )
    requests.stream_serve_requests(spark, shop, target)
    updates.update_itemcf_results(spark, shop, target)
    add_file(shop, "requests", [(2, "new", None, START), (3, None, "B", START)])
    assert sorted(
        collect_rows(requests.stream_serve_requests(spark, shop, target))
    ) == [
        (1, "bestsellers", ["A", "B"]),
        (2, "itemcf", ["B"]),
        (3, "bestsellers", ["A"]),
    ]


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_failure_after_commit(
    spark, job, shop, target, monkeypatch
):
    job(spark, shop.path, target)
    shop.deliver_the_rest()
    commit = TableStore._publish

    def commit_then_fail(*args):
        commit(*args)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(TableStore, "_publish", commit_then_fail)
        job(spark, shop.path, target)
    assert_matches_sql(job(spark, shop.path, target), shop.path, STREAMS[job])


def test_order_ingest_recovers_from_failure_before_commit(
    spark, shop, target, monkeypatch
):
    shop.deliver_the_rest()
    fail_on_call(monkeypatch, TableStore, "_publish", call=2)
    with pytest.raises(StreamingQueryException, match="Stop"):
        orders.stream_order_ingest(
            spark, shop.path, target, pace=TriggerConfig(files_per_batch=1)
        )
    landed_df = orders.stream_order_ingest(spark, shop.path, target)
    assert_matches_sql(landed_df, shop.path, orders_sql.LANDED_ORDERS)
    assert all("/order_day=2024-03-" in path for path in landed_df.inputFiles())
    quarantine_df = (
        open_store(spark, target, "landed_orders").read("quarantine").select("event_id")
    )
    invalid_sql = (
        "SELECT DISTINCT event_id FROM tb_order_feed WHERE uid IS NULL OR pid IS NULL"
    )
    assert_matches_sql(quarantine_df, shop.path, invalid_sql)


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, shop, target
):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while (
            open_store_read_only(spark, target, "landed_orders").notes.get("batch", -1)
            < batch_id
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(interval="1 second")
        future = pool.submit(
            orders.stream_order_ingest, spark, shop.path, target, pace=trigger
        )
        try:
            wait_for_batch(0)
            shop.deliver_the_rest()
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_matches_sql(future.result(), shop.path, orders_sql.LANDED_ORDERS)


def test_order_ingest_deduplicates_events_without_state_store(spark, tmp_path, target):
    duplicates = [(1, "u", "p", 2, START, START)] * 25_000
    shop = write_shop(
        tmp_path, order_feed=[*duplicates, (2, "u", "p", 2, START, START)]
    )
    landed_df = orders.stream_order_ingest(spark, shop, target)
    assert sorted(event_id for event_id, *_ in collect_rows(landed_df)) == [1, 2]
    assert "state" not in os.listdir(f"{target}/landed_orders/_stream")


def test_stream_with_missing_checkpoint_fails_to_start(spark, shop, target):
    open_store(spark, target, "landed_orders").note(batch=3)
    with pytest.raises(FileNotFoundError, match="start with a new target"):
        orders.stream_order_ingest(spark, shop.path, target)


def test_stream_without_input_files_returns_empty_result(spark, tmp_path):
    (tmp_path / "tb_order_feed.parquet").mkdir()
    assert orders.stream_daily_bestsellers(spark, str(tmp_path)).collect() == []


def test_streaming_kmeans_centroids_equal_cluster_means(spark, shop, target):
    old_centroids = collect_rows(tags.stream_kmeans(spark, shop.path, target, k=4))
    shop.deliver_the_rest()
    centroids = collect_rows(tags.stream_kmeans(spark, shop.path, target, k=4))

    members_df = tags.MEMBERS.read(open_store(spark, target, "moving_clusters"))
    members = collect_rows(members_df.select("uid", "tags", "group_id").dropna())
    expected_tags = {
        row[:2] for row in collect_rows(run_sql(shop.path, updates_sql.UPDATED_TAGS))
    }
    assert {
        (uid, tag) for uid, user_tags, _ in members for tag in user_tags
    } == expected_tags
    sizes = Counter(group for *_, group in members)
    tag_counts = Counter(
        (group, tag) for _, user_tags, group in members for tag in user_tags
    )
    means = [
        (group, tag, n / sizes[group], sizes[group])
        for (group, tag), n in tag_counts.items()
    ]
    assert_same_rows(centroids, means)
    assert sorted(centroids) != sorted(old_centroids)


def test_streaming_als_solves_factors_over_full_history(spark, shop, target):
    def stream_and_read_vectors():
        ranked_lists = collect_ranked_lists(
            factors.stream_als_update(spark, shop.path, target, rank=3, iterations=2)
        )
        store = open_store(spark, target, "moving_factors")
        tables = (factors.USERS, factors.PRODUCTS)
        return ranked_lists, *(
            collect_vectors(table.read(store).drop("revision")) for table in tables
        )

    _, expected_users, expected_products = stream_and_read_vectors()
    new_orders = [("guest", "10", 2), ("newest", "9", 1), ("newest", "brand-new", 1)]
    new_orders.append(("follower", "brand-new", 1))
    add_file(
        shop.path,
        "order_feed",
        [(-n, *row, START, START) for n, row in enumerate(new_orders)],
    )
    ranked_lists, users, products = stream_and_read_vectors()

    history = collect_rows(run_sql(shop.path, ingest_sql.VALID_ORDERS))
    history += collect_rows(read_events(spark, shop.path).drop("event_id"))
    # Solve the new product's factors from the buyer who has a vector, then solve both its buyers.
    rounds = [
        ({"guest", "newest"}, {"10", "9", "brand-new"}),
        ({"newest", "follower"}, set()),
    ]
    for uids, pids in rounds:
        user_ratings = [
            row for row in history if row[0] in uids and row[1] in expected_products
        ]
        expected_users |= solve_factors(user_ratings, expected_products, IMPLICIT)
        product_ratings = [
            (pid, uid, n)
            for uid, pid, n in history
            if pid in pids and uid in expected_users
        ]
        expected_products |= solve_factors(product_ratings, expected_users, IMPLICIT)
    assert_same_vectors(users, expected_users)
    assert_same_vectors(products, expected_products)
    assert len(ranked_lists["follower"]) == 10
    unseen_scores = [
        v @ users["newest"]
        for pid, v in products.items()
        if pid not in ("9", "brand-new")
    ]
    top_scores = sorted(unseen_scores, reverse=True)[:10]
    np.testing.assert_allclose(
        [score for _, score in ranked_lists["newest"]], top_scores
    )
