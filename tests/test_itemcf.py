import math
import random

import pyarrow.parquet as pq
import pytest

from basketloom.operators import cooccurrence, itemcf, scoring
from basketloom.operators.components import connected_components
from basketloom.operators.dictionaries import build_dictionary
from basketloom.operators.purchases import exclude_purchased, purchase_totals
from basketloom.operators.ranking import top_n_per_user
from basketloom.operators.scoring import compute_all_scores, compute_top_n_scores
from basketloom.plans import similarity_sql
from basketloom.plans.inputs import load_totals
from basketloom.scratch import create_local_dataframe
from tests.odd_shop import PRODUCTS, START, make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_orders_df,
    collect_rows,
    session_settings,
    shuffle_file_sizes,
    write_shop,
)

FIVE_BUYERS = [
    *[("u1", "A", 2), ("u1", "B", 1)],
    *[("u2", "A", 1), ("u2", "B", 3), ("u2", "C", 1)],
    *[("u3", "B", 1), ("u3", "C", 2)],
    *[("u4", "A", 4), ("u5", "D", 5)],
]


def recommend(spark, orders, **kwargs):
    return collect_rows(
        itemcf.recommend(purchase_totals(make_orders_df(spark, orders)), **kwargs)
    )


def test_scores_match_hand_computed_values(spark):
    ab = 2 / 3
    ac = 1 / math.sqrt(6)
    bc = 2 / math.sqrt(6)
    expected = [
        ("u1", 1, "C", 2 * ac + bc),
        ("u3", 1, "A", ab + 2 * ac),
        ("u4", 1, "B", 4 * ab),
        ("u4", 2, "C", 4 * ac),
    ]
    assert_same_rows(recommend(spark, FIVE_BUYERS), expected)


def test_repeat_orders_multiply_cooccurrence_counts(spark):
    orders = [("u1", "A", 1), ("u1", "A", 2), ("u1", "B", 1), ("u2", "A", 3)]
    assert_same_rows(recommend(spark, orders), [("u2", 1, "B", 3 * 2 / math.sqrt(5))])


def test_ties_are_broken_by_lexicographic_pid_order(spark):
    orders = [("u1", "A", 1), ("u1", "9", 1), ("u1", "10", 1), ("u2", "A", 0)]
    assert recommend(spark, orders, n=1) == [("u2", 1, "10", 0.0)]


def test_counts_beyond_32_bits_do_not_overflow(spark):
    rows = [("guest", "A", 3_000_000_000), ("guest", "B", 3_000_000_000)]
    totals = create_local_dataframe(
        spark, rows, "uid string, pid string, n_rows bigint"
    )
    assert {n for *_, n in collect_rows(cooccurrence.pair_counts(totals))} == {
        9 * 10**18
    }
    assert collect_rows(cooccurrence.pair_similarities(totals)) == [("A", "B", 1.0)]


def test_chunking_baskets_preserves_pair_counts(spark, odd_shop):
    counts = cooccurrence.pair_counts(load_totals(spark, odd_shop), chunk=3)
    symmetric_counts = cooccurrence.both_directions(counts)
    assert_matches_sql(symmetric_counts, odd_shop, similarity_sql.COOCCURRENCE_COUNTS)


@pytest.fixture(scope="module")
def giant_shop(tmp_path_factory):
    rng = random.Random(4)
    catalogue = [*PRODUCTS[5:], *(f"rare{n}" for n in range(700))]
    # The high-volume user "p1" shares its ID with a product; the two must not be confused.
    hot_rows = [
        (uid, pid, rng.randint(-1, 3)) for uid in ("p1", "depot") for pid in catalogue
    ]
    return write_shop(
        tmp_path_factory.mktemp("giant_shop"),
        orders=make_edge_case_tables()["orders"] + rng.choices(hot_rows, k=2500),
        requests=[
            (n, uid, pid, START)
            for n, (uid, pid, _) in enumerate(rng.sample(hot_rows, 50))
        ],
    )


@pytest.mark.parametrize("links_per_tile", [10**6, 150])
def test_tiled_scoring_matches_join_based_scoring(spark, monkeypatch, links_per_tile):
    monkeypatch.setattr(scoring, "WEIGHTS_AT_ONCE", links_per_tile // 3)
    rng = random.Random(1)

    def make_sparse_df(row_prefix, col_prefix, values, schema):
        cells = [
            (f"{row_prefix}{a}", f"{col_prefix}{b}")
            for a in range(40)
            for b in range(40)
        ]
        pairs = rng.sample(cells, 400)
        return create_local_dataframe(
            spark, [(*pair, rng.choice(values)) for pair in pairs], schema
        )

    weights = make_sparse_df(
        "u", "v", [-1, 0, 1, 2], "uid string, via string, weight int"
    )
    links = make_sparse_df(
        "v", "p", [0.1, 0.2], "via string, pid string, strength double"
    )
    excluded = make_sparse_df("u", "p", [0], "uid string, pid string, unused int")
    expected = top_n_per_user(
        exclude_purchased(compute_all_scores(weights, links), excluded), 5
    )
    products = build_dictionary(links, "pid", "item_idx")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        actual = compute_top_n_scores(
            weights, links, products, 5, excluded, links_per_tile
        )
    assert_same_rows(
        collect_rows(actual), collect_rows(expected.select(actual.columns))
    )


def long_tailed_paths(spark):
    """Return mixed-sign weights and links with long-tailed strengths, except v0's, which tie."""
    rng = random.Random(4)
    links = [
        (f"v{via}", f"p{item}", (1 / (1 + rank) - 0.002) if via else 0.5)
        for via in range(12)
        for rank, item in enumerate(rng.sample(range(1000), 800))
    ]
    weights = [
        (f"u{user}", f"v{via}", rng.choice([-1, 0, 1, 1, 2, 3, 4, 5]))
        for user in range(200)
        for via in rng.sample(range(13), 2)
    ]
    return (
        create_local_dataframe(spark, weights, "uid string, via string, weight int"),
        create_local_dataframe(spark, links, "via string, pid string, strength double"),
    )


def test_top_n_scoring_prunes_most_shards(spark, monkeypatch):
    weights, links = long_tailed_paths(spark)
    scores = compute_all_scores(weights, links)
    merge = scoring._merge_shards
    row_counts = []

    def merge_spy(shard_results, n):
        row_counts.append(shard_results.count())
        return merge(shard_results, n)

    monkeypatch.setattr(scoring, "_merge_shards", merge_spy)
    excluded = top_n_per_user(scores, 1)
    products = build_dictionary(links, "pid", "item_idx")
    actual = compute_top_n_scores(
        weights, links, products, 2, excluded, links_per_tile=960
    )
    expected = top_n_per_user(exclude_purchased(scores, excluded), 2)
    assert_same_rows(
        collect_rows(actual), collect_rows(expected.select(actual.columns))
    )
    n_users, n_shards = 200, 10
    assert row_counts[0] < n_users * n_shards / 2


def test_tied_link_strengths_do_not_prevent_shard_pruning(spark, monkeypatch):
    rng = random.Random(6)
    links = [
        (f"v{via}", f"p{item}", 0.5 if rank < 12 else 0.001)
        for via in range(6)
        for rank, item in enumerate(rng.sample(range(200), 150))
    ]
    weights = [
        (f"u{user}", f"v{via}", 1)
        for user in range(40)
        for via in rng.sample(range(6), 2)
    ]
    weights = create_local_dataframe(
        spark, weights, "uid string, via string, weight int"
    )
    links = create_local_dataframe(
        spark, links, "via string, pid string, strength double"
    )
    prune, unresolved_counts = scoring._narrowed, []

    def prune_spy(*args):
        users = prune(*args)
        unresolved_counts.append(users.filter("NOT chosen").count())
        return users

    monkeypatch.setattr(scoring, "_narrowed", prune_spy)
    products = build_dictionary(links, "pid", "item_idx")
    actual = compute_top_n_scores(weights, links, products, 1, links_per_tile=200)
    expected = top_n_per_user(compute_all_scores(weights, links), 1)
    assert_same_rows(
        collect_rows(actual), collect_rows(expected.select(actual.columns))
    )
    assert unresolved_counts == [0]


def test_related_products_are_scored_in_the_same_shard(spark, monkeypatch):
    rng, n_users = random.Random(7), 80

    def strength(a, b):
        return ((1 + a % 20) * (1 + b % 20)) ** -0.5 if a // 20 == b // 20 else 0.001

    links = [
        (f"p{a:03}", f"p{b:03}", strength(a, b))
        for a in range(160)
        for b in range(160)
        if a != b
    ]
    weights = [
        (f"u{user}", f"p{user % 8 * 20 + offset:03}", 1)
        for user in range(n_users)
        for offset in rng.sample(range(20), 2)
    ]
    weights = create_local_dataframe(
        spark, weights, "uid string, via string, weight int"
    )
    links = create_local_dataframe(
        spark, links, "via string, pid string, strength double"
    )
    merge, row_counts = scoring._merge_shards, []

    def merge_spy(shard_results, n):
        row_counts.append(shard_results.count())
        return merge(shard_results, n)

    monkeypatch.setattr(scoring, "_merge_shards", merge_spy)
    products = build_dictionary(links, "pid", "item_idx")
    actual = compute_top_n_scores(weights, links, products, 5, links_per_tile=6400)
    expected = top_n_per_user(compute_all_scores(weights, links), 5)
    assert_same_rows(
        collect_rows(actual), collect_rows(expected.select(actual.columns))
    )
    assert row_counts[0] < 2 * n_users


def test_sharded_pair_scores_match_join_based_scoring(spark):
    weights, links = long_tailed_paths(spark)
    pair_rows = [
        (f"u{user}", f"p{user * k % 1001}") for user in range(1, 210) for k in (1, 2)
    ]
    pairs = create_local_dataframe(spark, pair_rows, "uid string, pid string")
    paths_by_pair = {}
    joined = pairs.join(weights, "uid").join(links, ["via", "pid"])
    for uid, pid, *path in collect_rows(
        joined.selectExpr("uid", "pid", "via", "weight * strength")
    ):
        paths_by_pair.setdefault((uid, pid), []).append(path)
    expected = []
    for pair, paths in paths_by_pair.items():
        top_path = min(paths, key=lambda path: (-round(path[1], 9), path[0]))
        expected.append((*pair, sum(term for _, term in paths), len(paths), *top_path))
    actual = scoring.compute_pair_scores(weights, links, pairs, links_per_tile=4000)
    assert_same_rows(collect_rows(actual), expected)


def test_explain_scores_does_not_shuffle_a_row_per_contribution(spark):
    n_users, n_bought, n_recs = 200, 50, 50

    def grid(n_rows, n_cols, *names):
        return spark.range(0, n_rows * n_cols, 1, 1).selectExpr(
            f"string(id div {n_cols}) AS {names[0]}",
            f"string(id % {n_cols}) AS {names[1]}",
        )

    totals = grid(n_users, n_bought, "uid", "pid").selectExpr("*", "2L AS quantity")
    similarity = grid(n_bought, n_recs, "pid1", "pid2").selectExpr(
        "*", "0.25D AS similarity"
    )
    existing = shuffle_file_sizes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        explained = itemcf.explain_scores(
            grid(n_users, n_recs, "uid", "pid"), totals, similarity
        )
        rows = explained.collect()
    n_bytes = sum(
        size for path, size in shuffle_file_sizes(spark).items() if path not in existing
    )
    assert [row[2:] for row in rows] == [
        (n_bought / 2, "0", 0.5, n_bought)
    ] * n_users * n_recs
    assert 0 < n_bytes < 3 * n_users * n_bought * n_recs


def test_connected_components_of_chain_star_and_pair_graphs(spark):
    chain = [f"c{n}" for n in random.Random(2).sample(range(300), 300)]
    edges = [*zip(chain, chain[1:]), *(("hub", f"s{n}") for n in range(50)), ("x", "y")]
    components = connected_components(
        create_local_dataframe(spark, edges, "pid1 string, pid2 string")
    )
    sizes = components.groupBy("component").count().select("count")
    assert sorted(collect_rows(sizes)) == [(2,), (51,), (300,)]
