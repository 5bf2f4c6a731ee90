import re
from collections import defaultdict

import pytest

from basketloom.operators import blending, factors
from basketloom.plans import ingest_sql, itemcf_sql, tag_lists_sql
from basketloom.plans.blending import (
    blend_recommendations,
    learn_blend_weights,
    rerank_with_als,
)
from basketloom.scratch import create_local_dataframe, materialize
from basketloom.sources.store import open_store
from basketloom.sources.tables import read_orders
from tests.support import (
    Stop,
    assert_same_rows,
    collect_ranked_lists,
    collect_rows,
    run_sql,
    session_settings,
    fail_on_call,
    collect_vectors,
)
from tests.test_plans import get_executed_plan

POOLED_SCHEMA = (
    "good_place int, good_score double, bad_place int, bad_score double, bought boolean"
)


def query_pairs(shop, sql):
    return {row[:2] for row in collect_rows(run_sql(shop, sql))}


def test_reranking_orders_every_unbought_candidate(spark, odd_shop):
    bought = query_pairs(odd_shop, ingest_sql.VALID_ORDERS)
    by_items = query_pairs(odd_shop, itemcf_sql.RECOMMENDATIONS)
    by_tags = query_pairs(odd_shop, tag_lists_sql.SEGMENT_RECOMMENDATIONS)
    result = collect_rows(rerank_with_als(spark, odd_shop))
    unbought = (by_items | by_tags) - bought
    expected = [(*pair, pair in by_items, pair in by_tags) for pair in unbought]
    assert_same_rows([row[:4] for row in result], expected)

    buyers = {uid for uid, _ in bought}
    lists = defaultdict(list)
    model = factors.fit(read_orders(spark, odd_shop))
    users = collect_vectors(model.users)
    products = collect_vectors(model.products)
    for uid, pid, _, _, score, place in result:
        assert (score is None) == (uid not in buyers)
        assert score is None or abs(score - users[uid] @ products[pid]) < 1e-4
        lists[uid].append((-(score or 0), pid, place))
    for entries in lists.values():
        assert [place for *_, place in sorted(entries)] == list(
            range(1, len(entries) + 1)
        )


@pytest.fixture
def stored_lists(spark, monkeypatch):
    """Short lists in place of the recommenders', in a session that broadcasts nothing."""
    rows = {
        "itemcf": [("u", 1, "A", 2.0), ("u", 2, "B", 1.0)],
        "tag": [("u", 1, "owned", 3.0), ("u", 2, "B", 2.0), ("visitor", 1, "A", 1.0)],
    }
    schema = "uid string, place int, pid string, score double"
    lists = {
        name: materialize(create_local_dataframe(spark, own, schema))
        for name, own in rows.items()
    }
    totals = materialize(
        create_local_dataframe(spark, [("u", "owned")], "uid string, pid string")
    )
    jobs = "basketloom.plans.blending"
    monkeypatch.setattr(f"{jobs}._itemcf_and_tag_lists", lambda *_: (lists, totals))
    monkeypatch.setattr(f"{jobs}._lists_of_all_recommenders", lambda *_: lists)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def shuffle_keys(frame):
    keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_executed_plan(frame)
    )
    return sorted(re.sub(r"#\d+", "", key) for key in keys)


def test_candidates_meet_purchases_and_user_vectors_in_place(
    spark, empty_shop, stored_lists, monkeypatch
):
    users = create_local_dataframe(
        spark, [("u", [2.0])], "uid string, features array<float>"
    )
    products = create_local_dataframe(
        spark, [("A", [1.0]), ("B", [3.0])], "pid string, features array<float>"
    )
    model = factors.FactorModel(users, products, 1, 1, factors.IMPLICIT)
    monkeypatch.setattr(factors, "fit", lambda _: model)
    reranked = rerank_with_als(spark, empty_shop)
    assert "uid, pid" not in shuffle_keys(reranked)
    assert sorted(collect_rows(reranked)) == [
        ("u", "A", True, False, 2.0, 2),
        ("u", "B", True, True, 6.0, 1),
        ("visitor", "A", False, True, None, 1),
    ]


def test_labelling_the_candidates_takes_no_shuffle_of_its_own(
    spark, empty_shop, stored_lists, monkeypatch
):
    later = create_local_dataframe(
        spark, [("u", "B"), ("stranger", "A")], "uid string, pid string"
    )
    monkeypatch.setattr(
        "basketloom.plans.blending.first_time_purchases", lambda *_: later
    )
    calls = fail_on_call(monkeypatch, blending, "learn_weights")
    monkeypatch.setattr("basketloom.plans.blending.HELD_OUT_SHARE", 0.0)
    with pytest.raises(Stop):
        learn_blend_weights(spark, empty_shop)
    [(labelled, _)] = calls
    assert shuffle_keys(labelled) == []
    assert sorted(collect_rows(labelled.select("uid", "pid", "bought"))) == [
        ("u", "A", False),
        ("u", "B", True),
        ("u", "owned", False),
        ("visitor", "A", False),
    ]


def test_blending_shuffles_the_lists_once_and_the_purchases_once(
    spark, empty_shop, stored_lists
):
    blended = blend_recommendations(spark, empty_shop)
    assert shuffle_keys(blended) == ["uid", "uid"]
    assert collect_ranked_lists(blended) == {
        "u": [("B", 18, 2, 2), ("A", 10, 1, None)],
        "visitor": [("A", 10, None, 1)],
    }


def test_the_list_that_foresees_purchases_gains_weight(spark):
    rows = [(1 + n % 3, 1.0, None, None, n % 2 == 0) for n in range(60)]
    rows += [(None, None, 1 + n % 3, 1.0, n == 0) for n in range(60)]
    pooled = create_local_dataframe(spark, rows, POOLED_SCHEMA)
    weights = blending.learn_weights(pooled, ["good", "bad"])
    learned = blending.purchase_probability(weights, ["good", "bad"])
    chances = collect_rows(pooled.select("good_place", learned))
    assert all(
        0.4 < chance < 0.6 if place else chance < 0.1 for place, chance in chances
    )


def test_without_any_purchase_all_lists_weigh_alike(spark):
    pooled = create_local_dataframe(spark, [(1, 1.0, 2, 1.0, False)], POOLED_SCHEMA)
    weights = blending.learn_weights(pooled, ["good", "bad"])
    assert {name for name, weight in weights.items() if weight} == {
        "good_place",
        "bad_place",
    }


def test_the_learned_blend_holds_up_on_users_it_never_saw(spark, medium_shop, target):
    lists = collect_ranked_lists(learn_blend_weights(spark, medium_shop, target))
    bought = query_pairs(medium_shop, ingest_sql.VALID_ORDERS)
    for uid, entries in lists.items():
        chances = [round(chance, 9) for _, chance, *_ in entries]
        assert len(chances) <= 10 and chances == sorted(chances, reverse=True)
        assert not any((uid, pid) in bought for pid, *_ in entries)
    held_out = open_store(spark, target, "learned_blend").read("held_out_accuracy")
    assert held_out.select("users").distinct().count() == 1
    ndcg = dict(collect_rows(held_out.select("recommender", "ndcg_at_10")))
    assert ndcg["blend"] > max(ndcg["itemcf"], ndcg["als"], ndcg["tag"]), ndcg
