"""Tests that single-model ALS jobs return complete results and outperform naive baselines."""

from collections import Counter
from itertools import islice

import numpy as np
import pytest

from basketloom.operators.factors import IMPLICIT, FactorModel
from basketloom.plans import factors, ingest_sql, similarity_sql
from basketloom.plans.evaluation import als_evaluation
from basketloom.sources.store import open_store
from basketloom.sources.tables import read_events, read_product_views
from tests.brute_force import assert_same_vectors, solve_factors
from tests.support import (
    collect_ranked_lists,
    collect_rows,
    run_sql,
    collect_vectors,
    write_shop,
)


@pytest.fixture(scope="module")
def orders(medium_shop):
    return collect_rows(run_sql(medium_shop, ingest_sql.VALID_ORDERS))


@pytest.fixture(scope="module")
def events(spark, medium_shop):
    return collect_rows(read_events(spark, medium_shop).drop("event_id"))


@pytest.fixture(scope="module")
def bought(orders):
    return {(uid, pid) for uid, pid, _ in orders}


@pytest.fixture(scope="module")
def saved(spark, medium_shop, tmp_path_factory):
    """Save an implicit model and return its target path, user vectors and product vectors."""
    target = str(tmp_path_factory.mktemp("target"))
    return target, *vectors_by_kind(
        factors.als_implicit_factors(spark, medium_shop, target)
    )


def vectors_by_kind(df, column="features"):
    kind_dfs = (df.filter(df.kind == kind) for kind in ("user", "product"))
    return [
        collect_vectors(kind_df.select("raw_id", column).dropna())
        for kind_df in kind_dfs
    ]


def test_implicit_factors_score_purchases_above_average(saved, orders):
    _, users, products = saved
    assert users.keys() == {uid for uid, *_ in orders}
    assert products.keys() == {pid for _, pid, _ in orders}
    purchase_mean = np.mean(
        [users[uid] @ products[pid] for uid, pid, count in orders if count > 0]
    )
    overall_mean = np.mean(list(users.values()), axis=0) @ np.mean(
        list(products.values()), axis=0
    )
    assert purchase_mean > 3 * abs(overall_mean)


def test_explicit_factors_outperform_mean_baseline(spark, medium_shop, orders):
    users, products = vectors_by_kind(factors.als_explicit_factors(spark, medium_shop))
    errors = [count - users[uid] @ products[pid] for uid, pid, count in orders]
    assert np.mean(np.square(errors)) < np.var([count for *_, count in orders])


def test_training_loss_is_non_increasing(spark, small_shop):
    trace = sorted(collect_rows(factors.als_convergence(spark, small_shop)))
    quantities = [
        count
        for *_, count in collect_rows(run_sql(small_shop, ingest_sql.VALID_ORDERS))
    ]
    assert [row[:2] for row in trace] == [(n, len(quantities)) for n in range(1, 11)]
    assert all(loss > mse * n_ratings for _, n_ratings, mse, loss in trace)
    assert all(current[3] <= previous[3] for previous, current in zip(trace, trace[1:]))
    assert trace[-1][2] < np.var(quantities)


def test_requests_are_scored_with_the_saved_model(spark, medium_shop, saved):
    target, users, products = saved
    expected = {
        request_id: users[uid] @ products[pid]
        for request_id, uid, pid in collect_rows(read_product_views(spark, medium_shop))
        if uid in users and pid in products
    }
    scored_df = factors.als_predict_requests(spark, medium_shop, target)
    assert dict(
        collect_rows(scored_df.select("request_id", "prediction"))
    ) == pytest.approx(expected)


def test_feed_mse_excludes_cold_start_ids(spark, medium_shop, saved, events):
    target, *_ = saved
    mse_rows = sorted(collect_rows(factors.als_feed_mse(spark, medium_shop, target)))
    for name, actual in zip(("explicit", "implicit"), mse_rows, strict=True):
        model = FactorModel.load(open_store(spark, target, f"als_{name}_model"))
        users, products = collect_vectors(model.users), collect_vectors(model.products)
        scorable = [
            event for event in events if event[0] in users and event[1] in products
        ]
        mse = np.mean(
            [(count - users[uid] @ products[pid]) ** 2 for uid, pid, count in scorable]
        )
        assert actual == (name, len(scorable), pytest.approx(mse))
        assert model.loss.implicit == (name == "implicit")


def test_reusing_model_with_different_data_or_params_requires_any_saved(
    spark, tmp_path, target
):
    first_shop = write_shop(tmp_path / "first", orders=[("u", "A", 1), ("v", "A", 1)])
    second_shop = write_shop(tmp_path / "second", orders=[("w", "B", 1)])
    factors.als_implicit_factors(spark, first_shop, target, rank=3, iterations=1)

    def get_rank_and_users(source, **kwargs):
        model = factors.load_or_fit_model(spark, source, target, **kwargs)
        return model.rank, sorted(collect_vectors(model.users))

    assert get_rank_and_users(first_shop) == (10, ["u", "v"])
    assert get_rank_and_users(second_shop) == (10, ["w"])
    assert get_rank_and_users(second_shop, any_saved=True) == (3, ["u", "v"])


def test_only_new_users_are_folded_in(spark, medium_shop, saved, events):
    target, users, products = saved
    new_user_events = [
        event for event in events if event[0] not in users and event[1] in products
    ]
    vectors = solve_factors(new_user_events, products, IMPLICIT)
    ranked_lists = collect_ranked_lists(
        factors.als_fold_in_users(spark, medium_shop, target)
    )
    assert ranked_lists.keys() == {
        uid for uid, _, count in new_user_events if count > 0
    }
    for uid, entries in ranked_lists.items():
        top_scores = np.sort(np.array(list(products.values())) @ vectors[uid])[::-1][
            :10
        ]
        np.testing.assert_allclose(
            [score for _, score in entries], top_scores, atol=1e-5
        )


def test_warm_start_limits_drift_and_preserves_original_model(
    spark, medium_shop, saved, orders, events
):
    target, old_users, _ = saved
    result_df = factors.als_warm_start(spark, medium_shop, target)
    users, products = vectors_by_kind(result_df)
    assert_same_vectors(vectors_by_kind(result_df, "old_features")[0], old_users)
    assert_same_vectors(users, solve_factors(orders + events, products, IMPLICIT))
    pairs = [(old, users[uid]) for uid, old in old_users.items() if old.any()]
    assert (
        np.median(
            [a @ b / (np.linalg.norm(a) * np.linalg.norm(b) or 1) for a, b in pairs]
        )
        > 0.8
    )
    original_model = FactorModel.load(open_store(spark, target, "als_implicit_model"))
    assert_same_vectors(collect_vectors(original_model.users), old_users)
    assert (
        FactorModel.load(open_store(spark, target, "als_continued_model")).iterations
        == 13
    )


def test_approx_top_products_have_exact_scores_and_high_recall(
    spark, medium_shop, saved
):
    target, users, products = saved
    ranked_lists = collect_ranked_lists(
        factors.approx_als_top_products(spark, medium_shop, target)
    )
    product_matrix = np.array(list(products.values()))
    hits = []
    for uid, vector in users.items():
        cutoff_score = np.sort(product_matrix @ vector)[-10]
        assert len(ranked_lists[uid]) == 10
        assert all(
            abs(score - products[pid] @ vector) < 1e-9
            for pid, score in ranked_lists[uid]
        )
        hits += [score >= cutoff_score - 1e-9 for _, score in ranked_lists[uid]]
    assert np.mean(hits) > 0.95


def test_unseen_recommendations_are_full_length_and_exclude_purchases(spark, odd_shop):
    purchased = {
        row[:2] for row in collect_rows(run_sql(odd_shop, ingest_sql.VALID_ORDERS))
    }
    n_products = len({pid for _, pid in purchased})
    ranked_lists = collect_ranked_lists(factors.als_recommend_unseen(spark, odd_shop))
    for uid, n_purchased in Counter(uid for uid, _ in purchased).items():
        assert len(ranked_lists[uid]) == min(10, n_products - n_purchased)
        assert not any((uid, pid) in purchased for pid, _ in ranked_lists[uid])


def test_unseen_recommendations_outperform_popularity_baseline(
    spark, medium_shop, bought, events
):
    ground_truth = {(uid, pid) for uid, pid, _ in events} - bought
    popular_pids = [pid for pid, _ in Counter(pid for _, pid in bought).most_common()]
    baseline_hits = sum(
        (uid, pid) in ground_truth
        for uid in {uid for uid, _ in bought}
        for pid in islice((pid for pid in popular_pids if (uid, pid) not in bought), 10)
    )
    metrics = als_evaluation(spark, medium_shop).first()
    assert metrics.users == len({uid for uid, _ in ground_truth})
    assert metrics.hits > baseline_hits


def test_audiences_have_above_average_purchase_rate(spark, medium_shop, saved, bought):
    _, users, products = saved
    audiences = collect_ranked_lists(factors.als_product_audience(spark, medium_shop))
    hits = [(uid, pid) in bought for pid in products for uid, _ in audiences[pid]]
    assert len(hits) == 10 * len(products)
    assert np.mean(hits) > 3 * len(bought) / (len(users) * len(products))


def test_similar_products_tend_to_share_buyers(spark, medium_shop):
    similarities = run_sql(medium_shop, similarity_sql.PRODUCT_SIMILARITIES)
    copurchased = {row[:2] for row in collect_rows(similarities)}
    nearest = collect_ranked_lists(factors.als_similar_products(spark, medium_shop))
    hits = [
        (pid, other) in copurchased
        for pid, entries in nearest.items()
        for other, _ in entries
    ]
    assert np.mean(hits) > 2 * len(copurchased) / (len(nearest) * (len(nearest) - 1))
