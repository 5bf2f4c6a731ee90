"""Tests that approximate reports stay within their documented error bounds."""

import numpy as np

from basketloom.operators.cooccurrence import both_directions, estimate_similarities
from basketloom.plans import similarity_sql
from basketloom.plans.inputs import load_totals
from basketloom.plans.inputs_sql import ORDERS, TAGS
from basketloom.plans.reports import approx_activity_quantiles, approx_audience_sizes
from basketloom.plans.similarity import approx_item_similarity
from tests.support import collect_rows, run_sql, write_shop


def index_by_pair(result):
    return {(first, second): value for first, second, value in collect_rows(result)}


def test_audience_sizes_are_within_ten_percent(
    spark, medium_shop, odd_shop, empty_shop
):
    sql = f"""
    WITH {ORDERS}
    SELECT 'product', pid, count(DISTINCT uid) FROM purchase GROUP BY pid
    UNION ALL
    SELECT 'category', coalesce(category, 'unknown'), count(DISTINCT uid)
    FROM purchase LEFT JOIN tb_product USING (pid) GROUP BY 2
    UNION ALL
    SELECT 'all', 'all', count(DISTINCT uid) FROM purchase"""
    for shop in (medium_shop, odd_shop, empty_shop):
        exact, estimates = index_by_pair(run_sql(shop, sql)), index_by_pair(
            approx_audience_sizes(spark, shop)
        )
        assert estimates.keys() == exact.keys()
        assert all(
            abs(estimates[key] - n_buyers) <= n_buyers / 10
            for key, n_buyers in exact.items()
        )


def test_percentiles_are_within_rank_error_bound(spark, medium_shop):
    measures = {
        "rows_per_user": "count(*) FROM purchase GROUP BY uid",
        "products_per_user": "count(DISTINCT pid) FROM purchase GROUP BY uid",
        "buyers_per_product": "count(DISTINCT uid) FROM purchase GROUP BY pid",
        "tags_per_user": "count(*) FROM held GROUP BY uid",
    }
    estimates = index_by_pair(approx_activity_quantiles(spark, medium_shop))
    assert estimates.keys() == {
        (measure, pct) for measure in measures for pct in (50, 90, 99)
    }
    for (measure, pct), estimate in estimates.items():
        sql = f"WITH {ORDERS}, {TAGS} SELECT {measures[measure]}"
        values = np.sort(run_sql(medium_shop, sql)[0])
        ranks = np.flatnonzero(values == estimate) + 1
        assert np.abs(ranks - len(values) * pct / 100).min() <= len(values) / 1000 + 1


def test_percentiles_are_null_for_empty_input(spark, empty_shop):
    assert (
        list(index_by_pair(approx_activity_quantiles(spark, empty_shop)).values())
        == [None] * 12
    )


def test_approx_similarity_finds_highly_similar_pairs(spark, medium_shop):
    exact = index_by_pair(run_sql(medium_shop, similarity_sql.PRODUCT_SIMILARITIES))
    estimates = index_by_pair(approx_item_similarity(spark, medium_shop))
    assert all(
        0.2 <= value == estimates[b, a] <= 1 for (a, b), value in estimates.items()
    )
    assert (
        np.mean([pair in estimates for pair, value in exact.items() if value >= 0.3])
        > 0.99
    )
    assert (
        np.mean([abs(value - exact[pair]) < 0.05 for pair, value in estimates.items()])
        > 0.99
    )


def test_sampled_bestseller_similarities_are_within_tolerance(spark, tmp_path):
    orders = [
        (f"u{n}", f"p{step}", 1) for step in range(1, 7) for n in range(0, 60_000, step)
    ]
    shop = write_shop(
        tmp_path, orders=[*orders, *[("guest", "p1", 1), ("guest", "p5", 1)] * 200]
    )
    exact = index_by_pair(run_sql(shop, similarity_sql.PRODUCT_SIMILARITIES))
    estimates = index_by_pair(
        both_directions(estimate_similarities(load_totals(spark, shop)))
    )
    errors = [abs(estimates[pair] - value) for pair, value in exact.items()]
    assert 1e-6 < max(errors) < 0.05
