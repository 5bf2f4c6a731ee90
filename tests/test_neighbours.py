import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark import SparkContext

from basketloom.operators import neighbours, voting
from basketloom.plans import ingest_sql, tags_sql
from basketloom.plans.inputs import load_members_and_totals
from basketloom.plans.tags import approx_tag_neighbours
from basketloom.scratch import create_local_dataframe
from tests.support import (
    Stop,
    assert_matches_sql,
    collect_ranked_lists,
    collect_rows,
    run_sql,
    session_settings,
    shuffle_file_sizes,
    fail_on_call,
    write_shop,
)


@pytest.mark.parametrize("shop, max_subsets", [("odd_shop", 1024), ("medium_shop", 16)])
def test_subset_search_matches_sql_for_large_groups(
    spark, request, monkeypatch, shop, max_subsets
):
    shop = request.getfixturevalue(shop)
    monkeypatch.setattr(neighbours, "MAX_SUBSETS", max_subsets)
    monkeypatch.setattr(neighbours, "CANDIDATES_PER_TILE", 50)
    members, _ = load_members_and_totals(spark, shop)
    actual = neighbours.find_neighbours(members, max_scanned_group=10)
    assert_matches_sql(actual, shop, tags_sql.SEGMENT_NEIGHBOURS)


def test_subsets_are_not_shuffled_for_every_profile(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    profiles = list(map("".join, combinations("abcdefghijkl", 8)))
    shop = write_shop(
        tmp_path,
        user_tags=[(uid, tag) for uid in profiles for tag in uid],
        segments=[(uid, 0) for uid in profiles],
    )
    members, _ = load_members_and_totals(spark, shop)
    existing = shuffle_file_sizes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = neighbours.find_neighbours(members, max_scanned_group=0)
    n_bytes = sum(
        size for path, size in shuffle_file_sizes(spark).items() if path not in existing
    )
    assert_matches_sql(actual, shop, tags_sql.SEGMENT_NEIGHBOURS)
    assert n_bytes < 20 * len(profiles) * 2**8


def test_wide_profile_scan_prunes_candidates_with_too_few_tags(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    alphabet = "abcdefghijklmnopqrst"
    tags = {
        f"wide{n}": [*"aaaaaaaaaaaaaaaaaaaa", *rng.sample(alphabet, 16)]
        for n in range(30)
    }
    tags |= {f"short{n}": rng.sample(alphabet, 4) for n in range(100)}
    # "repeater" has few subsets, but enough duplicate tags to be the nearest neighbour of "wide0".
    tags |= {"repeater": "z" * 60, "wide0": [*tags["wide0"], *"z" * 60]}
    shop = write_shop(
        tmp_path,
        user_tags=[(uid, tag) for uid, profile in tags.items() for tag in profile],
        segments=[(uid, 0) for uid in tags],
    )
    scan, scanned = neighbours._by_scanning, {}

    def scan_spy(targets, n_targets, candidates, *args, **kwargs):
        scanned[n_targets] = candidates
        return scan(targets, n_targets, candidates, *args, **kwargs)

    monkeypatch.setattr(neighbours, "_by_scanning", scan_spy)
    members, _ = load_members_and_totals(spark, shop)
    actual = neighbours.find_neighbours(members, max_scanned_group=0)
    assert_matches_sql(actual, shop, tags_sql.SEGMENT_NEIGHBOURS)
    assert set(collect_rows(scanned["n_seekers"].select("neighbour"))) == {
        ("repeater",)
    }


@pytest.mark.parametrize("shop", ["odd_shop", "small_shop"])
def test_approx_neighbours_have_highest_tag_overlap_across_all_users(
    spark, request, shop
):
    shop = request.getfixturevalue(shop)
    tags = defaultdict(Counter)
    for uid, tag in collect_rows(run_sql(shop, ingest_sql.VALID_TAGS)):
        tags[uid][tag] += 1
    actual = collect_ranked_lists(approx_tag_neighbours(spark, shop))
    for uid, left in tags.items():
        overlaps = {
            other: (left & right).total()
            for other, right in tags.items()
            if other != uid
        }
        assert dict(actual[uid]).items() <= overlaps.items()
        assert (
            list(dict(actual[uid]).values())
            == sorted(overlaps.values(), reverse=True)[:20]
        )
        assert actual[uid] == sorted(
            actual[uid], key=lambda entry: (-entry[1], entry[0])
        )


def test_voting_does_not_shuffle_a_row_per_vote(spark):
    rng = random.Random(5)
    baskets = {f"v{n}": rng.sample(range(3000), 100) for n in range(20)}
    bought = [
        (uid, f"p{item}", 1 + item % 3)
        for uid, items in baskets.items()
        for item in items
    ]
    totals = create_local_dataframe(
        spark, bought, "uid string, pid string, n_rows bigint"
    )
    pairs = [(f"u{n}", voter) for n in range(1000) for voter in baskets]
    voters = create_local_dataframe(spark, pairs, "uid string, neighbour string")
    existing = shuffle_file_sizes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = voting.most_voted(voters, totals)
        rows = actual.collect()
    n_bytes = sum(
        size for path, size in shuffle_file_sizes(spark).items() if path not in existing
    )

    votes = Counter(pid for _, pid, n_rows in bought for _ in range(n_rows))
    top = list(
        enumerate(sorted(votes.items(), key=lambda vote: (-vote[1], vote[0]))[:10], 1)
    )
    assert sorted(rows) == sorted(
        (f"u{n}", rank, *vote) for n in range(1000) for rank, vote in top
    )
    assert 0 < n_bytes < 100 * len(pairs)


def test_colocated_users_share_neighbour_baskets_within_a_tile(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(voting, "BALLOTS_PER_TILE", 100)
    bought = [(n, f"p{n // 5}", 2) for n in range(20)]
    totals = create_local_dataframe(spark, bought, "uid int, pid string, n_rows bigint")
    pairs = [
        (f"u{n}", n, n // 20 * 5 + offset) for n in range(80) for offset in range(5)
    ]
    voters = create_local_dataframe(
        spark, pairs, "uid string, spot bigint, neighbour int"
    )
    build_tile_baskets = voting._ballots
    basket_counts = []

    def tile_baskets_spy(*args):
        tile_baskets = build_tile_baskets(*args)
        basket_counts.append(
            tile_baskets.select("tile", "neighbour").distinct().count()
        )
        return tile_baskets

    monkeypatch.setattr(voting, "_ballots", tile_baskets_spy)
    rows = collect_rows(voting.most_voted(voters, totals))
    assert sorted(rows) == sorted((f"u{n}", 1, f"p{n // 20}", 10) for n in range(80))
    assert basket_counts == [len(bought)]


def test_purchase_member_join_is_materialized_before_voting(
    spark, odd_shop, monkeypatch
):
    members, totals = load_members_and_totals(spark, odd_shop)
    calls = fail_on_call(monkeypatch, voting, "most_voted")
    with pytest.raises(Stop):
        voting.recommend_by_profile(members, totals)
    [(_, member_totals, _)] = calls
    assert set(member_totals.inputFiles()).isdisjoint(totals.inputFiles())
    assert member_totals.count() == totals.join(members, "uid").count()
