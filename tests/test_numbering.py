import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basketloom.operators.dictionaries import MAX_INDEX, build_dictionary
from basketloom.operators.purchases import split_orders
from basketloom.operators.ranking import add_row_number, add_row_number_per_key
from basketloom.plans.ratings import extend_id_dictionaries, split_ratings
from basketloom.scratch import create_local_dataframe
from basketloom.sources.tables import read_orders
from tests.support import assert_same_rows, collect_rows, session_settings


@pytest.fixture
def many_ranges(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_ranges):
    values = random.Random(3).sample(range(1000), 1000)
    df = create_local_dataframe(spark, [(value,) for value in values], "value int")
    numbered = add_row_number(df, [F.desc("value")], "number")
    assert_same_rows(
        collect_rows(numbered), [(value, 1000 - value) for value in values]
    )


def test_hot_key_row_numbers_are_consecutive_across_range_partitions(
    spark, many_ranges
):
    rows = [
        (key, n)
        for key, size in [("a", 3), ("hot", 900), ("z", 1)]
        for n in range(size)
    ]
    df = create_local_dataframe(spark, rows, "key string, value int")
    numbered = add_row_number_per_key(df, "key", ["value"], "number")
    assert_same_rows(collect_rows(numbered), [(key, n, n + 1) for key, n in rows])


def test_build_dictionary_raises_on_32_bit_index_overflow(spark):
    ids = create_local_dataframe(spark, [("a",), ("b",)], "uid string")
    assert max(collect_rows(build_dictionary(ids, "uid", "idx", MAX_INDEX - 1))) == (
        "b",
        MAX_INDEX,
    )
    with pytest.raises(PySparkException, match="32 bits"):
        build_dictionary(ids, "uid", "idx", MAX_INDEX).collect()


def test_extend_id_dictionaries_is_idempotent(spark, odd_shop, target):
    first_run = collect_rows(extend_id_dictionaries(spark, odd_shop, target))
    second_run = collect_rows(extend_id_dictionaries(spark, odd_shop, target))
    assert any(is_new for _, _, is_new, *_ in first_run)
    assert_same_rows(second_run, first_run)


def test_split_preserves_rows_and_matches_expected_ratios(spark, medium_shop):
    split = collect_rows(split_ratings(spark, medium_shop))
    assert_same_rows(
        [row[:3] for row in split], collect_rows(read_orders(spark, medium_shop))
    )
    assignments = {(uid, pid, name) for uid, pid, _, name in split}
    assert len(assignments) == len({assignment[:2] for assignment in assignments})
    for name, expected_ratio in {"train": 0.6, "test": 0.2, "validation": 0.2}.items():
        ratio = sum(assignment[2] == name for assignment in assignments) / len(
            assignments
        )
        assert abs(ratio - expected_ratio) < 2 / math.sqrt(len(assignments))


def test_split_depends_on_seed_but_not_on_row_order(spark, odd_shop):
    orders = read_orders(spark, odd_shop)
    split = sorted(collect_rows(split_orders(orders)))
    assert sorted(collect_rows(split_orders(orders.repartition(5)))) == split
    assert sorted(collect_rows(split_orders(orders, seed=1))) != split
