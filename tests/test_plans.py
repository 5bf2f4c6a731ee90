"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from basketloom.functions import columns
from basketloom.operators.dictionaries import IdDictionaries
from basketloom.operators.purchases import order_history
from basketloom.operators.voting import most_voted
from basketloom.plans import updates
from basketloom.plans.groups import group_top_products
from basketloom.plans.tags import approx_tag_neighbours
from basketloom.scratch import create_local_dataframe, materialize
from basketloom.session import FORCE_SKEW_JOIN_KEY
from basketloom.sources.tables import read_orders
from tests.support import (
    assert_same_rows,
    make_orders_df,
    collect_rows,
    session_settings,
)

# A window spec is unpartitioned if its first expression has a sort direction.
UNPARTITIONED_WINDOW = re.compile(r"windowspecdefinition\([^,]* (ASC|DESC) NULLS")
SHUFFLE_BY_PAIR = re.compile(r"Exchange hashpartitioning\(uid#\d+, pid#\d+")


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job, settings",
    [
        (approx_tag_neighbours, {}),
    ],
)
def test_no_cross_joins_row_udfs_or_global_windows(
    spark, odd_shop, monkeypatch, job, settings
):
    plans, write = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_executed_plan(job(spark, odd_shop, **settings)))
    assert any(
        "windowspecdefinition" in plan or "rangepartitioning" in plan for plan in plans
    )
    for plan in plans:
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )
        assert not UNPARTITIONED_WINDOW.search(plan)


def test_filters_projections_and_limits_are_pushed_down(spark, odd_shop):
    plan = get_executed_plan(group_top_products(spark, odd_shop))
    assert "PushedFilters: [IsNotNull(uid), IsNotNull(pid)]" in plan
    assert "ReadSchema: struct<uid:string,pid:string>" in plan
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_votes_are_counted_without_python_udfs(spark):
    neighbours = create_local_dataframe(
        spark, [("u", "v")], "uid string, neighbour string"
    )
    totals = create_local_dataframe(
        spark, [("v", "A", 2)], "uid string, pid string, n_rows bigint"
    )
    assert not re.search(
        "Python|Arrow|Pandas", get_executed_plan(most_voted(neighbours, totals))
    )


def test_recommendation_diff_does_not_shuffle_by_user_product_pair(spark):
    schema = "uid string, pid string, score double"
    old = create_local_dataframe(
        spark, [("u", "A", 1.0), ("u", "B", 2.0), ("gone", "A", 3.0)], schema
    )
    new = create_local_dataframe(
        spark, [("u", "B", 4.0), ("u", "", 0.0), ("", "A", 5.0)], schema
    )
    changes = updates._diff_recommendations(old, new)
    assert not SHUFFLE_BY_PAIR.search(get_executed_plan(changes))
    expected = [
        ("u", "A", 1.0, None, "dropped"),
        ("u", "B", 2.0, 4.0, "kept"),
        ("u", "", None, 0.0, "added"),
        ("gone", "A", 3.0, None, "dropped"),
        ("", "A", None, 5.0, "added"),
    ]
    assert_same_rows(collect_rows(changes), expected)


def test_skew_join_optimization_is_forced_in_external_sessions(spark, odd_shop):
    session = spark.newSession()
    read_orders(session, odd_shop)
    assert session.conf.get(FORCE_SKEW_JOIN_KEY) == "true"


def test_oversized_order_history_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(columns, "MAX_ARRAY_LENGTH", 2)
    with pytest.raises(PySparkException, match="too many for one array"):
        order_history(make_orders_df(spark, [("guest", "A", 1)] * 3)).collect()


def test_encode_uses_skew_join_when_dictionary_is_too_large_to_broadcast(spark):
    pid = F.when(F.col("id") % 3 == 0, "bestseller").otherwise(
        (F.col("id") % 500).cast("string")
    )
    column_exprs = {
        "uid": F.col("id").cast("string"),
        "pid": pid,
        "order_count": F.lit(1),
    }
    orders = materialize(spark.range(60_000).withColumns(column_exprs))
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, low_threshold_conf):
        ratings = IdDictionaries.of(orders).encode(orders)
        assert len(ratings.collect()) == 60_000
    assert "skew=true" in get_executed_plan(ratings)
