import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketloom.plans.groups import group_summary
from basketloom.plans.tags import tag_top_products
from basketloom.plans.tags_sql import TOP_PRODUCTS_BY_TAG
from tests.support import collect_rows, write_shop


def test_segment_export_is_partitioned_by_group_id(spark, tmp_path, target):
    group_summary(
        spark, write_shop(tmp_path, segments=[("a", 1), ("b", -2), ("c", 1)]), target
    )
    for group_id, members in {1: [("a",), ("c",)], -2: [("b",)]}.items():
        partition_df = spark.read.parquet(
            f"{target}/segments/members/group_id={group_id}"
        )
        assert sorted(collect_rows(partition_df)) == members
