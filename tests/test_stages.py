"""Tests for stages that run separately and exchange tables through a target store or database."""

import pytest
from basketloom.plans.updates import update_tag_results
from basketloom.scratch import create_local_dataframe
from basketloom.sources.database import create_embedded_database
from basketloom.sources.results import publish_tables
from basketloom.sources.store import open_store
from basketloom.sources.tables import read_groups
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("length", [10, 300, 5_000])
def test_published_groups_preserve_user_ids_of_any_length(spark, target, length):
    groups = [("", 0), ("a ", 1), ("a", 2), ("\N{GRINNING FACE}" * length, 3)]
    store = open_store(spark, target, "clusters")
    database = create_embedded_database(spark)
    df = create_local_dataframe(spark, groups, "uid string, group_id int")
    store.replace("groups", df.select("group_id", "uid"))
    publish_tables(store, database, {"groups": "TB_USER_GROUP"})
    assert_same_rows(collect_rows(read_groups(spark, database)), groups)
