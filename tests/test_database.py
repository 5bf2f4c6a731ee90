"""Tests for JDBC reads and writes against an embedded Derby database."""

from contextlib import contextmanager
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from basketloom.sources import database as jdbc
from basketloom.sources.database import (
    Database,
    create_embedded_database,
    replace_table,
    scan_table,
)
from basketloom.sources.tables import ORDERS, read_table
from tests.odd_shop import make_edge_case_tables
from tests.support import (
    Stop,
    assert_same_rows,
    make_orders_df,
    collect_rows,
    fail_on_call,
)


def populate_database(spark, shop, table="TB_ORDER"):
    database = create_embedded_database(spark)
    orders_df = read_table(spark, shop, ORDERS).toDF("UID", "PID", "ORDER_COUNT")
    replace_table(orders_df, database, table)
    return replace(database, tables={"TB_ORDER": table})


def query(spark, database, sql):
    return spark.read.jdbc(
        database.url, f"({sql}) AS result", properties=database.properties
    )


def test_read_partitions_are_balanced(spark, medium_shop):
    df = scan_table(
        spark, populate_database(spark, medium_shop), "TB_ORDER", ["UID", "PID"]
    )
    partition_sizes = [
        count for _, count in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.3 * min(
        partition_sizes
    )


def test_failed_load_keeps_existing_table_and_drops_staging_table(spark):
    database = create_embedded_database(spark)
    column_types = {"uid": "VARCHAR(3)"}
    replace_table(make_orders_df(spark, [("old", "p", 1)]), database, "T", column_types)
    with pytest.raises(Py4JJavaError, match="truncation"):
        replace_table(
            make_orders_df(spark, [("too long", "p", 1)]), database, "T", column_types
        )
    assert collect_rows(query(spark, database, "SELECT * FROM T")) == [("old", "p", 1)]
    assert (
        query(
            spark, database, "SELECT * FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'"
        ).count()
        == 1
    )


def test_failed_swap_is_reverted_under_autocommit(spark, monkeypatch):
    database = create_embedded_database(spark)
    transaction = jdbc._transaction
    replace_table(make_orders_df(spark, [("old", "p", 1)]), database, "T")

    @contextmanager
    def autocommit_transaction(*args):
        with transaction(*args) as statement:
            statement.getConnection().setAutoCommit(True)
            yield statement

    monkeypatch.setattr(jdbc, "_transaction", autocommit_transaction)
    fail_on_call(monkeypatch, jdbc, "_rename_statement", call=2)
    with pytest.raises(Stop):
        replace_table(make_orders_df(spark, [("new", "p", 1)]), database, "T")
    assert collect_rows(query(spark, database, "SELECT * FROM T")) == [("old", "p", 1)]
    assert (
        query(
            spark, database, "SELECT * FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'"
        ).count()
        == 1
    )


def test_read_is_partitioned_by_custom_predicates(spark, odd_shop):
    predicates = ["ORDER_COUNT < 2 OR ORDER_COUNT IS NULL", "ORDER_COUNT >= 2"]
    database = replace(
        populate_database(spark, odd_shop), predicates={"TB_ORDER": predicates}
    )
    df = scan_table(spark, database, "TB_ORDER", ["UID"])
    assert df.select(F.spark_partition_id()).distinct().count() == 2
    assert_same_rows(collect_rows(df), make_edge_case_tables()["orders"])


def test_load_with_duplicated_rows_is_retried(spark, monkeypatch):
    row_counts = [2, 1]
    monkeypatch.setattr(jdbc, "count_rows", lambda *_: row_counts.pop(0))
    database = create_embedded_database(spark)
    replace_table(make_orders_df(spark, [("u", "p", 1)]), database, "T")
    assert not row_counts
    assert collect_rows(query(spark, database, "SELECT * FROM T")) == [("u", "p", 1)]


def test_settings_cannot_inject_sql_or_leak_the_password():
    # The password and the SQL injection payload are dummy test values.
    database = Database(
        "jdbc:derby:x", password="not-a-secret", tables={"T": "T; DROP TABLE U"}
    )
    assert "not-a-secret" not in repr(database)
    with pytest.raises(ValueError, match="not a plain table name"):
        database.table_name("T")
