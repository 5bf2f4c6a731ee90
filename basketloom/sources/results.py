"""Store recommendations partitioned for user and product lookups, and publish them over JDBC."""

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.functions.columns import hash_bucket, utf16_length
from basketloom.parallel import run_concurrently
from basketloom.scratch import materialize
from basketloom.sources.database import Database, replace_table
from basketloom.sources.store import Transaction, TableReader, TableStore

RECOMMENDATIONS = "recommendations"
ID_COLUMNS = ("uid", "pid")
MAX_ID_LENGTH = 200
# The widest VARCHAR that all common databases accept.
MAX_VARCHAR = 4_000
MIN_BUCKETS = 16
ROWS_PER_BUCKET = 10_000_000


def write_recommendations(
    pending: Transaction, recommendations: DataFrame
) -> DataFrame:
    """Overwrite the result table, preserving row order, and its user and product lookup tables."""
    staged_df = pending.replace(
        RECOMMENDATIONS, recommendations.select("uid", "pid", "score")
    )
    buckets = max(MIN_BUCKETS, math.ceil(staged_df.count() / ROWS_PER_BUCKET))
    tasks = (
        partial(write_lookup_layout, pending, staged_df, key, buckets)
        for key in ID_COLUMNS
    )
    run_concurrently(pending.spark, *tasks)
    return staged_df


def write_lookup_layout(
    pending: Transaction, rows: DataFrame, key: str, buckets: int
) -> None:
    """Write ``rows`` hash-partitioned and sorted by ``key`` so a lookup reads few row groups.

    Rebalancing splits a skewed partition across tasks, e.g. for a product recommended to all users.
    """
    bucketed_df = (
        rows.withColumn("bucket", hash_bucket(key, buckets))
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", key)
    )
    pending.replace(f"by_{key}", bucketed_df, partition_by=["bucket"])
    pending.notes[f"{key}_buckets"] = buckets


def fetch_one(tables: TableReader, key: str, value: str) -> DataFrame:
    """Look up the stored recommendations for one ``uid`` or ``pid``, reading a single bucket."""
    bucket = hash_bucket(F.lit(value), tables.notes[f"{key}_buckets"])
    rows = tables.read(f"by_{key}")
    return rows.filter((F.col("bucket") == bucket) & (F.col(key) == value)).drop(
        "bucket"
    )


def fetch_many(tables: TableReader, key: str, values: DataFrame) -> DataFrame:
    """Look up the stored recommendations for each ``key`` in ``values``, with partition pruning."""
    lookup_keys = materialize(values.select(key).distinct())
    buckets = (
        lookup_keys.select(hash_bucket(key, tables.notes[f"{key}_buckets"]))
        .distinct()
        .collect()
    )
    rows = tables.read(f"by_{key}").filter(
        F.col("bucket").isin([row[0] for row in buckets])
    )
    return rows.drop("bucket").join(lookup_keys, key, "left_semi")


def publish_tables(
    store: TableStore, database: Database, table_mapping: Mapping[str, str]
) -> None:
    """Copy stored tables to the database tables given by ``table_mapping``.

    Column names are uppercased, and ``group_id`` becomes ``GROUP``. Recommendation IDs are written
    as indexed ``VARCHAR(200)``; rows with a longer ID are quarantined in
    ``recommendations_unpublished`` rather than truncated. Other tables keep every row, since jobs
    may read them back, and use a wider, unindexed ID column if needed.
    """
    for name, database_table in table_mapping.items():
        rows = store.read(name)
        widths = {
            column: MAX_ID_LENGTH for column in ID_COLUMNS if column in rows.columns
        }
        if name == RECOMMENDATIONS:
            has_valid_id_length = (
                F.greatest(*map(utf16_length, ID_COLUMNS)) <= MAX_ID_LENGTH
            )
            store.replace(f"{name}_unpublished", rows.filter(~has_valid_id_length))
            rows = rows.filter(has_valid_id_length)
        else:
            widths = {
                column: max(MAX_ID_LENGTH, _max_byte_length(rows, column))
                for column in widths
            }
        rows = rows.withColumnRenamed("group_id", "group")
        replace_table(
            rows.toDF(*(column.upper() for column in rows.columns)),
            database,
            database_table,
            {
                column.upper(): f"VARCHAR({n})"
                for column, n in widths.items()
                if n <= MAX_VARCHAR
            },
            indexes=[
                column.upper() for column, n in widths.items() if n == MAX_ID_LENGTH
            ],
        )


def _max_byte_length(rows: DataFrame, column: str) -> int:
    return rows.agg(F.max(F.octet_length(column))).first()[0] or 0
