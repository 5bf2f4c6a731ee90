"""Rank and number rows without moving a large group into a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketloom.functions.columns import order_by_score_desc, rounded_sort_key
from basketloom.scratch import materialize

LIST_LENGTH = 10

Keys = Sequence[Column | str]


def top_n(df: DataFrame, partition_by: Keys, order_by: Keys, n: int) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit before the shuffle too, so a hot key costs ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def top_n_per_user(scores: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """Return each user's top ``n`` rows by ``score``, then smaller pid, ranked in ``place``."""
    return top_n(scores, ["uid"], order_by_score_desc("score", "pid"), n)


def collect_ranked_pids() -> Column:
    """Return an aggregate that collects one user's few pids into an array by descending score."""
    return F.sort_array(F.collect_list(F.struct(-rounded_sort_key("score"), "pid")))[
        "pid"
    ]


def sort_by_score(recommendations: DataFrame) -> DataFrame:
    """Sort recommendations globally by descending score."""
    return recommendations.orderBy(*order_by_score_desc("score", "uid", "pid"))


def add_row_number(
    df: DataFrame, order_by: Keys, output_col: str, first: int = 1
) -> DataFrame:
    """Add a global row number as the bigint column ``output_col``, starting at ``first``.

    ``order_by`` must leave no ties. Each task sorts and counts one range partition, and only the
    partition sizes are collected, to compute each partition's offset.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    sizes = sorted(
        partitioned.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
    )
    offsets = np.zeros(sizes[-1]["_range"] + 1 if sizes else 1, dtype=np.int64)
    for partition_id, min_row_id, size in sizes:
        offsets[partition_id] = first - min_row_id
        first += size
    row_number = F.col("_slot") + F.lit(offsets)[F.col("_range")]
    return partitioned.withColumn(output_col, row_number).drop("_range", "_slot")


def add_row_number_per_key(
    df: DataFrame, key: str, order_by: Keys, output_col: str
) -> DataFrame:
    """Like ``add_row_number``, but restart at 1 for each ``key``; a key may span many partitions."""
    numbered = add_row_number(df, [key, *order_by], output_col)
    key_offsets = materialize(
        numbered.groupBy(key).agg(F.min(output_col).alias("_start"))
    )
    row_number = F.col(output_col) - F.col("_start") + 1
    return (
        numbered.join(key_offsets, key)
        .withColumn(output_col, row_number)
        .drop("_start")
    )
