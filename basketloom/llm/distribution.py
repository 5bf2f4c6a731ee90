"""Helpers for balancing load and limiting storage: skew joins, sharding and temporary tables."""

import functools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketloom.functions.columns import hash_bucket, explode_range
from basketloom.scratch import new_scratch_path, scratch_scope

MAX_HOT_KEYS = 20_000
ROWS_PER_SALT = 128
BROADCAST_KEYS = 500_000
SHARDS_PER_TASK = 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_to_storage(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage, where it survives executor loss, and read it back.

    This truncates the lineage, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "table")
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(folder)


def stores_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``step`` to materialize its result and delete its intermediate tables.

    The step's first argument must be a DataFrame.
    """

    @functools.wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        output_path = new_scratch_path(df.sparkSession, "table")
        with scratch_scope(df.sparkSession):
            return materialize_to_storage(step(df, *args, **kwargs), output_path)

    return wrapper


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``key``, salting hot keys to spread them across tasks.

    Up to ``MAX_HOT_KEYS`` of the most frequent keys are broadcast. Their rows are salted by
    ``spread_by``, and the matching ``lookup_df`` rows are replicated for each salt. Any key beyond
    that limit has under 1 / ``MAX_HOT_KEYS`` of the rows. Pass precomputed ``counts``
    (``key, count``) to avoid counting the rows again.
    """
    counts = df.groupBy(key).count() if counts is None else counts
    n_salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(4 * get_shuffle_partitions(df))
    )
    hot_keys = F.broadcast(
        counts.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
        .select(F.col(key).alias(key), n_salts.alias("salts"))
    )
    n_salts = F.coalesce("salts", F.lit(1))
    df = df.join(hot_keys, key, "left").withColumn(
        "salt", hash_bucket(spread_by, n_salts)
    )
    lookup_df = lookup_df.join(hot_keys, key, "left").withColumn(
        "salt", explode_range(n_salts)
    )
    return (
        df.drop("salts").join(lookup_df.drop("salts"), [key, "salt"], how).drop("salt")
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the narrow table ``keys_df``, broadcasting it only if it is small."""
    keys_df = materialize_to_storage(keys_df.distinct())
    can_broadcast = keys_df.count() <= BROADCAST_KEYS
    return df.join(
        F.broadcast(keys_df) if can_broadcast else keys_df, keys_df.columns, "left_semi"
    )


def shard_count(df: DataFrame, total_size: int | None, shard_size: int) -> int:
    """Return the number of shards needed for ``total_size``, at least one per shuffle partition."""
    return max(get_shuffle_partitions(df), math.ceil((total_size or 0) / shard_size))


def group_by_shard(df: DataFrame, shards: int):
    """Group ``df`` by its integer ``shard`` column, spreading shards evenly across partitions."""
    n_partitions = min(
        shards, max(get_shuffle_partitions(df), math.ceil(shards / SHARDS_PER_TASK))
    )
    # toDF assigns fresh column ids, so that two views of the same table can be cogrouped.
    return df.toDF(*df.columns).repartitionById(n_partitions, "shard").groupBy("shard")
