"""Materialize intermediate tables in the cluster's shared scratch directory.

A materialized table survives executor loss and truncates the lineage. It also gives Spark accurate
size statistics, so a join broadcasts it only when it is small and can otherwise split skewed
partitions. This module only deletes directories that it created.
"""

import threading
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketloom.files import remove_owned_dir

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_releasing: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which Spark ML checkpoints to as well.

    Only a session on a single machine may leave it unset; it then gets one in its warehouse.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = (
            f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in scratch space."""
    return f"{_scope.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to scratch space and read it back in ``spark`` (default: its own session)."""
    spark = spark or frame.sparkSession
    return _write_and_reload(spark, frame, new_scratch_path(spark, "table"))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report, via Arrow so that it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Put the block's scratch tables in a temporary directory and delete it on exit."""
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        remove_owned_dir(spark, scope_dir)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the session configures it explicitly.

    By default, shuffle files remain until JVM garbage collection, so a long loop fills the disks.
    The setting is reference-counted across threads and is unset when the last block exits.
    """
    with _shuffle_cleanup_lock:
        owns_setting = (
            spark in _releasing or spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
        )
        if owns_setting:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
            _releasing[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _shuffle_cleanup_lock:
                _releasing[spark] -= 1
                if not _releasing[spark]:
                    del _releasing[spark]
                    spark.conf.unset(SHUFFLE_CLEANUP_KEY)


class Spool:
    """Rolling checkpoint for a loop in which each iteration depends only on the previous one."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame``, then delete the previous checkpoint."""
        spark = frame.sparkSession
        path = new_scratch_path(spark, "step")
        materialized_df = _write_and_reload(spark, frame, path)
        if self._folder:
            remove_owned_dir(spark, self._folder)
        self._folder = path
        return materialized_df


def _write_and_reload(spark: SparkSession, frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
