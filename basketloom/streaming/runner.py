"""Run streaming queries with exactly-once writes to a table store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.files import exists
from basketloom.scratch import materialize, scratch_scope
from basketloom.sources.keyed import KeyedTable
from basketloom.sources.store import Transaction, TableStore
from basketloom.sources.tables import InputTable, Source, read_stream

BatchFunction = Callable[[Transaction, DataFrame], None]


@dataclass(frozen=True)
class TriggerConfig:
    """Streaming trigger settings. By default, process all available files in one batch and stop.

    With an ``interval`` such as ``"1 minute"``, the query polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, source: Source, table: InputTable) -> DataFrame:
        """Read ``table`` as a stream with the configured ``files_per_batch`` limit."""
        return read_stream(spark, source, table, self.files_per_batch)


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream: DataFrame, store: TableStore, batch_fn: BatchFunction, pace: TriggerConfig
) -> None:
    """Run ``batch_fn`` in a transaction on ``store`` for each micro-batch of ``stream``.

    The batch ID is committed with the batch's changes under the ``batch`` metadata key. This makes
    writes idempotent: a committed batch that Spark replays after a restart is skipped.
    """
    spark = store.spark
    checkpoint_dir = f"{store.root}/_stream"
    if store.notes.get("batch", -1) >= 0 and not exists(spark, checkpoint_dir):
        # Without the checkpoint, batch IDs would reset and new batches would be skipped as replays.
        raise FileNotFoundError(
            f"{checkpoint_dir} is missing; restore it, or start with a new target"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.notes.get("batch", -1):
            with scratch_scope(spark), store.draft() as pending:
                pending.notes["batch"] = batch_id
                batch_fn(pending, materialize(batch_df, spark))

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if "batch" not in store.notes:
        # No files have arrived yet. Process an empty batch so the output tables exist for readers.
        with store.draft() as pending:
            pending.notes["batch"] = -1
            batch_fn(pending, spark.createDataFrame([], stream.schema))


def next_revision(pending: Transaction, table: KeyedTable) -> Column:
    """Increment the revision counter for ``table`` and return it as a ``revision`` column."""
    revision_key = f"{table.name}_revision"
    pending.notes[revision_key] = pending.notes.get(revision_key, 0) + 1
    return F.lit(pending.notes[revision_key]).cast("bigint").alias("revision")
