"""Tables with one row per key, hash-partitioned so upserts rewrite only the affected buckets."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from basketloom.files import exists
from basketloom.functions.columns import hash_bucket
from basketloom.scratch import materialize
from basketloom.sources.store import Transaction, TableReader

ROWS_PER_BUCKET = 2_000_000


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table partitioned by ``bucket``, a hash of the ``spread_by`` column.

    ``merge`` combines existing and new rows into one per key. The table starts as a single bucket.
    If an upsert finds the buckets oversized, it rebuckets the table with capacity for 2x growth.
    """

    name: str
    spread_by: str
    merge: Callable[[DataFrame], DataFrame]

    def read(self, tables: TableReader, only: DataFrame | None = None) -> DataFrame:
        """Read the table. If ``only`` is given, prune to its buckets and semi-join against it."""
        df, _ = self._buckets_of(tables, only)
        return df if only is None else df.join(only, only.columns, "left_semi")

    def replace(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``."""
        txn.notes[f"{self.name}_buckets"] = 1
        return txn.replace(self.name, df)

    def upsert(self, txn: Transaction, updates: DataFrame) -> None:
        """Upsert ``updates``, which must have at most one row per key."""
        if not txn.has(self.name):
            self.replace(txn, updates)
            return
        buckets = txn.notes[f"{self.name}_buckets"]
        if buckets > 1:
            updates = materialize(updates)
        existing_rows, num_affected_buckets = self._buckets_of(txn, updates)
        if existing_rows.count() > ROWS_PER_BUCKET * num_affected_buckets:
            all_rows = self.read(txn)
            required_buckets = math.ceil(all_rows.count() / ROWS_PER_BUCKET)
            if required_buckets > buckets:
                merged = self._laid_out(
                    all_rows.unionByName(updates), 2 * required_buckets
                )
                txn.replace(self.name, merged, ["bucket"])
                txn.notes[f"{self.name}_buckets"] = 2 * required_buckets
                return
        if buckets == 1:
            txn.replace(self.name, self.merge(existing_rows.unionByName(updates)))
        else:
            merged = self._laid_out(existing_rows.unionByName(updates), buckets)
            txn.replace_partitions(self.name, merged, "bucket")

    def _laid_out(self, df: DataFrame, buckets: int) -> DataFrame:
        merged = self.merge(df).withColumn(
            "bucket", hash_bucket(self.spread_by, buckets)
        )
        return merged.hint("rebalance", "bucket")

    def _buckets_of(
        self, tables: TableReader, keys: DataFrame | None
    ) -> tuple[DataFrame, int]:
        """Read the buckets that ``keys`` hash to (all if None); return rows and bucket count."""
        bucket_ids = range(tables.notes[f"{self.name}_buckets"])
        if len(bucket_ids) == 1:
            return tables.read(self.name), 1
        if keys is not None:
            affected_buckets = keys.select(
                hash_bucket(self.spread_by, len(bucket_ids))
            ).distinct()
            bucket_ids = [bucket_id for (bucket_id,) in affected_buckets.collect()]
        paths = [
            tables.locate(f"{self.name}/bucket={bucket_id}") for bucket_id in bucket_ids
        ]
        existing_paths = [path for path in paths if exists(tables.spark, path)]
        return tables.read_folders(self.name, existing_paths).drop("bucket"), len(paths)
