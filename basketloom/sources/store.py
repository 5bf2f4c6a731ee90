"""Store job results as plain Parquet tables that are committed only once fully written.

Any Parquet reader can read ``<root>/<table>``. Overwriting that directory in place would lose the
previous result if the job failed, so jobs write to ``_staging`` and move the output into place.
The moves are first recorded in a commit plan, so the next run can finish an interrupted commit.

Replaced data from earlier runs is archived in ``_retired``, which is never read or cleaned up
automatically. The store requires a single writer and a file system that supports directory renames.
"""

import json
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketloom import files
from basketloom.scratch import new_scratch_path

STATE_FILE = "_state.json"
COMMIT_PLAN_FILE = "_publishing.json"


class TableReader:
    """Read access to the tables under ``root`` and their JSON metadata (``notes``)."""

    def __init__(
        self, spark: SparkSession, root: str, state: dict | None = None
    ) -> None:
        self.spark, self.root = spark, root
        state = state or _read_published_state(spark, root)
        self.version = state["version"]
        self.schemas = dict(state["schemas"])
        self.notes = dict(state["notes"])

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self.schemas

    def locate(self, path: str) -> str:
        """Resolve the full path of a table, or of a partition such as ``orders/day=1``."""
        return f"{self.root}/{path}"

    def read(self, name: str) -> DataFrame:
        """Read a table. The DataFrame is valid until the table is next replaced."""
        return self.read_folders(name, [self.locate(name)])

    def read_folders(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read the given directories using the table's stored schema."""
        if not self.has(name):
            raise LookupError(f"{self.root} has no table {name!r}")
        schema = StructType.fromJson(self.schemas[name])
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)


class Transaction(TableReader):
    """A view of the tables with staged changes that are invisible to other readers.

    Its DataFrames are valid only until the transaction ends.
    """

    def __init__(self, published: TableReader, folder: str) -> None:
        super().__init__(published.spark, published.root, vars(published))
        self._folder = folder
        # (staged path, target path) pairs, both relative to the root.
        self.moves: list[tuple[str, str]] = []
        self._appended: dict[str, list[str]] = {}

    def locate(self, path: str) -> str:
        for staged, target in reversed(self.moves):
            if f"{path}/".startswith(f"{target}/"):
                return f"{self.root}/{staged}{path.removeprefix(target)}"
        return super().locate(path)

    def read(self, name: str) -> DataFrame:
        paths = [self.locate(name), *self._appended.get(name, [])]
        return reduce(
            DataFrame.union, (self.read_folders(name, [path]) for path in paths)
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the staged data."""
        self.moves.append((self._stage(name, df, partition_by), name))
        self._appended.pop(name, None)
        return self.read(name)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_column: str
    ) -> None:
        """Overwrite only the partitions present in ``df``.

        To read them before the commit, resolve each partition's path with ``locate``.
        """
        staged = self._stage(name, df, [partition_column])
        staged_files = files.list_parquet_files(self.spark, self.locate(staged))
        partitions = {path.split("/")[0] for path in staged_files}
        self.moves += [
            (f"{staged}/{partition}", f"{name}/{partition}") for partition in partitions
        ]

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append ``df`` to the table, creating the table if it does not exist."""
        if not self.has(name):
            self.replace(name, df, partition_by)
            return
        staged = self._stage(name, df, partition_by)
        staged_files = files.list_parquet_files(self.spark, self.locate(staged))
        self.moves += [(f"{staged}/{path}", f"{name}/{path}") for path in staged_files]
        self._appended.setdefault(name, []).append(self.locate(staged))

    def _stage(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> str:
        staged = f"{self._folder}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(*partition_by).parquet(f"{self.root}/{staged}")
        self.schemas[name] = df.schema.jsonValue()
        return staged


class TableStore(TableReader):
    """Read-write access to a job's tables."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        if files.exists(spark, f"{root}/{COMMIT_PLAN_FILE}"):
            _apply_commit_plan(
                spark,
                root,
                json.loads(files.read_text(spark, f"{root}/{COMMIT_PLAN_FILE}")),
            )
        super().__init__(spark, root)
        self._published_here: set[str] = set()
        self._lock = threading.Lock()

    @contextmanager
    def draft(self) -> Iterator[Transaction]:
        """Open a transaction that commits tables and metadata together, or rolls back on error."""
        folder = f"_staging/{uuid.uuid4().hex}"
        with self._lock:
            txn = Transaction(self, folder)
            schemas = self.schemas
            notes = self.notes
        try:
            yield txn
        except Exception:
            files.remove_owned_dir(self.spark, f"{self.root}/{folder}")
            raise
        changes = _changed_entries(schemas, txn.schemas), _changed_entries(
            notes, txn.notes
        )
        self._publish(folder, txn.moves, *changes)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table and return the committed data."""
        with self.draft() as txn:
            txn.replace(name, df, partition_by)
        return self.read(name)

    def note(self, **notes: Any) -> None:
        """Commit a metadata-only update."""
        with self.draft() as txn:
            txn.notes.update(notes)

    def _publish(
        self, folder: str, moves: list[tuple], schemas: dict, notes: dict
    ) -> None:
        spark, root = self.spark, self.root
        with self._lock:
            if _read_published_state(spark, root)["version"] != self.version:
                raise FileExistsError(f"{root} was changed by another writer")
            version, schemas, notes = (
                self.version + 1,
                self.schemas | schemas,
                self.notes | notes,
            )
            state = {"version": version, "schemas": schemas, "notes": notes}
            files.create_text_file(
                spark, f"{root}/{folder}/{STATE_FILE}", json.dumps(state)
            )

            # Replaced data from this run is deleted with the staging directory instead of being
            # archived, so streaming jobs do not accumulate old versions.
            plan = {"folder": folder, "steps": []}
            for step, (staged, target) in enumerate(
                [*moves, (f"{folder}/{STATE_FILE}", STATE_FILE)]
            ):
                from_this_run = not self._published_here.isdisjoint(
                    [target, target.split("/")[0]]
                )
                backup_dir = (
                    f"{folder}/old"
                    if from_this_run
                    else f"_retired/{self.version:010d}"
                )
                plan["steps"].append([staged, target, f"{backup_dir}/{step}/{target}"])
            files.create_text_file(
                spark, f"{root}/{COMMIT_PLAN_FILE}", json.dumps(plan)
            )
            _apply_commit_plan(spark, root, plan)
            files.remove_owned_dir(spark, f"{root}/{folder}")
            self._published_here |= {
                f for _, f, _ in plan["steps"] if not f.endswith(".parquet")
            }
            self.version, self.schemas, self.notes = version, schemas, notes


def open_store(spark: SparkSession, target: str | None, job: str) -> TableStore:
    """Open the job's store under ``target``, or a new scratch store if no target is given."""
    return TableStore(
        spark, _store_root(target, job) if target else new_scratch_path(spark, job)
    )


def open_store_read_only(spark: SparkSession, target: str, job: str) -> TableReader:
    """Open a read-only view of the job's store that can be used concurrently with the writer."""
    return TableReader(spark, _store_root(target, job))


@contextmanager
def resumable_run(
    store: TableStore, identity: dict, **first_notes: Any
) -> Iterator[None]:
    """Resume an interrupted run with the same ``identity``, or start one with ``first_notes``.

    The identity must cover both the input and the settings. The run is marked complete when the
    block exits without an error.
    """
    run_key = json.dumps(identity, sort_keys=True)
    if store.notes.get("unfinished_run") != run_key:
        store.note(
            **(dict.fromkeys(store.notes) | first_notes | {"unfinished_run": run_key})
        )
    yield
    store.note(unfinished_run=None)


def _apply_commit_plan(spark: SparkSession, root: str, plan: dict) -> None:
    """Apply the plan's remaining moves. A step is complete if its staged path no longer exists."""
    for step in plan["steps"]:
        staged, target, backup = (f"{root}/{path}" for path in step)
        if files.exists(spark, staged):
            if files.exists(spark, target):
                files.move(spark, target, backup)
            files.move(spark, staged, target)
    files.move(
        spark,
        f"{root}/{COMMIT_PLAN_FILE}",
        f"{root}/{plan['folder']}/{COMMIT_PLAN_FILE}",
    )


def _read_published_state(spark: SparkSession, root: str) -> dict:
    if files.exists(spark, f"{root}/{STATE_FILE}"):
        return json.loads(files.read_text(spark, f"{root}/{STATE_FILE}"))
    return {"version": 0, "schemas": {}, "notes": {}}


def _store_root(target: str, job: str) -> str:
    return f"{str(target).rstrip('/')}/{job}"


def _changed_entries(before: dict, after: dict) -> dict:
    return {
        key: value
        for key, value in after.items()
        if key not in before or before[key] != value
    }
