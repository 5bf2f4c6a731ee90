"""Helpers for building test input tables and comparing results."""

import math
import time
from collections import defaultdict
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from basketloom.scratch import create_local_dataframe
from basketloom.sources import tables

INPUT_TABLES = {
    "orders": tables.ORDERS,
    "user_tags": tables.USER_TAGS,
    "segments": tables.SEGMENTS,
    "products": tables.PRODUCTS,
    "order_lines": tables.ORDER_LINES,
    "order_feed": tables.ORDER_FEED,
    "tag_changes": tables.TAG_CHANGES,
    "requests": tables.REQUESTS,
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Stop(Exception):
    """Simulated failure that interrupts a running job."""


def write_shop(folder, **rows_by_table) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in INPUT_TABLES:
        add_file(folder, name, rows_by_table.get(name, []))
    return str(folder)


def add_file(folder, table_name, rows) -> None:
    """Atomically add a Parquet file to an input table, so streams never read a partial file."""
    table = INPUT_TABLES[table_name]
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in table.types.items()}
    )
    path = Path(folder) / f"{table.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path / ".draft")
    (path / ".draft").rename(path / f"{time.time_ns()}.parquet")


def make_orders_df(spark, rows):
    return create_local_dataframe(spark, rows, tables.ORDERS.schema)


def run_sql(shop, sql) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES.values():
            path = Path(shop) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table.name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def collect_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as plain tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_vectors(df) -> dict[str, np.ndarray]:
    return {key: np.array(features) for key, features in collect_rows(df)}


def collect_ranked_lists(df) -> dict[str, list[tuple]]:
    """Group ``(key, rank, ...)`` rows into lists by key, asserting consecutive ranks from 1."""
    ranked_lists = defaultdict(list)
    for key, rank, *entry in sorted(collect_rows(df), key=lambda row: row[:2]):
        ranked_lists[key].append(tuple(entry))
        assert rank == len(ranked_lists[key]), f"{key!r} has place {rank} out of turn"
    return dict(ranked_lists)


def assert_same_rows(actual, expected, label="") -> None:
    """Assert that two lists of rows match, ignoring order, with a float tolerance of 1e-9."""

    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    def values_match(a, b):
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row} {label}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)} {label}"


def assert_matches_sql(df, shop, sql) -> None:
    expected = run_sql(shop, sql)
    columns = df.schema.names
    assert columns == expected.column_names, f"{columns} != {expected.column_names}"
    assert_same_rows(collect_rows(df), collect_rows(expected), f"on {shop}")


def assert_output_contract(job, df, rows=None) -> None:
    """Check a job's output schema and key uniqueness. Pass ``rows`` to avoid collecting again."""
    lines = (Path(__file__).parent / "shapes.txt").read_text().splitlines()[1:]
    schemas = dict(line.split(" = ") for line in lines)
    columns = [column.split() for column in schemas[job.__name__].split(", ")]
    assert df.dtypes == [
        (name.lstrip("*"), dtype) for name, dtype in columns
    ], job.__name__
    if key_columns := [name[1:] for name, _ in columns if name.startswith("*")]:
        keys = collect_rows((df if rows is None else rows).select(key_columns))
        assert len(set(keys)) == len(keys), f"{job.__name__} repeats a key"


@contextmanager
def session_settings(spark, settings):
    """Temporarily apply Spark ``settings``, which the test session must not already set."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def fail_on_call(monkeypatch, owner, name, call=1) -> list:
    """Patch ``owner.name`` to raise ``Stop`` on call number ``call``; return the call log."""
    original, calls = getattr(owner, name), []

    def wrapper(*args, **settings):
        calls.append(args)
        if len(calls) == call:
            raise Stop(name)
        return original(*args, **settings)

    monkeypatch.setattr(owner, name, wrapper)
    return calls


def shuffle_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file a local session has on disk."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for folder in disk_manager.localDirsString():
        for path in Path(folder).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes
