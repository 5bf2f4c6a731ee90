"""Input table schemas and readers for Parquet directories and databases."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.files import exists, is_file
from basketloom.scratch import materialize
from basketloom.session import enable_skew_join_optimization
from basketloom.sources.database import Database, scan_table
from basketloom.sources.store import open_store_read_only

Source = str | Database

# Name of the store table where a load job writes an input table for downstream jobs.
LOADED_TABLE = "rows"

# Maps each declared type to the source types that can be cast to it losslessly.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required source column is missing or has an incompatible type."""


@dataclass(frozen=True)
class InputTable:
    """The name and required schema of an input table."""

    name: str
    schema: str

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type."""
        return dict(column.split() for column in self.schema.split(","))


ORDERS = InputTable("tb_order", "uid string, pid string, order_count int")
USER_TAGS = InputTable("tb_user_tag", "uid string, tag string")
SEGMENTS = InputTable("tb_user_segment", "uid string, group_id bigint")
PUBLISHED_GROUPS = InputTable("tb_user_group", "uid string, group bigint")
PRODUCTS = InputTable("tb_product", "pid string, category string, on_sale boolean")
ORDER_LINES = InputTable(
    "tb_order_text", "line_id bigint, file_name string, raw_line string"
)
ORDER_FEED = InputTable(
    "tb_order_feed",
    "event_id bigint, uid string, pid string, order_count int, "
    "ordered_at timestamp_ntz, logged_at timestamp_ntz",
)
TAG_CHANGES = InputTable(
    "tb_tag_change",
    "change_id bigint, uid string, tag string, removed boolean, changed_at timestamp_ntz",
)
REQUESTS = InputTable(
    "tb_request",
    "request_id bigint, uid string, pid string, requested_at timestamp_ntz",
)


def read_table(spark: SparkSession, source: Source, table: InputTable) -> DataFrame:
    """Read ``table`` with its declared schema, raising ``SchemaError`` on a mismatch.

    For a directory source, read ``<name>.parquet`` or fall back to a load job's output there.
    A database table is materialized to scratch storage so that it is scanned only once.
    """
    enable_skew_join_optimization(spark)
    if isinstance(source, Database):
        return materialize(scan_database(spark, source, table))
    path = _table_path(source, table)
    if not exists(spark, path) and (
        store := open_store_read_only(spark, source, table.name)
    ).has(LOADED_TABLE):
        return store.read(LOADED_TABLE)
    check_schema(spark.read.parquet(path), table)
    return spark.read.schema(table.schema).parquet(path)


def scan_database(
    spark: SparkSession, database: Database, table: InputTable
) -> DataFrame:
    """Read ``table`` directly from the database and cast it to its declared schema."""
    string_columns = [
        name.upper() for name, dtype in table.types.items() if dtype == "string"
    ]
    df = scan_table(spark, database, table.name.upper(), spread_by=string_columns)
    check_schema(df, table)
    df = df.toDF(*(name.lower() for name in df.columns))
    return df.select(
        [F.col(name).cast(dtype).alias(name) for name, dtype in table.types.items()]
    )


def read_stream(
    spark: SparkSession,
    source: Source,
    table: InputTable,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``table`` as a stream of existing and newly arriving Parquet files."""
    enable_skew_join_optimization(spark)
    if isinstance(source, Database):
        raise ValueError(
            f"{table.name} can be streamed from a folder, but not from a database"
        )
    path = _table_path(source, table)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = re.sub(r"\.parquet$", "{.parquet}", path)
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def check_schema(df: DataFrame, table: InputTable) -> None:
    """Validate that ``df`` has ``table``'s columns (case-insensitive) with compatible types."""
    actual = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = []
    for name, dtype in table.types.items():
        if name not in actual:
            errors.append(f"{name} is missing")
        elif actual[name] != dtype and actual[name] not in _COMPATIBLE_TYPES.get(
            dtype, ()
        ):
            errors.append(f"{name} is {actual[name]} instead of {dtype}")
    if errors:
        raise SchemaError(f"{table.name}: {', '.join(errors)}")


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent hash identifying the input of a resumed run or saved model."""
    count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38)"))
    ).first()
    return f"{count}:{hash_sum}"


def filter_valid_orders(df: DataFrame) -> DataFrame:
    """Drop orders with a null ID. A null quantity becomes 0 and still counts as a purchase."""
    return drop_null_ids(df).fillna(0, subset=["order_count"])


def filter_valid_tags(df: DataFrame) -> DataFrame:
    """Drop tag rows or tag changes with a null ``uid`` or ``tag``."""
    return df.filter(F.col("uid").isNotNull() & F.col("tag").isNotNull())


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``uid`` or ``pid``."""
    return df.filter(F.col("uid").isNotNull() & F.col("pid").isNotNull())


def find_incomplete_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return rows with a null ``required`` column, plus a ``reason`` like ``null uid and pid``."""
    missing = F.concat_ws(
        " and ", *(F.when(F.col(name).isNull(), name) for name in required)
    )
    return df.filter(missing != "").withColumn(
        "reason", F.concat(F.lit("null "), missing)
    )


def read_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Read valid orders as ``uid, pid, order_count``, keeping duplicates."""
    return filter_valid_orders(read_table(spark, source, ORDERS))


def read_user_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Read valid user tags as ``uid, tag``, keeping duplicates."""
    return filter_valid_tags(read_table(spark, source, USER_TAGS))


def read_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Read a clustering job's ``uid, group_id`` output from a Parquet directory or a database."""
    if isinstance(source, Database):
        return read_table(spark, source, PUBLISHED_GROUPS).toDF(*SEGMENTS.types)
    check_schema(spark.read.parquet(source), SEGMENTS)
    return spark.read.schema(SEGMENTS.schema).parquet(source)


def read_events(spark: SparkSession, source: Source) -> DataFrame:
    """Read valid, deduplicated order feed events as ``event_id, uid, pid, order_count``."""
    feed = filter_valid_orders(read_table(spark, source, ORDER_FEED))
    return feed.select("event_id", "uid", "pid", "order_count").distinct()


def read_product_views(spark: SparkSession, source: Source) -> DataFrame:
    """Read product views by signed-in users as ``request_id, uid, pid``."""
    return drop_null_ids(read_table(spark, source, REQUESTS)).select(
        "request_id", "uid", "pid"
    )


def _table_path(base_dir: str, table: InputTable) -> str:
    return f"{str(base_dir).rstrip('/')}/{table.name}.parquet"
