"""JDBC utilities: partitioned reads without a primary key, and safe table replacement."""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

MAX_LOAD_ATTEMPTS = 3
_TABLE_NAME = re.compile(r"([A-Za-z_]\w*\.)?[A-Za-z_]\w*", re.ASCII)
_ID_CHARACTERS = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASHED_CHARACTERS = 3
_HASH_PRIME = 10_007


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    ``tables`` maps logical table names to physical ones: ``{"TB_ORDER": "SALES.PURCHASES"}``.

    ``predicates`` partitions a table read with WHERE clauses that can use an index, such as
    ``{"TB_ORDER": ["UID < 'm' OR UID IS NULL", "UID >= 'm'"]}``. Each row must match exactly one.
    """

    url: str = field(repr=False)
    driver: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    tables: Mapping[str, str] = field(default_factory=dict)
    predicates: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def properties(self) -> dict[str, str]:
        """The JDBC connection properties that are set."""
        settings = {"driver": self.driver, "user": self.user, "password": self.password}
        return {name: value for name, value in settings.items() if value is not None}

    def table_name(self, logical_name: str) -> str:
        """Resolve the physical table name and validate that it is safe to interpolate into SQL."""
        name = self.tables.get(logical_name, logical_name)
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"{name!r} is not a plain table name")
        return name


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database for test runs, visible only to this process."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            "executors cannot reach an embedded database; supply a shared one"
        )
    name = f"basketloom_{uuid.uuid4().hex}"
    return Database(
        f"jdbc:derby:memory:{name};create=true", "org.apache.derby.jdbc.EmbeddedDriver"
    )


def scan_table(
    spark: SparkSession, database: Database, table: str, spread_by: Sequence[str]
) -> DataFrame:
    """Read a table in parallel using its ``predicates``, falling back to hash partitioning.

    Hashing the ``spread_by`` string columns needs no key but cannot use an index, so each partition
    runs a full table scan. If ``spread_by`` is empty, the fallback is a single partition.
    """
    default_predicates = (
        build_partition_predicates(spread_by, database.connections)
        if spread_by
        else ["1 = 1"]
    )
    return spark.read.jdbc(
        database.url,
        database.table_name(table),
        predicates=list(database.predicates.get(table, default_predicates)),
        properties={
            **database.properties,
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
        },
    )


def build_partition_predicates(
    columns: Sequence[str], num_partitions: int
) -> list[str]:
    """Build WHERE clauses so that each row matches exactly one, regardless of nulls or collation.

    The clauses hash the trailing characters of all ``columns``, which also distributes a hot user
    or product across partitions. They use JDBC escape syntax for portability between databases.
    """
    char_codes = [
        _char_code_sql(column, offset)
        for column in columns
        for offset in range(_HASHED_CHARACTERS)
    ]
    hash_expr = " + ".join(
        f"{pow(67, i, _HASH_PRIME)} * ({code})" for i, code in enumerate(char_codes)
    )
    partition_expr = (
        f"{{fn MOD({{fn MOD({hash_expr}, {_HASH_PRIME})}}, {num_partitions})}}"
    )
    return [
        f"{partition_expr} = {partition_id}" for partition_id in range(num_partitions)
    ]


def count_rows(spark: SparkSession, database: Database, table: str) -> int:
    """Return the table's row count, computed in the database."""
    with _transaction(spark, database) as statement:
        result = statement.executeQuery(
            f"SELECT COUNT(*) FROM {database.table_name(table)}"
        )
        result.next()
        return result.getLong(1)


def replace_table(
    df: DataFrame,
    database: Database,
    table: str,
    column_types: Mapping[str, str] | None = None,
    indexes: Sequence[str] = (),
) -> None:
    """Load ``df`` into a staging table, index it, and swap it in for ``table``.

    Readers see the old table until the new one is complete. The old table is renamed to a backup
    and dropped last, so a failed swap can be rolled back even if the database auto-commits DDL.
    """
    spark = df.sparkSession
    target = database.table_name(table)
    staging = f"{target}_{uuid.uuid4().hex[:8].upper()}"
    backup = f"{staging}_OLD"
    try:
        _load_staging_with_retry(df, database, staging, column_types or {})
        with _transaction(spark, database) as statement:
            for column in indexes:
                index_name = f"{_unqualified_name(staging)}_{column}_IDX"
                quoted_column = _quote_identifier(statement, column)
                statement.execute(
                    f"CREATE INDEX {index_name} ON {staging} ({quoted_column})"
                )
            if _table_exists(statement, target):
                statement.execute(_rename_statement(database, target, backup))
            statement.execute(_rename_statement(database, staging, target))
    except Exception:
        with _transaction(spark, database) as statement:
            if _table_exists(statement, backup) and not _table_exists(
                statement, target
            ):
                statement.execute(_rename_statement(database, backup, target))
            _drop_if_exists(statement, staging)
        raise
    with _transaction(spark, database) as statement:
        _drop_if_exists(statement, backup)


def _char_code_sql(column: str, offset: int) -> str:
    """Return SQL that encodes the character at ``offset`` from the end (0 = last) as an integer."""
    length = f"{{fn LENGTH({column})}}"
    character = f"CAST({{fn SUBSTRING({column}, {length} - {offset}, 1)}} AS CHAR(1))"
    position = f"{{fn LOCATE({character}, '{_ID_CHARACTERS}')}}"
    return f"CASE WHEN {length} > {offset} THEN {position} ELSE 0 END"


def _load_staging_with_retry(
    df: DataFrame, database: Database, staging: str, column_types: Mapping[str, str]
) -> None:
    """Load ``df`` into ``staging``, retrying on a row count mismatch.

    Spark reruns a task that is lost after its commit, which inserts duplicate rows.
    """
    expected_count = df.count()
    options = {"batchsize": 10_000, "numPartitions": database.connections}
    if column_types:
        column_defs = (
            f"{column} {sql_type}" for column, sql_type in column_types.items()
        )
        options["createTableColumnTypes"] = ", ".join(column_defs)
    for _ in range(MAX_LOAD_ATTEMPTS):
        df.write.options(**options).jdbc(
            database.url, staging, "overwrite", database.properties
        )
        loaded_count = count_rows(df.sparkSession, database, staging)
        if loaded_count == expected_count:
            return
        log.warning(
            "%s holds %d rows instead of %d", staging, loaded_count, expected_count
        )
    raise RuntimeError(f"could not load exactly {expected_count} rows into {staging}")


@contextmanager
def _transaction(spark: SparkSession, database: Database) -> Iterator:
    """Yield a JDBC statement, committing on success and rolling back on error."""
    manager = spark._jvm.java.sql.DriverManager
    connection = manager.getConnection(database.url, database.user, database.password)
    try:
        connection.setAutoCommit(False)
        yield connection.createStatement()
        connection.commit()
    finally:
        connection.rollback()
        connection.close()


def _drop_if_exists(statement, name: str) -> None:
    if _table_exists(statement, name):
        statement.execute(f"DROP TABLE {name}")


def _table_exists(statement, name: str) -> bool:
    metadata = statement.getConnection().getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    stored_name = (
        stored_name.lower() if metadata.storesLowerCaseIdentifiers() else stored_name
    )
    schema, _, table = stored_name.rpartition(".")
    schema = schema or statement.getConnection().getSchema()
    matches = metadata.getTables(None, schema, table, None)
    found = False
    while matches.next():
        found |= matches.getString("TABLE_NAME") == table
    return found


def _rename_statement(database: Database, old_name: str, new_name: str) -> str:
    if database.url.startswith(("jdbc:derby:", "jdbc:db2:")):
        return f"RENAME TABLE {old_name} TO {_unqualified_name(new_name)}"
    return f"ALTER TABLE {old_name} RENAME TO {_unqualified_name(new_name)}"


def _quote_identifier(statement, column: str) -> str:
    quote = statement.getConnection().getMetaData().getIdentifierQuoteString()
    return f"{quote}{column}{quote}"


def _unqualified_name(name: str) -> str:
    return name.rpartition(".")[2]
