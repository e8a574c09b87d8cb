"""JDBC access to relational databases. Executors read and write rows directly, in parallel."""

import dataclasses
import hashlib
import logging
import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager, suppress
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from crashmart.functions.names import quoted
from crashmart.operators.columns import cast_columns, conform_to_schema, project
from crashmart.operators.duplicates import fingerprint
from crashmart.operators.numbering import assign_sequential_ids
from crashmart.session import is_local_mode, get_rows_per_task
from crashmart.sources.workspace import checkpoint, scratch_folder, get_shared_folder

DATABASE_URL = "spark.crashmart.database.url"
# Internal surrogate key for tables that declare no primary key.
ROW_ID = "row_id"

_INSERT_BATCH_SIZE = 1000
_MAX_WRITE_ATTEMPTS = 3
_ALL_ROWS_PREDICATE = "1 = 1"
_BATCH_KEY = "batch_key"
# A temporary database needs no log file or disk syncs, and lock escalation would block concurrent writers.
_TEMP_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.system.durability": "test",
    "derby.locks.escalationThreshold": str(2**31 - 1),
    "derby.storage.pageCacheSize": "8000",
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Dialect:
    """Database-specific identifier quoting, integer division, Spark type mapping and hash expressions."""

    quote: str
    divided_by: str
    column_types: Mapping[str, str]
    hashes: Mapping[str, str]

    def name(self, column: str) -> str:
        return self.quote + column.replace(self.quote, 2 * self.quote) + self.quote


_NUMBER_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE PRECISION"}
# Dialects by JDBC subprotocol. Derby converts timestamps through the JVM time zone, which shifts some values,
# so they are stored as ISO strings. It has no hash function, so integer values and string lengths are used instead.
_DIALECTS = {
    "derby": _Dialect(
        '"',
        "/",
        _NUMBER_TYPES | {"string": "CLOB", "timestamp_ntz": "CLOB"},
        {"bigint": "MOD({}, 65521)", "int": "MOD({}, 65521)", "string": "LENGTH({})"},
    ),
    "mysql": _Dialect(
        "`",
        "DIV",
        _NUMBER_TYPES | {"string": "LONGTEXT", "timestamp_ntz": "DATETIME(6)"},
        dict.fromkeys(("bigint", "int", "string", "timestamp_ntz"), "CRC32({})"),
    ),
}


@dataclass(frozen=True)
class DatabaseTable:
    """A table definition: name, schema and keys.

    ``foreign_keys`` maps a column to the table whose primary key has the same name. A table without an integer
    ``primary_key`` gets an internal surrogate key, which makes writes idempotent and reads evenly partitioned.
    A table loaded ``by_batch`` has a ``batch_id`` column and an internal index on its hash.
    """

    name: str
    schema: StructType
    primary_key: str | None = None
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    by_batch: bool = False

    @property
    def key(self) -> str:
        """The declared primary key, or the internal surrogate key if there is none."""
        return self.primary_key or ROW_ID

    @property
    def stored_schema(self) -> StructType:
        """The physical schema: declared columns followed by internal columns."""
        internal = {ROW_ID: not self.primary_key, _BATCH_KEY: self.by_batch}
        return StructType(
            [
                *self.schema,
                *(StructField(name, LongType()) for name in internal if internal[name]),
            ]
        )

    @property
    def clock_columns(self) -> list[str]:
        """The ``timestamp_ntz`` columns. They are transferred as strings to avoid time zone conversion."""
        return [
            column.name
            for column in self.schema
            if isinstance(column.dataType, TimestampNTZType)
        ]


@dataclass(frozen=True)
class Database:
    """A database client configured with a JDBC URL and connection properties such as ``user`` and ``password``.

    Use a ``jdbc:mysql:`` URL for MariaDB. ``connections`` limits the number of connections per write.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def has_table(self, name: str, column: str | None = None) -> bool:
        """Return whether the table exists in the connection's current schema and has ``column``, if given."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            escaped_underscore = metadata.getSearchStringEscape() + "_"
            patterns = (
                identifier.replace("_", escaped_underscore)
                for identifier in (stored_name, column or "%")
            )
            return metadata.getColumns(
                connection.getCatalog(), connection.getSchema(), *patterns
            ).next()

    def create_if_absent(self, table: DatabaseTable) -> None:
        """Create the table with its primary and foreign keys if it does not exist."""
        if self.has_table(table.name):
            return
        quote = self._dialect.name
        types = self._dialect.column_types
        clauses = [
            f"{quote(column.name)} {types[column.dataType.simpleString()]}"
            for column in table.stored_schema
        ]
        clauses.append(f"PRIMARY KEY ({quote(table.key)})")
        for column, referenced_table in table.foreign_keys.items():
            clauses.append(
                f"FOREIGN KEY ({quote(column)}) REFERENCES {referenced_table} ({quote(column)})"
            )
        self.execute(f"CREATE TABLE {table.name} ({', '.join(clauses)})")
        if table.by_batch:
            self.execute(
                f"CREATE INDEX {table.name}_batches ON {table.name} ({quote(_BATCH_KEY)}, {quote(table.key)})"
            )

    def replace(self, table: DatabaseTable, df: DataFrame) -> None:
        """Overwrite the table's schema and rows. The old table is kept until a staging table is fully loaded."""
        staging_table = dataclasses.replace(
            table, name=f"{table.name}_{uuid.uuid4().hex[:8]}"
        )
        self.create_if_absent(staging_table)
        try:
            self.insert_missing(
                staging_table,
                df if table.primary_key else _with_surrogate_keys(df, table, after=0),
            )
        except Exception:
            self.execute(f"DROP TABLE {staging_table.name}")
            raise
        if self.has_table(table.name):
            self.execute(f"DROP TABLE {table.name}")
        self.execute(f"RENAME TABLE {staging_table.name} TO {table.name}")

    def replace_batch(self, table: DatabaseTable, batch_id: str, df: DataFrame) -> bool:
        """Replace one batch with ``df``, which has no keys assigned yet. Return whether the table changed.

        New rows get keys above the current maximum and are inserted before the old rows are deleted. An
        interrupted load therefore loses no data, and a retry detects the mismatch and replaces the batch again.
        """
        batch_key = int.from_bytes(
            hashlib.sha256(batch_id.encode()).digest()[:8], signed=True
        )
        batch_filter = f"{self._dialect.name(_BATCH_KEY)} = {batch_key}"
        df = df.withColumns({"batch_id": lit(batch_id), _BATCH_KEY: lit(batch_key)})
        if self.extent(table, batch_filter)[0]:
            checksum = fingerprint(
                [name for name in table.schema.names if name != table.key]
            )
            if (
                self.read(table, batch_filter).agg(checksum).first()
                == df.agg(checksum).first()
            ):
                return False
        [[max_key]] = self._query(
            f"SELECT COALESCE(MAX({self._dialect.name(table.key)}), 0) FROM {table.name}"
        )
        self.insert_missing(
            table, _with_surrogate_keys(df, table, after=max_key), among=batch_filter
        )
        self.execute(
            f"DELETE FROM {table.name} WHERE {batch_filter} AND {self._dialect.name(table.key)} <= {max_key}"
        )
        return True

    def synchronize(self, table: DatabaseTable, df: DataFrame) -> None:
        """Sync a table that has a primary key to match ``df``, modifying only the rows that differ."""
        if self.extent(table)[0]:
            stale_keys = checkpoint(
                self.read(table)
                .exceptAll(conform_to_schema(df, table.schema))
                .select(table.key)
            )
            if not stale_keys.isEmpty():
                staging_table = DatabaseTable(
                    f"stale_{uuid.uuid4().hex[:8]}", stale_keys.schema, table.key
                )
                key = self._dialect.name(table.key)
                self.replace(staging_table, stale_keys)
                try:
                    self.execute(
                        f"DELETE FROM {table.name} WHERE {key} IN (SELECT {key} FROM {staging_table.name})"
                    )
                finally:
                    self.execute(f"DROP TABLE {staging_table.name}")
        self.insert_missing(table, df)

    def insert_missing(
        self, table: DatabaseTable, df: DataFrame, among: str = _ALL_ROWS_PREDICATE
    ) -> None:
        """Insert rows whose primary key is not in the table. The ``among`` predicate must cover all possible matches.

        If an executor is lost right after committing, the task retry violates the primary key constraint and
        fails the write. The next attempt inserts only the rows that are still missing.
        """
        keys_only = DatabaseTable(
            table.name, StructType([table.stored_schema[table.key]]), table.key
        )
        for attempt in range(1, _MAX_WRITE_ATTEMPTS + 1):
            missing_df = df
            if self.extent(table, among)[0]:
                missing_df = df.join(self.read(keys_only, among), table.key, "anti")
            try:
                self._append(table, missing_df)
                return
            except (Py4JJavaError, PySparkException):
                if attempt == _MAX_WRITE_ATTEMPTS:
                    raise
                log.warning(
                    "Writing %s failed; sending the missing rows again", table.name
                )

    def read(
        self, table: DatabaseTable, condition: str = _ALL_ROWS_PREDICATE
    ) -> DataFrame:
        """Read the rows matching ``condition`` in evenly sized partitions, cast to the declared types."""
        options = {"fetchsize": str(_INSERT_BATCH_SIZE), **self.properties}
        if table.clock_columns:
            options["customSchema"] = ", ".join(
                f"{quoted(name)} STRING" for name in table.clock_columns
            )
        splits = (
            self._key_ranges(table, condition)
            if self.has_table(table.name, table.key)
            else self._buckets(table)
        )
        predicates = [
            f"{condition} AND {split}" for split in splits or [_ALL_ROWS_PREDICATE]
        ]
        df = self.spark.read.jdbc(
            self.url, table.name, predicates=predicates, properties=options
        )
        return conform_to_schema(df, table.schema)

    def extent(
        self, table: DatabaseTable, condition: str = _ALL_ROWS_PREDICATE
    ) -> tuple[int, int | None, int | None]:
        """Return the row count, minimum key and maximum key, computed in the database."""
        [key_stats] = self._extents(table, condition)
        return key_stats

    def execute(self, statement: str) -> None:
        """Run a statement that returns no rows."""
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    def _append(self, table: DatabaseTable, df: DataFrame) -> None:
        """Append with one transaction per connection. Each writes its own sorted key range to avoid page contention."""
        output_df = cast_columns(
            conform_to_schema(df, table.stored_schema), table.clock_columns, "string"
        )
        partitioned_df = output_df.repartitionByRange(
            self.connections, table.key
        ).sortWithinPartitions(table.key)
        writer = partitioned_df.write.option("batchsize", _INSERT_BATCH_SIZE)
        writer.jdbc(self.url, table.name, "append", dict(self.properties))

    def _key_ranges(self, table: DatabaseTable, condition: str) -> list[str]:
        """Return key range predicates that cover every row exactly once.

        A single query counts all subranges of a range, and oversized subranges are split again.
        """
        key = self._dialect.name(table.key)
        pending_ranges = [self.extent(table, condition)]
        target = min(
            get_rows_per_task(self.spark),
            max(_INSERT_BATCH_SIZE, pending_ranges[0][0] // self.connections),
        )
        predicates = []
        while pending_ranges:
            row_count, low, high = pending_ranges.pop()
            range_predicate = f"{key} BETWEEN {low} AND {high}"
            if row_count > 2 * target and low < high:
                split_expr = f"{key} {self._dialect.divided_by} {max(1, (high - low) // math.ceil(row_count / target))}"
                pending_ranges += self._extents(
                    table, f"{condition} AND {range_predicate}", split_expr
                )
            elif row_count:
                predicates.append(range_predicate)
        return predicates

    def _buckets(self, table: DatabaseTable) -> list[str]:
        """Return hash bucket predicates for a table created without a key. Each requires a full table scan."""
        dialect = self._dialect
        templates = {
            column.name: dialect.hashes.get(column.dataType.simpleString(), "0")
            for column in table.schema
        }
        terms = (
            f"COALESCE({template.format(dialect.name(name))}, 0)"
            for name, template in templates.items()
        )
        row_hash = " + ".join(
            f"{2 * index + 1} * {term}" for index, term in enumerate(terms)
        )
        return [
            f"MOD(ABS({row_hash}), {self.connections}) = {bucket}"
            for bucket in range(self.connections)
        ]

    def _extents(
        self, table: DatabaseTable, condition: str, group_by: str | None = None
    ) -> list[tuple]:
        sql = f"SELECT {self._dialect.name(table.key)} AS k, {group_by or 0} AS cut FROM {table.name} WHERE {condition}"
        return self._query(
            f"SELECT COUNT(*), MIN(k), MAX(k) FROM ({sql}) AS t"
            + (" GROUP BY cut" if group_by else "")
        )

    def _query(self, statement: str) -> list[tuple]:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(statement)
            rows = []
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            while result_set.next():
                rows.append(tuple(map(result_set.getObject, column_indexes)))
            return rows

    @property
    def _dialect(self) -> _Dialect:
        for subprotocol, dialect in _DIALECTS.items():
            if self.url.startswith(f"jdbc:{subprotocol}:"):
                return dialect
        raise ValueError(f"The database URL must name one of: {', '.join(_DIALECTS)}")

    def _connection(self) -> AbstractContextManager[JavaObject]:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )


@contextmanager
def open_database(
    spark: SparkSession, database: Database | None = None
) -> Iterator[Database]:
    """Yield ``database``, falling back to the one configured in the session and then to a temporary one."""
    url = spark.conf.get(DATABASE_URL, None)
    if database or url:
        yield database or Database(spark, url)
    else:
        with throwaway_database(spark) as temp_database:
            yield temp_database


@contextmanager
def throwaway_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty temporary database for trial runs, using Spark's bundled Derby in embedded mode.

    It is removed on exit. Other processes cannot access it, so a cluster requires an external database.
    """
    if not is_local_mode(spark) or urlparse(get_shared_folder(spark)).scheme not in (
        "",
        "file",
    ):
        raise ValueError(
            f"Set {DATABASE_URL} to a database that every executor can reach"
        )
    with scratch_folder(spark) as folder, _jvm_defaults(spark, _TEMP_DERBY_PROPERTIES):
        url = f"jdbc:derby:{urlparse(folder).path}/database"
        try:
            yield Database(spark, f"{url};create=true")
        finally:
            # Derby reports a successful shutdown as an exception.
            with suppress(Py4JJavaError):
                spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")


def _with_surrogate_keys(df: DataFrame, table: DatabaseTable, after: int) -> DataFrame:
    non_key_columns = [name for name in table.stored_schema.names if name != table.key]
    return assign_sequential_ids(project(df, non_key_columns), table.key, after=after)


@contextmanager
def _jvm_defaults(spark: SparkSession, properties: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set the given JVM system properties, skipping any that are already set."""
    system = spark._jvm.java.lang.System
    unset_names = [name for name in properties if system.getProperty(name) is None]
    try:
        for name in unset_names:
            system.setProperty(name, properties[name])
        yield
    finally:
        for name in unset_names:
            system.clearProperty(name)
