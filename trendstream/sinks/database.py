"""Result tables stored in a database through JDBC.

Spark's JDBC writer commits each partition separately. To make writes atomic, executors write to a
staging table, and a single transaction then copies its rows into the target table and records the
load in `<table>_loads`. The statements are plain SQL without `MERGE`, which MySQL does not support.

Text columns are unbounded. Databases cannot index such columns and cannot always compare them, so
tables created here store each value's SHA-256 digest in an indexed `<name>_sha256` column, which is
used for key matching. Existing tables without that column are matched on the text itself, which
requires a binary collation (`utf8mb4_bin` on MySQL).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from trendstream.sinks.table import Load, empty_dataframe, conform_to_schema

_TABLE_NAME = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)?", re.ASCII)
_LOADS_SCHEMA = "source string, number bigint"
_SOURCE_LENGTH = 2000
_DIGEST_LENGTH = 64
_NULL_DIGEST = "null"

# Large-object types report a nominal width of at least this many characters.
_UNBOUNDED_WIDTH = 2**28

# JDBC type codes: TINYINT, SMALLINT and INTEGER with their maximum values; NUMERIC and DECIMAL;
# and CHAR, VARCHAR, LONGVARCHAR and CLOB with their national character variants.
_INTEGER_TYPE_LIMITS = {-6: 2**7 - 1, 5: 2**15 - 1, 4: 2**31 - 1}
_DECIMAL_TYPES = (2, 3)
_TEXT_TYPES = (1, 12, -1, 2005, -15, -9, -16, 2011)


def validate_table_name(name: str) -> str:
    """Return `name` if it is a safe SQL identifier of the form `table` or `schema.table`."""
    if not _TABLE_NAME.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain table name")
    return name


class DatabaseTable:
    """A JDBC-backed `Table`. It is created if missing; an existing definition is left unchanged.

    `properties` are passed to the connection and to Spark's JDBC source (`user`, `password`,
    `batchsize`, `numPartitions` and so on).
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: str,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        self.name = validate_table_name(name)
        self._spark = spark
        self._url = url
        self._schema = StructType.fromDDL(schema)
        self._properties = dict(properties or {})
        self._transaction = partial(_transaction, spark, url, self._properties)
        self._texts = [
            column.name for column in self._schema if column.dataType == StringType()
        ]
        self._loads_table = f"{name}_loads"
        empty_loads_df = empty_dataframe(spark, StructType.fromDDL(_LOADS_SCHEMA))
        self._write(
            empty_loads_df, self._loads_table, "ignore", {"source": _SOURCE_LENGTH}
        )
        self._create_if_missing()
        self._stored_names, self._limits = _describe_columns(
            self._transaction, self.name
        )
        self._digested = [
            name
            for name in self._texts
            if _digest_column_name(name) in self._stored_names
        ]

    def __str__(self) -> str:
        return self.name

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        # Disable predicate pushdown by default: not every database can filter on unbounded text.
        properties = {"pushDownPredicate": "false"} | self._properties
        rows = self._spark.read.jdbc(self._url, self.name, properties=properties)
        return conform_to_schema(rows, self._schema)

    def has(self, load: Load | None) -> bool:
        """Return whether `load` has already been committed."""
        return load is not None and self.loads().get(load.source, -1) >= load.number

    def loads(self) -> dict[str, int]:
        """Return the highest committed load number for each source."""
        loads_df = self._spark.read.jdbc(
            self._url, self._loads_table, properties=self._properties
        )
        return dict(loads_df.collect())

    def limits(self) -> dict[str, int]:
        """Return the maximum text length or numeric value of each bounded column."""
        return {
            name: self._limits[name]
            for name in self._schema.names
            if name in self._limits
        }

    def replace(self, rows: DataFrame, load: Load | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._apply(
            rows,
            load,
            lambda subquery: [f"DELETE FROM {self.name}", self._insert(subquery)],
        )

    def append(self, rows: DataFrame, load: Load | None = None) -> None:
        """Append `rows` to the table."""
        self._apply(rows, load, lambda subquery: [self._insert(subquery)])

    def add_missing(
        self, rows: DataFrame, key: Sequence[str], load: Load | None = None
    ) -> None:
        """Insert the rows whose key is not already in the table."""
        self._apply(rows, load, lambda subquery: [self._insert_missing(subquery, key)])

    def upsert(
        self, rows: DataFrame, key: Sequence[str], load: Load | None = None
    ) -> None:
        """Update existing rows that match on `key` and insert the unmatched input rows."""
        self._apply(
            rows,
            load,
            lambda subquery: [
                self._update(subquery, key),
                self._insert_missing(subquery, key),
            ],
        )

    def _apply(
        self,
        rows: DataFrame,
        load: Load | None,
        build_statements: Callable[[str], list[str]],
    ) -> None:
        if self.has(load):
            return
        with self._staged(rows) as subquery, self._transaction() as connection:
            for statement in build_statements(subquery):
                _execute(connection, statement)
            if load:
                self._note(connection, load)

    def _create_if_missing(self) -> None:
        try:
            _describe_columns(self._transaction, self.name)
        except Py4JJavaError:
            # Assume the table is missing. Any other cause also fails the write, which reports it.
            empty_df = _with_digests(
                empty_dataframe(self._spark, self._schema), self._texts
            )
            widths = {_digest_column_name(name): _DIGEST_LENGTH for name in self._texts}
            self._write(empty_df, self.name, "error", widths)
            for column in widths:
                self._create_index(self.name, column)

    def _create_index(self, table: str, column: str) -> None:
        index_name, (quoted_column,) = f"index_{uuid.uuid4().hex[:16]}", self._quoted(
            [column]
        )
        with self._transaction() as connection:
            _execute(
                connection, f"CREATE INDEX {index_name} ON {table} ({quoted_column})"
            )

    def _note(self, connection: JavaObject, load: Load) -> None:
        (source_column,) = self._quoted(["source"])
        _execute(
            connection,
            f"DELETE FROM {self._loads_table} WHERE {source_column} = ?",
            load.source,
        )
        _execute(connection, f"INSERT INTO {self._loads_table} VALUES (?, ?)", *load)

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Stage `rows`, yield a deduplicating subquery, and drop the staging table on exit.

        A retried task writes its rows twice. Each row gets a `row_id` that is stable across retries
        and a random `copy_id`, so the subquery can remove duplicates caused by retries while
        preserving duplicates that were in the input.
        """
        suffix = uuid.uuid4().hex[:16]
        staging_table = f"{self.name}_stage_{suffix}"
        rows = _with_digests(conform_to_schema(rows, self._schema), self._digested)
        duplicate_window = Window.partitionBy(self._schema.names).orderBy(
            self._schema.names[0]
        )
        staging_df = rows.withColumns(
            {
                "row_id": F.xxhash64(
                    *self._schema.names, F.row_number().over(duplicate_window)
                ),
                "copy_id": F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")),
            }
        )
        text_limits = {
            name: self._limits[name] for name in self._texts if name in self._limits
        }
        widths = text_limits | dict.fromkeys(
            [*map(_digest_column_name, self._digested), "copy_id"], _DIGEST_LENGTH
        )
        # Spark cannot write null to a VARCHAR on Derby, so encode nulls in separate flag columns.
        null_flags = {
            f"{name}_missing": F.col(name).isNull().cast("int") for name in text_limits
        }
        staging_df = staging_df.withColumns(
            null_flags | {n: F.coalesce(n, F.lit("")) for n in text_limits}
        )

        def build_select_expr(name: str) -> str:
            column, null_flag = self._quoted([name, f"{name}_missing"])
            if name in text_limits:
                return f"CASE WHEN {null_flag} = 0 THEN {column} END AS {column}"
            return column

        row_id, copy_id = self._quoted(["row_id", "copy_id"])
        duplicate_condition = f"b.{row_id} = a.{row_id} AND b.{copy_id} < a.{copy_id}"
        duplicate_query = f"SELECT 1 FROM {staging_table} b WHERE {duplicate_condition}"
        self._write(staging_df.limit(0), staging_table, "error", widths)
        try:
            self._write(staging_df, staging_table, "append", widths)
            self._create_index(staging_table, "row_id")
            select_list = ", ".join(map(build_select_expr, rows.columns))
            yield f"(SELECT {select_list} FROM {staging_table} a WHERE NOT EXISTS ({duplicate_query}))"
        finally:
            with self._transaction() as connection:
                _execute(connection, f"DROP TABLE {staging_table}")

    def _write(
        self, rows: DataFrame, table: str, mode: str, widths: Mapping[str, int]
    ) -> None:
        """Write `rows` over JDBC. Text columns are created unbounded unless listed in `widths`."""
        writer = rows.write.mode(mode)
        if widths:
            column_types = ", ".join(
                f"`{name}` VARCHAR({width})" for name, width in widths.items()
            )
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self._url, table, properties=self._properties)

    def _insert(self, subquery: str) -> str:
        names = [*self._schema.names, *map(_digest_column_name, self._digested)]
        source_columns, target_columns = (
            ", ".join(columns) for columns in zip(*self._column_pairs(names))
        )
        return f"INSERT INTO {self.name} ({target_columns}) SELECT {source_columns} FROM {subquery} s"

    def _insert_missing(self, subquery: str, key: Sequence[str]) -> str:
        match_query = f"SELECT 1 FROM {self.name} WHERE {self._same_key(key)}"
        return f"{self._insert(subquery)} WHERE NOT EXISTS ({match_query})"

    def _update(self, subquery: str, key: Sequence[str]) -> str:
        match_clause = f"FROM {subquery} s WHERE {self._same_key(key)}"
        value_columns = [name for name in self._schema.names if name not in key]
        pairs = self._column_pairs(
            value_columns
            + [_digest_column_name(n) for n in value_columns if n in self._digested]
        )
        assignments = ", ".join(
            f"{target} = (SELECT s.{source} {match_clause})" for source, target in pairs
        )
        return f"UPDATE {self.name} SET {assignments} WHERE EXISTS (SELECT 1 {match_clause})"

    def _same_key(self, key: Sequence[str]) -> str:
        conditions = []
        join_keys = [
            _digest_column_name(name) if name in self._digested else name
            for name in key
        ]
        for name, (source, target) in zip(key, self._column_pairs(join_keys)):
            conditions.append(f"s.{source} = {self.name}.{target}")
            if name in self._digested:
                conditions.append(f"s.{source} <> '{_NULL_DIGEST}'")
            elif name in self._texts:
                # Many databases ignore trailing spaces when they compare text.
                conditions.append(f"LENGTH(s.{source}) = LENGTH({self.name}.{target})")
        return " AND ".join(conditions)

    def _column_pairs(self, names: Sequence[str]) -> list[tuple[str, str]]:
        """Return each column's quoted name in the staging table and in the target table."""
        target_names = [self._stored_names.get(name, name) for name in names]
        return list(zip(self._quoted(names), self._quoted(target_names)))

    def _quoted(self, names: Sequence[str]) -> list[str]:
        dialect = self._spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._url)
        return [dialect.quoteIdentifier(name) for name in names]


def read_column_limits(
    spark: SparkSession,
    url: str,
    name: str,
    properties: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Return `DatabaseTable.limits` for an existing table without modifying the database."""
    transaction = partial(_transaction, spark, url, properties or {})
    return _describe_columns(transaction, validate_table_name(name))[1]


def _describe_columns(
    transaction: Callable, table: str
) -> tuple[dict[str, str], dict[str, int]]:
    """Return the stored column names and bounded columns' limits, keyed by lowercase name."""
    names, limits = {}, {}
    with transaction() as connection:
        statement = connection.prepareStatement(f"SELECT * FROM {table} WHERE 1 = 0")
        metadata = statement.executeQuery().getMetaData()
        for index in range(1, metadata.getColumnCount() + 1):
            stored_name = metadata.getColumnName(index)
            name, jdbc_type = stored_name.lower(), metadata.getColumnType(index)
            precision = metadata.getPrecision(index)
            names[name] = stored_name
            if jdbc_type in _INTEGER_TYPE_LIMITS:
                limits[name] = _INTEGER_TYPE_LIMITS[jdbc_type]
            elif (
                jdbc_type in _DECIMAL_TYPES
                and 0 < (digits := precision - metadata.getScale(index)) < 19
            ):
                limits[name] = 10**digits - 1
            elif jdbc_type in _TEXT_TYPES and 0 < precision < _UNBOUNDED_WIDTH:
                limits[name] = precision
        statement.close()
    return names, limits


@contextmanager
def _transaction(
    spark: SparkSession, url: str, properties: Mapping[str, str]
) -> Iterator[JavaObject]:
    java = spark._jvm.java
    java_properties = java.util.Properties()
    java_properties.update(properties)
    connection = java.sql.DriverManager.getConnection(url, java_properties)
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


def _digest_column_name(name: str) -> str:
    return f"{name}_sha256"


def _with_digests(rows: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    digests = {
        _digest_column_name(name): F.coalesce(F.sha2(name, 256), F.lit(_NULL_DIGEST))
        for name in text_columns
    }
    return rows.withColumns(digests)


def _execute(connection: JavaObject, sql: str, *parameters: str | int) -> None:
    statement = connection.prepareStatement(sql)
    try:
        for position, value in enumerate(parameters, start=1):
            statement.setObject(position, value)
        statement.executeUpdate()
    finally:
        statement.close()
