"""Write warehouse tables to a relational database over JDBC and read them back in parallel."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from wagemill.errors import ConfigurationError
from wagemill.operators.frames import checkpoint
from wagemill.schema import (
    FACT_AMOUNTS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    STORED_MONEY_TYPE,
    TABLE_SCHEMAS,
    UNIQUE_KEYS,
    Warehouse,
)
from wagemill.session import is_local

URL_CONFIG_KEY = "spark.wagemill.jdbc.url"
PROPERTY_CONFIG_PREFIX = "spark.wagemill.jdbc.property."
BATCH_ROWS = 10_000

# Derby cannot index a CLOB, so text columns in a unique key use its maximum-length VARCHAR.
_DERBY_TEXT = "CLOB"
_DERBY_INDEXED_TEXT = "VARCHAR(32672)"
# Derby ignores trailing spaces in comparisons. Unique keys on text include this column to keep such values distinct.
_DERBY_LENGTH = "text_length"


class Constraint(NamedTuple):
    """A `primary_key`, `unique` or `foreign_key` constraint enforced by the database."""

    table: str
    kind: str
    columns: tuple[str, ...]
    parent: str | None = None


@dataclass(frozen=True)
class Database:
    """A PostgreSQL or Derby database accessed with at most `connections` JDBC connections per table."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def publish(self, warehouse: Warehouse, constraints: bool = False) -> None:
        """Drop, recreate and load the tables, parent tables first.

        Primary key and not-null constraints are always declared. Set `constraints` to also add unique and
        foreign keys, which is intended for a complete warehouse that is known to satisfy them.
        """
        tables = warehouse.tables()
        self._execute(
            *(
                f"DROP TABLE {name}"
                for name in reversed(tables)
                if self._has_table(name)
            )
        )
        for name, df in tables.items():
            unique_columns = self._create(
                name, df.schema, UNIQUE_KEYS.get(name, ()) if constraints else ()
            )
            self._fill(name, df)
            if unique_columns:
                self._execute(
                    f"ALTER TABLE {name} ADD UNIQUE ({_quote_columns(*unique_columns)})"
                )
        for key in FOREIGN_KEYS if constraints else ():
            self._execute(
                f"ALTER TABLE {key.table} ADD FOREIGN KEY ({_quote_columns(key.column)}) REFERENCES {key.parent}"
            )

    def rules(self, table: str) -> list[Constraint]:
        """Return a table's key constraints from the database catalog."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            table_ref = _place(connection, table)
            primary_keys = _group_key_columns(
                metadata.getPrimaryKeys(*table_ref), "KEY_SEQ", "PK_NAME"
            ).values()
            unique_keys = _group_key_columns(
                metadata.getIndexInfo(*table_ref, True, True),
                "ORDINAL_POSITION",
                "INDEX_NAME",
            ).values()
            foreign_keys = _group_key_columns(
                metadata.getImportedKeys(*table_ref),
                "KEY_SEQ",
                "FK_NAME",
                "PKTABLE_NAME",
                of="FKCOLUMN_NAME",
            )
        return [
            *(Constraint(table, "primary_key", columns) for columns in primary_keys),
            *(
                Constraint(table, "unique", columns)
                for columns in unique_keys
                if columns not in primary_keys
            ),
            *(
                Constraint(table, "foreign_key", columns, parent)
                for (_, parent), columns in foreign_keys.items()
            ),
        ]

    def read_warehouse(self, tables: Sequence[str] = Warehouse._fields) -> Warehouse:
        return Warehouse(**{table: self.read(table) for table in tables})

    def read(self, table: str, min_rows_per_task: int = BATCH_ROWS) -> DataFrame:
        """Read a table in key ranges of equal row count. Equal-width ranges would skew partitions when ids have gaps.

        Source columns may be in any order and case. Columns outside the warehouse schema are dropped.
        """
        db_columns = self.spark.read.jdbc(
            self.url, table, properties=dict(self.properties)
        ).columns
        key = _quote_columns(
            *(column for column in db_columns if column.lower() == PRIMARY_KEYS[table])
        )
        (row_count,) = self._numbers(f"SELECT COUNT(*) FROM {table}")
        rows_per_task = max(min_rows_per_task, row_count // self.connections + 1)
        bounds = self._numbers(
            f"SELECT k FROM (SELECT k, ROW_NUMBER() OVER () AS n FROM (SELECT {key} AS k FROM {table} "
            f"ORDER BY {key}) sorted) numbered WHERE MOD(n, {rows_per_task}) = 0 ORDER BY k"
        )
        lower_predicates = ["1 = 1", *(f"{key} > {bound}" for bound in bounds)]
        upper_predicates = [*(f"{key} <= {bound}" for bound in bounds), "1 = 1"]
        predicates = [
            f"{lower} AND {upper}"
            for lower, upper in zip(lower_predicates, upper_predicates)
        ]
        options = {
            **self.properties,
            "fetchsize": str(BATCH_ROWS),
            "customSchema": TABLE_SCHEMAS[table],
        }
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )
        return df.to(StructType.fromDDL(TABLE_SCHEMAS[table]))

    def _fill(self, table: str, df: DataFrame) -> None:
        """Insert every row exactly once, then add the primary key.

        If an executor is lost just after a task commits, the retried task inserts duplicates and adding the
        primary key fails. In that case, delete all rows with duplicate keys and reinsert only those rows.
        """
        key = _quote_columns(PRIMARY_KEYS[table])
        add_key_sql = f"ALTER TABLE {table} ADD PRIMARY KEY ({key})"
        self._insert(table, df)
        try:
            self._execute(add_key_sql)
        except Py4JJavaError:
            duplicate_keys_sql = (
                f"SELECT {key} FROM {table} GROUP BY {key} HAVING COUNT(*) > 1"
            )
            self._execute(f"DELETE FROM {table} WHERE {key} IN ({duplicate_keys_sql})")
            self._insert(
                table,
                checkpoint(df.join(self.read(table), PRIMARY_KEYS[table], "left_anti")),
            )
            self._execute(add_key_sql)

    def _insert(self, table: str, df: DataFrame) -> None:
        options = {
            **self.properties,
            "batchsize": str(BATCH_ROWS),
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self.url, table, mode="append", properties=options)

    def _create(
        self, table: str, schema: StructType, unique_columns: Sequence[str]
    ) -> Sequence[str]:
        """Create a table without keys and return the columns needed to enforce uniqueness of `unique_columns`.

        All integer columns are BIGINT, because a foreign key must match the type of the column it references.
        """
        is_derby = self.url.startswith("jdbc:derby:")

        def get_sql_type(column: StructField) -> str:
            if column.name in FACT_AMOUNTS:
                return STORED_MONEY_TYPE
            if column.dataType != StringType():
                return "BIGINT NOT NULL"
            if is_derby:
                return f"{_DERBY_INDEXED_TEXT if column.name in unique_columns else _DERBY_TEXT} NOT NULL"
            return "TEXT NOT NULL"

        column_defs = [
            f"{_quote_columns(column.name)} {get_sql_type(column)}" for column in schema
        ]
        text_column = next(
            (name for name in unique_columns if schema[name].dataType == StringType()),
            None,
        )
        if is_derby and text_column:
            column_defs.append(
                f"{_quote_columns(_DERBY_LENGTH)} INT NOT NULL GENERATED ALWAYS AS (LENGTH({_quote_columns(text_column)}))"
            )
            unique_columns = (*unique_columns, _DERBY_LENGTH)
        self._execute(f"CREATE TABLE {table} ({', '.join(column_defs)})")
        return unique_columns

    def _connect(self):
        """Open a connection through Spark's JDBC connection factory so that the session's driver JARs are found."""
        jvm = self.spark._jvm
        sql = jvm.org.apache.spark.sql
        scala_properties = jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "compensation", scala_properties
        )
        return closing(
            sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )

    def _execute(self, *statements: str) -> None:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            for sql in statements:
                statement.execute(sql)

    def _numbers(self, query: str) -> list[int]:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(query)
            return [result_set.getLong(1) for _ in iter(result_set.next, False)]

    def _has_table(self, table: str) -> bool:
        with self._connect() as connection:
            with closing(
                connection.getMetaData().getTables(*_place(connection, table), None)
            ) as result_set:
                return result_set.next()


def _quote_columns(*columns: str) -> str:
    return ", ".join(f'"{column}"' for column in columns)


def _place(connection, table: str) -> tuple[None, str, str]:
    """Return the (catalog, schema, table) identifier for JDBC metadata lookups."""
    stores_uppercase = connection.getMetaData().storesUpperCaseIdentifiers()
    return None, connection.getSchema(), table.upper() if stores_uppercase else table


def _group_key_columns(
    result_set, position_field: str, *group_fields: str, of: str = "COLUMN_NAME"
) -> dict[tuple, tuple[str, ...]]:
    """Return the ordered columns of each key in a JDBC metadata result set, grouped by `group_fields`."""
    columns_by_key = {}
    with closing(result_set):
        while result_set.next():
            column, *key_id = (
                result_set.getString(label).lower() for label in (of, *group_fields)
            )
            if column != _DERBY_LENGTH:
                columns_by_key.setdefault(tuple(key_id), []).append(
                    (result_set.getInt(position_field), column)
                )
    return {
        key_id: tuple(column for _, column in sorted(columns))
        for key_id, columns in columns_by_key.items()
    }


def get_database(
    spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
) -> Database:
    """Return the database at `url`. Connection properties like `user` and `password` may also come from Spark config."""
    settings = {
        name: value
        for name, value in spark.conf.getAll.items()
        if name.startswith(PROPERTY_CONFIG_PREFIX)
    }
    session_properties = {
        name.removeprefix(PROPERTY_CONFIG_PREFIX): value
        for name, value in settings.items()
    }
    return Database(spark, url, session_properties | dict(properties or {}))


def get_configured_url(spark: SparkSession) -> str | None:
    """Return the default JDBC URL from the Spark config, if set."""
    return spark.conf.get(URL_CONFIG_KEY, None)


@contextmanager
def open_database(
    spark: SparkSession,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    user: str | None = None,
    password: str | None = None,
) -> Iterator[Database]:
    """Yield the database at `url`, or the one set by `URL_CONFIG_KEY`. `user` and `password` override `properties`.

    If neither URL is set, a local session falls back to an in-memory Derby database that is dropped on exit.
    Executors in other processes cannot access it, so a URL is required on a cluster.
    """
    if url := url or get_configured_url(spark):
        credentials = {
            name: value
            for name, value in {"user": user, "password": password}.items()
            if value is not None
        }
        yield get_database(spark, url, dict(properties or {}) | credentials)
        return
    if not is_local(spark):
        raise ConfigurationError(
            f"Set {URL_CONFIG_KEY} to a database that all executors can reach"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    embedded_url = f"jdbc:derby:memory:wagemill{uuid.uuid4().hex}"
    Database(spark, f"{embedded_url};create=true")._execute()
    try:
        yield Database(spark, embedded_url)
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"{embedded_url};drop=true")._execute()
