"""JDBC warehouse for the streaming layers. The driver JAR must be on Spark's classpath.

Executors write each batch to a staging table in parallel. A single transaction then merges it into
the target by key, making writes atomic and idempotent. The statements are standard SQL; on
PostgreSQL, ``MERGE`` requires version 15 or later.
"""

from collections.abc import Iterable
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from voltlake.session import configure_session
from voltlake.sinks.table import Table

# Session settings with this prefix, such as ``user`` and ``password``, become JDBC options.
OPTION_PREFIX = "spark.voltlake.jdbc."

SQL_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "double": "DOUBLE PRECISION",
    "int": "INTEGER",
    "string": "CLOB",
    "timestamp_ntz": "TIMESTAMP",
}
POSTGRESQL_TYPES = {**SQL_TYPES, "string": "TEXT"}
ROWS_PER_INSERT = 10_000
MAX_CONNECTIONS = 32


class JdbcWarehouse:
    """Stores tables in the database at ``url``, each with an auto-generated ``id`` column."""

    def __init__(self, spark: SparkSession, url: str):
        self.spark = configure_session(spark)
        self._types = (
            POSTGRESQL_TYPES if url.startswith("jdbc:postgresql:") else SQL_TYPES
        )
        self._properties = {
            name.removeprefix(OPTION_PREFIX): spark.conf.get(name)
            for name in spark.conf.getAll
            if name.startswith(OPTION_PREFIX)
        }
        self._options = {"url": url, "preferTimestampNTZ": "true", **self._properties}

    def create(self, table: Table) -> None:
        """Create the target and staging tables if they do not exist."""
        columns = _column_definitions(table, self._types)
        unique_key = f"UNIQUE ({_quote_identifiers(table.key)})"
        for name, definitions in (
            (table.name, [*columns, unique_key]),
            (_staging(table), columns),
        ):
            if not self._exists(name):
                self._execute(f"CREATE TABLE {name} ({', '.join(definitions)})")

    def read(self, table: Table) -> DataFrame:
        """Read the table over parallel connections, partitioned by ``id`` range."""
        bounds_query = (
            f'SELECT min("id") AS least_id, max("id") AS greatest_id FROM {table.name}'
        )
        min_id, max_id = self._reader(query=bounds_query).load().first()
        partition_options = {
            "partitionColumn": "id",
            "lowerBound": min_id or 0,
            "upperBound": max_id or 0,
        }
        return self._reader(
            dbtable=table.name, numPartitions=MAX_CONNECTIONS, **partition_options
        ).load()

    def append(self, table: Table, df: DataFrame, load_id: str) -> None:
        """Append rows. Replayed loads are deduplicated by key, so ``load_id`` is unused."""
        self.insert_missing(table, df)

    def insert_missing(self, table: Table, df: DataFrame) -> None:
        """Insert rows whose key is not yet in the table. Keys in ``df`` must be unique."""
        self._stage(table, df)
        self._execute(_deduplicate_staging_sql(table), _insert_missing_sql(table))

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Update rows with matching keys and insert the rest. Keys in ``df`` must be unique."""
        self._stage(table, df)
        self._execute(
            _deduplicate_staging_sql(table),
            _update_matched_sql(table),
            _insert_missing_sql(table),
        )

    def _stage(self, table: Table, df: DataFrame) -> None:
        self._execute(f"TRUNCATE TABLE {_staging(table)}")
        write_options = {"batchsize": ROWS_PER_INSERT, "numPartitions": MAX_CONNECTIONS}
        sanitized_df = _sanitize_nul_chars(table.conform(df))
        writer = sanitized_df.write.format("jdbc").options(
            **write_options | self._options
        )
        writer.option("dbtable", _staging(table)).mode("append").save()

    def _exists(self, table_name: str) -> bool:
        try:
            self._reader(dbtable=table_name).load()
        except Py4JJavaError:
            # Any error other than a missing table will surface again on CREATE TABLE.
            return False
        return True

    def _execute(self, *statements: str) -> None:
        """Run statements in one transaction, which Spark's reader and writer do not support."""
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(
            self._options["url"], properties
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def _reader(self, **options: str | int) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**options | self._options)


def _sanitize_nul_chars(df: DataFrame) -> DataFrame:
    """Replace NUL characters in string columns with the Unicode replacement character.

    PostgreSQL rejects text containing NUL, so a single message could block a stream permanently.
    """
    string_columns = (name for name, data_type in df.dtypes if data_type == "string")
    return df.withColumns(
        {
            name: F.translate(name, "\0", "\N{REPLACEMENT CHARACTER}")
            for name in string_columns
        }
    )


def _column_definitions(table: Table, sql_types: dict[str, str]) -> list[str]:
    """Return ``CREATE TABLE`` definitions for the identity column and the declared columns."""
    not_null_columns = {*table.key, *table.required}
    return [
        '"id" BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY',
        *(
            f'"{name}" {sql_types[data_type]}{" NOT NULL" if name in not_null_columns else ""}'
            for name, data_type in table.columns.items()
        ),
    ]


def _deduplicate_staging_sql(table: Table) -> str:
    """Build SQL that deduplicates the staging table by key, keeping the lowest ``id``.

    A task that fails just after committing is retried and stages its rows twice.
    """
    staging_table = _staging(table)
    return (
        f"DELETE FROM {staging_table} t WHERE EXISTS "
        f'(SELECT 1 FROM {staging_table} s WHERE {_key_match_condition(table)} AND s."id" < t."id")'
    )


def _update_matched_sql(table: Table) -> str:
    assignments = ", ".join(
        f'"{name}" = s."{name}"' for name in table.columns if name not in table.key
    )
    return (
        f"MERGE INTO {table.name} t USING {_staging(table)} s ON {_key_match_condition(table)} "
        f"WHEN MATCHED THEN UPDATE SET {assignments}"
    )


def _insert_missing_sql(table: Table) -> str:
    columns = _quote_identifiers(table.columns)
    return (
        f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {_staging(table)} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table.name} t WHERE {_key_match_condition(table)})"
    )


def _staging(table: Table) -> str:
    return f"{table.name}_staging"


def _key_match_condition(table: Table) -> str:
    return " AND ".join(f't."{name}" = s."{name}"' for name in table.key)


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)
