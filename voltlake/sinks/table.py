"""Storage-independent table definitions and the warehouse interface."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame

from voltlake.functions.common import all_not_null


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        name: Table name in the warehouse.
        columns: Column names and their Spark types.
        key: Columns that uniquely identify a row.
        date_sql: SQL expression for the partition date. A given key must always map to the same
            date. If None, the table is not partitioned by date.
        by_hour: Whether to partition by hour, which speeds up lookups in large tables.
        per_load: Whether the table is append-only, written one load at a time.
        regroup: Whether to shuffle rows by date before writing to produce fewer files. Not
            worthwhile for input that is already grouped by date, or for small writes.
        required: Non-nullable columns. Rows with a null in any of them are dropped.
        defaults: SQL expressions that supply values for missing or null columns.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    date_sql: str | None = None
    by_hour: bool = False
    per_load: bool = False
    regroup: bool = True
    required: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def journal(self) -> "Table":
        """The staging table that holds merge results before they are applied to this table."""
        return replace(self, name=f"_journals/{self.name}", date_sql=None)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Apply defaults, cast to the table schema and drop rows missing required values."""
        exprs = {name: f"`{name}`" for name in self.columns}
        for name, default in self.defaults.items():
            exprs[name] = (
                f"coalesce(`{name}`, {default})" if name in rows.columns else default
            )
        cast_exprs = (
            f"cast({exprs[name]} AS {self.columns[name]}) AS `{name}`" for name in exprs
        )
        return rows.selectExpr(*cast_exprs).where(all_not_null(*self.required))


class Warehouse(Protocol):
    """Storage interface for the streaming layers. All operations are idempotent."""

    def create(self, table: Table) -> None:
        """Create the table if it does not exist."""

    def read(self, table: Table) -> DataFrame:
        """Read the table."""

    def append(self, table: Table, rows: DataFrame, load_id: str) -> None:
        """Append the rows of one load."""

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within ``rows``."""

    def insert_missing(self, table: Table, rows: DataFrame) -> None:
        """Insert rows whose key is not yet in the table. Keys must be unique within ``rows``."""
