"""Read the star schema from an archive or from a warehouse populated by batch or streaming jobs.

Both are returned in the archive schema, so the dashboard and integrity reports accept either.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from voltlake.functions.clock import in_range
from voltlake.operators.constraints import Dimension
from voltlake.schemas import MINUTE, SCHEMAS
from voltlake.sinks.layers import (
    LOCATION_DIMENSION,
    MINUTE_FACTS,
    PRICE_SNAPSHOTS,
    STAR_PRICES,
    TIME_DIMENSION,
)
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.archive import read_table

# Maps each archived dimension to its warehouse table.
DIMENSION_TABLES = {
    "stored_times": TIME_DIMENSION,
    "stored_locations": LOCATION_DIMENSION,
    "stored_prices": STAR_PRICES,
}
# Rows stored without an ID get a surrogate key hashed from their natural key.
_FACT_ID_SQL = f"xxhash64(time_id, {MINUTE}, grid_zone, location_id)"
_ARCHIVED_FACTS = Table(
    "stored_facts", SCHEMAS["stored_facts"], defaults={"fact_id": _FACT_ID_SQL}
)
_SNAPSHOT_DEFAULTS = {"price_id": "xxhash64(price_value, effective_date)"}
_ARCHIVED_SNAPSHOTS = Table(
    "stored_prices", SCHEMAS["stored_prices"], defaults=_SNAPSHOT_DEFAULTS
)


def read_star_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a fact or dimension table by its archive name.

    If a warehouse has no price history, fall back to the gold layer's price snapshots.
    """
    warehouse = ParquetWarehouse(spark, data_dir)
    if not warehouse.exists(MINUTE_FACTS):
        return read_table(spark, data_dir, table_name)
    if table_name == _ARCHIVED_FACTS.name:
        return _ARCHIVED_FACTS.conform(warehouse.read(MINUTE_FACTS))
    if table_name == _ARCHIVED_SNAPSHOTS.name and not warehouse.exists(STAR_PRICES):
        return _ARCHIVED_SNAPSHOTS.conform(warehouse.read(PRICE_SNAPSHOTS))
    return warehouse.read(DIMENSION_TABLES[table_name])


def read_dimensions(warehouse: ParquetWarehouse) -> list[Dimension]:
    """Read the time, location and price dimensions referenced by the warehouse's facts."""
    return [
        Dimension(table.key[0].removesuffix("_id"), warehouse.read(table), table.key[0])
        for table in DIMENSION_TABLES.values()
    ]


def read_facts(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read the facts in ``[start, end)``, with partition pruning if the source is a warehouse."""
    warehouse = ParquetWarehouse(spark, data_dir)
    if warehouse.exists(MINUTE_FACTS):
        return _ARCHIVED_FACTS.conform(warehouse.read_range(MINUTE_FACTS, start, end))
    return read_table(spark, data_dir, "stored_facts").where(
        in_range(MINUTE, start, end)
    )
