"""The SCD2 location dimension, which tracks each grid zone's name history.

Zones and names are compared exactly, and a null name is treated as a regular value. If a zone has
multiple changes at the same timestamp, the last one recorded is used.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.common import all_not_null
from voltlake.operators.ranking import last_per_key
from voltlake.operators.versions import (
    EFFECTIVE_DATE,
    extend_history,
    repair_intervals,
    build_version_history,
)
from voltlake.sinks.layers import LOCATION_DIMENSION
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sources.archive import read_table

NATURAL_KEY = ("grid_zone", EFFECTIVE_DATE)
VERSION_COLUMNS = ("location_name", "expiry_date", "is_current")

MERGED_LOCATIONS = replace(LOCATION_DIMENSION, name="dim_location_merged")
REPAIRED_LOCATIONS = replace(LOCATION_DIMENSION, name="dim_location_repaired")


def location_history_scd2(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and store the location dimension from the zone change feed.

    Each version uses its originating change id as a surrogate key, which is stable as the feed grows.
    """
    changes = _read_zone_changes(spark, data_dir).withColumnRenamed(
        "change_id", "location_id"
    )
    history = build_version_history(
        changes, ["grid_zone"], "location_name", tie_breaker="location_id"
    )
    stored = ParquetWarehouse(spark, warehouse_dir).store(LOCATION_DIMENSION, history)
    return stored.select(*NATURAL_KEY, "location_id", *VERSION_COLUMNS)


def location_history_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the zone changes into a stored copy of the location dimension.

    A change newer than its zone's latest version expires that version and inserts one with a new
    surrogate key; older changes are ignored. ``stored_id`` is null for the new versions.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    archived = read_table(spark, data_dir, "stored_locations")
    warehouse.seed(MERGED_LOCATIONS, archived)

    changes = last_per_key(
        _read_zone_changes(spark, data_dir), NATURAL_KEY, ["change_id"]
    )
    scd_kwargs = {
        "key": "grid_zone",
        "tracked": "location_name",
        "id_column": "location_id",
    }
    warehouse.merge(MERGED_LOCATIONS, changes, partial(extend_history, **scd_kwargs))

    location_id = F.col("location_id")
    stored_id = F.when(
        location_id <= archived.select(F.max(location_id)).scalar(), location_id
    )
    merged = warehouse.read(MERGED_LOCATIONS)
    return merged.select(*NATURAL_KEY, stored_id.alias("stored_id"), *VERSION_COLUMNS)


def location_history_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the archived locations with contiguous validity intervals and consistent current flags.

    Every version keeps its id, so foreign keys in the facts remain valid. A zone whose latest
    version was closed stays retired, and rows with a null zone or effective date are unchanged.
    """
    repaired = repair_locations(read_table(spark, data_dir, "stored_locations"))
    return ParquetWarehouse(spark, warehouse_dir).store(REPAIRED_LOCATIONS, repaired)


def repair_locations(locations: DataFrame) -> DataFrame:
    """Apply the :func:`location_history_repair` fixes to any location dimension DataFrame."""
    has_key = all_not_null(*NATURAL_KEY)
    repaired = repair_intervals(locations.where(has_key), ["grid_zone"], "location_id")
    return repaired.unionByName(locations.where(~has_key))


def _read_zone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = read_table(spark, data_dir, "zone_changes").withColumnRenamed(
        "changed_at", EFFECTIVE_DATE
    )
    return changes.where(all_not_null(*NATURAL_KEY))
