"""Reports on integrity violations left in the star schema by earlier loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.common import all_not_null
from voltlake.operators.constraints import (
    Dimension,
    find_orphan_facts,
    find_duplicate_keys,
)
from voltlake.operators.joins import union_all
from voltlake.operators.versions import EFFECTIVE_DATE, find_version_defects
from voltlake.schemas import MINUTE
from voltlake.sources.star import read_facts, read_star_table

# Each table's surrogate key, followed by the two columns of its composite unique key.
UNIQUE_KEYS = {
    "stored_facts": ("fact_id", "location_id", MINUTE),
    "stored_locations": ("location_id", "grid_zone", EFFECTIVE_DATE),
    "stored_prices": ("price_id", "price_value", EFFECTIVE_DATE),
}
# The table name and surrogate key of each dimension.
DIMENSIONS = {
    "time": ("stored_times", "time_id"),
    "location": ("stored_locations", "location_id"),
    "price": ("stored_prices", "price_id"),
}
# The business key columns of each SCD Type 2 dimension.
HISTORY_KEYS = {"location": ["grid_zone"], "price": []}


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the fact, location and price tables."""
    return union_all(
        find_duplicate_keys(
            read_star_table(spark, data_dir, table),
            [key_column, time_column],
            F.min(id_column).alias("first_id"),
            F.max(id_column).alias("last_id"),
        ).select(
            F.lit(table).alias("table_name"),
            "first_id",
            "last_id",
            F.col(time_column).alias("key_time"),
            "row_count",
        )
        for table, (id_column, key_column, time_column) in UNIQUE_KEYS.items()
    )


def orphan_fact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the facts' time, location and price foreign keys that have no matching dimension row."""
    facts = read_facts(spark, data_dir)
    dimensions = (_read_dimension(spark, data_dir, name) for name in DIMENSIONS)
    return union_all(
        find_orphan_facts(facts, dimension).select(
            "fact_id",
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.id_column).alias("missing_id"),
        )
        for dimension in dimensions
    )


def version_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List location and price versions with inconsistent validity intervals or current flags.

    A version with a null effective date, or a location with a null zone, is reported only as
    ``no_key``.
    """
    reports = []
    for name, keys in HISTORY_KEYS.items():
        _, versions, id_column = _read_dimension(spark, data_dir, name)
        has_key = all_not_null(*keys, EFFECTIVE_DATE)
        null_key_defects = versions.where(~has_key).select(
            id_column, F.lit("no_key").alias("defect")
        )
        defects = find_version_defects(
            versions.where(has_key), keys, id_column
        ).unionByName(null_key_defects)
        version_id = F.col(id_column).alias("version_id")
        reports.append(
            defects.select(F.lit(name).alias("dimension"), version_id, "defect")
        )
    return union_all(reports)


def _read_dimension(spark: SparkSession, data_dir: str, name: str) -> Dimension:
    table, id_column = DIMENSIONS[name]
    return Dimension(name, read_star_table(spark, data_dir, table), id_column)
