"""Repair facts and dimensions to restore key uniqueness and referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.clock import minute_id
from voltlake.functions.common import all_not_null
from voltlake.operators.constraints import validate_star_schema, find_duplicate_keys
from voltlake.operators.facts import time_dimension
from voltlake.operators.joins import join_dimension
from voltlake.operators.versions import EFFECTIVE_DATE, join_as_of
from voltlake.plans.dimensions.locations import repair_locations
from voltlake.plans.dimensions.prices import repair_prices
from voltlake.schemas import MINUTE, SCHEMAS
from voltlake.session import materialize
from voltlake.sinks.layers import (
    LOCATION_DIMENSION,
    LOCATION_FACTS,
    STAR_PRICES,
    TIME_DIMENSION,
)
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.star import read_facts, read_star_table, read_dimensions

FOREIGN_KEYS = ("time_id", "location_id", "price_id")
QUARANTINED_FACTS = Table(
    "quarantined_facts",
    {**SCHEMAS["stored_facts"], "outcome": "string"},
    key=("fact_id",),
)


def warehouse_integrity_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a repaired star schema and return each fact's new foreign keys and repair outcome.

    Foreign keys are reassigned to the fact's minute and to the location and price versions in
    effect at that time. Valid facts are marked ``kept`` or ``rekeyed``. The rest are quarantined,
    as ``no_key`` if no location matches or as ``duplicate`` if a fact with a higher ID has the same
    location and time. To repair a warehouse in place, pass its path as both ``data_dir`` and
    ``warehouse_dir``.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    prices = materialize(
        repair_prices(read_star_table(spark, data_dir, "stored_prices"))
    )
    locations = materialize(
        repair_locations(read_star_table(spark, data_dir, "stored_locations"))
    )
    classified_facts = materialize(
        _with_repair_outcome(
            _with_repaired_keys(read_facts(spark, data_dir), locations, prices)
        )
    )
    is_valid = F.col("outcome").isin("kept", "rekeyed")
    rekeyed_facts = classified_facts.drop(*FOREIGN_KEYS).select("*", "mended.*")

    warehouse.insert_missing(
        TIME_DIMENSION, read_star_table(spark, data_dir, "stored_times")
    )
    warehouse.insert_missing(TIME_DIMENSION, time_dimension(classified_facts, MINUTE))
    warehouse.upsert(QUARANTINED_FACTS, classified_facts.where(~is_valid))
    repaired_dimensions = [(STAR_PRICES, prices), (LOCATION_DIMENSION, locations)]
    for table, df in [
        *repaired_dimensions,
        (LOCATION_FACTS, rekeyed_facts.where(is_valid)),
    ]:
        # The merge journal makes it safe to overwrite a table that is also the source.
        warehouse.recover(table)
        dates = warehouse.dates(table) if table.date_sql else None
        warehouse.merge(table, df, lambda _, incoming: incoming, dates)
    validate_star_schema(
        warehouse.read(LOCATION_FACTS), LOCATION_FACTS.key, read_dimensions(warehouse)
    )
    return rekeyed_facts.select("fact_id", MINUTE, *FOREIGN_KEYS, "outcome")


def _with_repaired_keys(
    facts: DataFrame, locations: DataFrame, prices: DataFrame
) -> DataFrame:
    """Add each fact's ``grid_zone`` and a ``mended`` struct of its corrected foreign keys."""
    versions = locations.where(all_not_null("grid_zone")).select(
        "location_id", "grid_zone", EFFECTIVE_DATE
    )
    facts_with_zone = materialize(
        join_dimension(facts, versions.drop(EFFECTIVE_DATE), "location_id")
    )
    minutes = materialize(facts_with_zone.select(MINUTE).distinct())
    price_lookup = join_as_of(minutes, prices, [], MINUTE, "price_id").select(
        MINUTE, F.col("version.price_id").alias("price_in_force")
    )
    facts_with_location = join_as_of(
        facts_with_zone,
        versions,
        ["grid_zone"],
        MINUTE,
        "location_id",
        probe_id="fact_id",
    )
    key_exprs = minute_id(MINUTE), F.col("version.location_id"), F.col("price_in_force")
    repaired_keys = F.struct(
        *(key.alias(name) for key, name in zip(key_exprs, FOREIGN_KEYS))
    )
    enriched_facts = join_dimension(
        facts_with_location, materialize(price_lookup), MINUTE
    )
    return materialize(
        enriched_facts.select(*facts_with_zone.columns, repaired_keys.alias("mended"))
    )


def _with_repair_outcome(facts: DataFrame) -> DataFrame:
    location_id = F.col("mended.location_id")
    keyed_facts = facts.withColumn(
        "key", F.when(location_id.isNotNull(), F.struct(location_id, MINUTE))
    )
    duplicate_keys = find_duplicate_keys(
        keyed_facts, ["key"], F.max("fact_id").alias("survivor")
    )
    outcome = (
        F.when(location_id.isNull(), "no_key")
        .when(F.col("fact_id") < F.col("survivor"), "duplicate")
        .when(F.col("mended") != F.struct(*FOREIGN_KEYS), "rekeyed")
        .otherwise("kept")
    )
    facts_with_survivor_id = join_dimension(
        keyed_facts, materialize(duplicate_keys), "key"
    )
    return facts_with_survivor_id.select(*facts.columns, outcome.alias("outcome"))
