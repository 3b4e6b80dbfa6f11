"""Batch and streaming star schema loads, and the denormalized dashboard export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.clock import minute_id
from voltlake.operators.constraints import validate_star_schema
from voltlake.operators.facts import (
    closing_price_aggregates,
    finalize_metrics,
    metric_aggregates,
    aggregate_per_minute,
    time_dimension,
    with_price_position,
    build_zone_partials,
)
from voltlake.operators.joins import join_dimension
from voltlake.operators.versions import EFFECTIVE_DATE, join_as_of_minute
from voltlake.plans.dimensions.locations import location_history_scd2
from voltlake.schemas import FACT_METRICS, MINUTE, TIMESTAMP_TYPE
from voltlake.session import materialize
from voltlake.sinks.layers import (
    LOCATION_DIMENSION,
    STAR_PRICES,
    TIME_DIMENSION,
    ZONE_FACTS,
)
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.archive import read_table
from voltlake.sources.feeds import read_readings, stream_messages
from voltlake.sources.star import read_facts, read_star_table, read_dimensions
from voltlake.streaming.prices import build_price_versions
from voltlake.streaming.runner import Runner
from voltlake.streaming.star import lookup_price_keys, start_star

# Each dimension's join key, followed by the attributes shown on the dashboard.
DISPLAY_ATTRIBUTES = {
    "stored_locations": ("location_id", "grid_zone", "location_name"),
    "stored_times": ("time_id", "hour", "day_of_week", "is_weekend"),
    "stored_prices": ("price_id", "price_value"),
}
DASHBOARD_DATASET = Table(
    "dashboard_dataset",
    {
        "fact_id": "bigint",
        MINUTE: TIMESTAMP_TYPE,
        "hour": "int",
        "day_of_week": "int",
        "is_weekend": "boolean",
        "grid_zone": "string",
        "location_name": "string",
        "price_value": "double",
        **FACT_METRICS,
    },
    key=("fact_id",),
    date_sql=MINUTE,
)


def star_schema_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the time and price dimensions and the per-minute facts that reference them.

    One scan of the readings feeds all three tables. A price version is keyed by its first minute,
    so keys are stable across reruns. Fails on duplicate keys or orphaned foreign keys.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    readings = with_price_position(read_readings(spark, data_dir))
    minute_aggs = materialize(
        aggregate_per_minute(
            readings, *metric_aggregates(), *closing_price_aggregates()
        )
    )
    enriched_facts = (
        _write_star_schema(warehouse, minute_aggs, minute_aggs)
        .join(warehouse.read(TIME_DIMENSION), "time_id", "left")
        .join(warehouse.read(STAR_PRICES), "price_id", "left")
    )
    return enriched_facts.select(
        "time_id",
        MINUTE,
        "day_of_week",
        "avg_power_kw",
        "event_count",
        "price_id",
        "price_value",
        F.col(EFFECTIVE_DATE).alias("price_effective_date"),
    )


def zone_star_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all three dimensions and the per-zone, per-minute facts that reference them.

    Each fact references the location and price versions in effect at the start of its minute, or
    null if none existed yet. Fails on duplicate keys or orphaned foreign keys.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    meters = read_table(spark, data_dir, "meters")
    zone_partials = materialize(
        build_zone_partials(read_readings(spark, data_dir), meters, priced=True)
    )
    minute_aggs = materialize(
        zone_partials.groupBy(MINUTE).agg(*closing_price_aggregates())
    )
    locations = location_history_scd2(spark, data_dir, warehouse.root)

    facts = zone_partials.select(*ZONE_FACTS.key, *finalize_metrics())
    facts_with_location = join_as_of_minute(
        facts, locations, ["grid_zone"], MINUTE, "location_id"
    )
    stored_facts = _write_star_schema(
        warehouse, facts_with_location.select("*", "version.location_id"), minute_aggs
    )
    return stored_facts.select(
        "grid_zone", "time_id", MINUTE, *FACT_METRICS, "price_id", "location_id"
    )


def topic_to_dashboard_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
    topic: str | None = None,
) -> DataFrame:
    """Stream the topic into per-zone facts with time, location and price foreign keys.

    Messages are read from the ``kafka://`` address in ``topic`` if given, otherwise from
    ``data_dir``, which also provides the meter and location tables. Late events update both facts
    and prices. Validates referential integrity, then returns the stored facts joined with their
    dimension attributes.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    meters = read_table(spark, data_dir, "meters")
    warehouse.store(LOCATION_DIMENSION, read_table(spark, data_dir, "stored_locations"))
    runner = Runner.beside(warehouse, continuous, topic or data_dir)
    start_star(
        stream_messages(spark, runner.source), meters, warehouse, runner
    ).awaitTermination()

    _validate_stored_star(warehouse)
    locations = warehouse.read(LOCATION_DIMENSION).select(
        "location_id", "location_name"
    )
    prices = warehouse.read(STAR_PRICES).select("price_id", "price_value")
    facts_with_location = join_dimension(
        warehouse.read(ZONE_FACTS), locations, "location_id"
    )
    enriched_facts = join_dimension(facts_with_location, prices, "price_id")
    return enriched_facts.select(
        *ZONE_FACTS.key,
        "time_id",
        "location_id",
        "location_name",
        "price_value",
        *FACT_METRICS
    )


def star_dataset_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the facts and their dimension attributes to a denormalized table partitioned by day.

    Facts with null or orphaned foreign keys are retained with null attributes.
    """
    enriched_facts = read_facts(spark, data_dir)
    for table, (id_column, *attributes) in DISPLAY_ATTRIBUTES.items():
        dimension = read_star_table(spark, data_dir, table).select(
            id_column, *attributes
        )
        enriched_facts = join_dimension(enriched_facts, dimension, id_column)
    return ParquetWarehouse(spark, warehouse_dir).store(
        DASHBOARD_DATASET, enriched_facts
    )


def _write_star_schema(
    warehouse: ParquetWarehouse, facts: DataFrame, minute_aggs: DataFrame
) -> DataFrame:
    """Overwrite the facts and price history, extend the time dimension, and validate the keys."""
    warehouse.insert_missing(TIME_DIMENSION, time_dimension(minute_aggs, MINUTE))
    price_history = warehouse.store(STAR_PRICES, build_price_versions(minute_aggs))
    foreign_keys = lookup_price_keys(minute_aggs, price_history).withColumn(
        "time_id", minute_id(MINUTE)
    )
    stored_facts = warehouse.store(ZONE_FACTS, facts.join(foreign_keys, MINUTE))
    _validate_stored_star(warehouse)
    return stored_facts


def _validate_stored_star(warehouse: ParquetWarehouse) -> None:
    # Wrap the key in a struct so that a null zone is compared like any other value.
    facts = warehouse.read(ZONE_FACTS).withColumn("key", F.struct(*ZONE_FACTS.key))
    validate_star_schema(facts, ["key"], read_dimensions(warehouse))
