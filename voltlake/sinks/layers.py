"""Table definitions for the bronze, silver and gold layers and the star schema."""

from dataclasses import replace

from voltlake.schemas import (
    FACT_METRICS,
    MINUTE,
    SCHEMAS,
    TIMESTAMP_TYPE,
    VALIDITY_COLUMNS,
)
from voltlake.sinks.table import Table

KAFKA_POSITION_COLUMNS = {"kafka_partition": "int", "kafka_offset": "bigint"}

BRONZE = Table(
    "bronze_raw_data",
    {
        **KAFKA_POSITION_COLUMNS,
        "raw_data": "string",
        "ingestion_timestamp": TIMESTAMP_TYPE,
    },
    key=tuple(KAFKA_POSITION_COLUMNS),
    date_sql="ingestion_timestamp",
    per_load=True,
    required=("raw_data",),
)

SILVER = Table(
    "silver_validated_data",
    {
        **KAFKA_POSITION_COLUMNS,
        "event_timestamp": TIMESTAMP_TYPE,
        "voltage_v": "double",
        "current_a": "double",
        "power_kw": "double",
        "solar_kw": "double",
        "wind_kw": "double",
        "fault_num": "int",
        "fault_indicator": "string",
        "temperature_c": "double",
        "humidity_perc": "double",
        "price_gbp": "double",
        "data_quality_flag": "string",
        "quality_score": "int",
        "processed_timestamp": TIMESTAMP_TYPE,
    },
    key=tuple(KAFKA_POSITION_COLUMNS),
    date_sql="event_timestamp",
    per_load=True,
    defaults={"processed_timestamp": "current_timestamp()"},
)

# Network-wide metrics per minute; several tables share this schema.
MINUTE_TOTALS = Table(
    "minute_totals",
    {"time_id": "bigint", MINUTE: TIMESTAMP_TYPE, **FACT_METRICS},
    key=("time_id", MINUTE),
    date_sql=MINUTE,
)

# The fact table shared by all loads and dashboards. Each load omits the optional columns it cannot
# populate and overwrites existing rows based on its own key columns.
_OPTIONAL_FACT_COLUMNS = {
    "grid_zone": "string",
    "location_id": "bigint",
    "price_id": "bigint",
    "fact_id": "bigint",
    "update_id": "bigint",
}
MINUTE_FACTS = replace(
    MINUTE_TOTALS,
    name="fact_grid_metrics",
    columns={**MINUTE_TOTALS.columns, **_OPTIONAL_FACT_COLUMNS},
    defaults=dict.fromkeys(_OPTIONAL_FACT_COLUMNS, "null"),
)
ZONE_FACTS = replace(MINUTE_FACTS, key=("grid_zone", MINUTE))
LOCATION_FACTS = replace(MINUTE_FACTS, key=("location_id", MINUTE))

# Partitioned by month, since a month of minute-grain rows fits in a small file.
TIME_DIMENSION = Table(
    "dim_time",
    SCHEMAS["stored_times"],
    key=("time_id",),
    date_sql="try_to_timestamp(string(time_id div 1000000), 'yyyyMM')",
    per_load=True,
)

# Simplified price dimension: one row per distinct price per minute; rows never expire.
PRICE_SNAPSHOTS = Table(
    "dim_price",
    {"price_value": "double", **VALIDITY_COLUMNS},
    key=("price_value", "effective_date"),
    date_sql="effective_date",
    per_load=True,
    defaults={"is_current": "true"},
)

# SCD Type 2 price dimension: one version per price change, each expired by the next.
PRICE_HISTORY = Table("dim_price_history", SCHEMAS["stored_prices"], key=("price_id",))
# The price history referenced by the facts' ``price_id`` foreign key.
STAR_PRICES = replace(PRICE_HISTORY, name="star_dim_price", date_sql="effective_date")

LOCATION_DIMENSION = Table(
    "dim_location", SCHEMAS["stored_locations"], key=("location_id",)
)
