"""Input table schemas. They are declared explicitly and never inferred from the files."""

from collections.abc import Mapping

# Timestamps are timezone-naive and interpreted as UTC.
TIMESTAMP_TYPE = "timestamp_ntz"
MESSAGES = "topic_messages"
# The column that holds the start of a fact's one-minute window.
MINUTE = "aggregated_timestamp"

MEASUREMENTS = {
    "voltage_v": "double",
    "current_a": "double",
    "power_kw": "double",
    "reactive_power_kvar": "double",
    "power_factor": "double",
    "solar_kw": "double",
    "wind_kw": "double",
    "grid_in_kw": "double",
    "grid_out_kw": "double",
    "voltage_fluct_pct": "double",
    "fault_indicator": "string",
    "fault_num": "int",
    "temperature_c": "double",
    "humidity_pct": "double",
    "price_gbp": "double",
}
FACT_METRICS = {
    "avg_power_kw": "double",
    "max_fault_num": "int",
    "total_solar_generated": "double",
    "avg_temperature_c": "double",
    "event_count": "bigint",
}
VALIDITY_COLUMNS = {
    "effective_date": TIMESTAMP_TYPE,
    "expiry_date": TIMESTAMP_TYPE,
    "is_current": "boolean",
}
_FACT_KEYS = {
    "time_id": "bigint",
    "location_id": "bigint",
    "price_id": "bigint",
    MINUTE: TIMESTAMP_TYPE,
}

SCHEMAS = {
    MESSAGES: {
        "kafka_partition": "int",
        "kafka_offset": "bigint",
        "received_at": TIMESTAMP_TYPE,
        "device_id": "bigint",
        "payload": "string",
    },
    "meter_readings": {
        "reading_id": "bigint",
        "device_id": "bigint",
        "event_time": TIMESTAMP_TYPE,
        "received_at": TIMESTAMP_TYPE,
        **MEASUREMENTS,
    },
    "sensor_samples": {
        "sample_id": "bigint",
        "device_id": "bigint",
        "sampled_at": TIMESTAMP_TYPE,
        "received_at": TIMESTAMP_TYPE,
        "voltage_v": "double",
        "current_a": "double",
        "power_factor": "double",
        "solar_kw": "double",
        "wind_kw": "double",
        "temperature_c": "double",
        "humidity_pct": "double",
        "price_gbp": "double",
    },
    "meters": {
        "device_id": "bigint",
        "grid_zone": "string",
        "installed_at": TIMESTAMP_TYPE,
    },
    "zone_changes": {
        "change_id": "bigint",
        "grid_zone": "string",
        "location_name": "string",
        "changed_at": TIMESTAMP_TYPE,
    },
    "stored_facts": {"fact_id": "bigint", **_FACT_KEYS, **FACT_METRICS},
    "fact_updates": {"update_id": "bigint", **_FACT_KEYS, **FACT_METRICS},
    "stored_locations": {
        "location_id": "bigint",
        "grid_zone": "string",
        "location_name": "string",
        **VALIDITY_COLUMNS,
    },
    "stored_prices": {
        "price_id": "bigint",
        "price_value": "double",
        **VALIDITY_COLUMNS,
    },
    "stored_times": {
        "time_id": "bigint",
        "year": "int",
        "month": "int",
        "day": "int",
        "hour": "int",
        "minute": "int",
        "day_of_week": "int",
        "is_weekend": "boolean",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
