"""Helpers for reading and writing Parquet test archives without Spark."""

import json
from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from voltlake.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
HOUR, DAY = 3_600, 86_400
# A Saturday.
NOON = datetime(2024, 3, 2, 12)
DEFAULT_MEASUREMENTS = {"power_kw": 50.0, "voltage_v": 230.0, "current_a": 200.0}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def to_unix_seconds(timestamp: datetime) -> float:
    return timestamp.replace(tzinfo=UTC).timestamp()


def make_reading(reading_id: int, seconds: float, **overrides) -> dict:
    """Build a valid reading for device 1 with no arrival delay, then apply ``overrides``."""
    timestamps = {"event_time": at(seconds), "received_at": at(seconds)}
    return {
        "reading_id": reading_id,
        "device_id": 1,
        **timestamps,
        **DEFAULT_MEASUREMENTS,
        **overrides,
    }


def sample(sample_id: int, seconds: float, **overrides) -> dict:
    """Build a 46 kW sample for device 1 with no arrival delay, then apply ``overrides``."""
    timestamps = {"sampled_at": at(seconds), "received_at": at(seconds)}
    measurements = {"voltage_v": 230.0, "current_a": 200.0, "power_factor": 1.0}
    return {
        "sample_id": sample_id,
        "device_id": 1,
        **timestamps,
        **measurements,
        **overrides,
    }


def make_message(offset: int, payload: dict | str | None, **overrides) -> dict:
    payload_text = json.dumps(payload) if isinstance(payload, dict) else payload
    metadata = {"kafka_partition": 0, "kafka_offset": offset, "received_at": at(offset)}
    return {**metadata, "device_id": 1, "payload": payload_text, **overrides}


def event(offset: int, seconds: float, **members) -> dict:
    """Build a message with a valid event payload. ``members`` add or override JSON fields."""
    return make_message(
        offset,
        {"timestamp": to_unix_seconds(at(seconds)), **DEFAULT_MEASUREMENTS, **members},
    )


def append_rows(folder: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Append rows to an archive table as one Parquet file. Missing columns default to null."""
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    name = f"part-{len(list(path.iterdir()))}.parquet"
    # Spark ignores hidden files, so a running stream never reads a partially written file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path / f".{name}")
    (path / f".{name}").rename(path / name)


def write_archive(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given rows to an archive and return its path. Unspecified tables are empty."""
    for table in SCHEMAS:
        append_rows(folder, table, tables.get(table, []))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def group_by_device(rows: Iterable[dict], *order_by: str) -> list[list[dict]]:
    """Group rows by device, then deduplicate and sort each group on the ``order_by`` columns."""
    rows_by_device = defaultdict(dict)
    for row in rows:
        rows_by_device[row["device_id"]][tuple(row[name] for name in order_by)] = row
    return [
        [series[sort_key] for sort_key in sorted(series)]
        for series in rows_by_device.values()
    ]


def complete(rows: Iterable[dict], *columns: str) -> list[dict]:
    """Return the rows with no nulls in ``columns``."""
    return [row for row in rows if all(row[name] is not None for name in columns)]


def valid_readings(folder: str, *columns: str) -> list[dict]:
    """Return the archive's readings with in-range measurements and no nulls in ``columns``."""
    return [
        row
        for row in complete(
            read_rows(folder, "meter_readings"), *DEFAULT_MEASUREMENTS, *columns
        )
        if 0 <= row["power_kw"] <= 500
        and 100 <= row["voltage_v"] <= 300
        and 0 <= row["current_a"] <= 1000
    ]
