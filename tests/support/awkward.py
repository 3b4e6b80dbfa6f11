"""Generate a small archive with frequent nulls, ties, duplicates, boundary values and device skew.

All values, including the malformed payloads, are synthetic test data.
"""

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta

from tests.support.archives import to_unix_seconds
from voltlake.schemas import SCHEMAS
from voltlake.sources.payloads import PAYLOAD_FIELDS

# Just before leap-day midnight, evening peak start and end, and daylight; plus an unset clock.
BASE_TIMESTAMPS = (
    datetime(2024, 2, 29, 23, 58),
    datetime(2024, 3, 2, 16, 58),
    datetime(2024, 3, 3, 22, 58),
    datetime(2024, 3, 10, 6, 58),
    datetime(1970, 1, 1),
)
STORED_BASE_TIMESTAMPS = (
    datetime(2024, 2, 16, 23, 58),
    datetime(2024, 2, 23, 23, 58),
    datetime(2024, 2, 29, 23, 58),
)
DEVICE_IDS = (7, 7, 7, 0, -1, 2**40, 99, None)
ZONES = ("Z-1", "Z-1", "Z-1", "z-1", "Z-1 ", "Z-2", "Z-3", "", None)
LOCATION_NAMES = ("North", "North", "north", "North ", "Ørsted", "", None)
MEASUREMENT_VALUES = {
    "voltage_v": (
        230.0,
        231.3,
        229.1,
        218.5,
        218.4,
        207.0,
        206.9,
        100.0,
        300.0,
        99.99,
        300.01,
    ),
    "current_a": (
        200.0,
        210.0,
        300.0,
        100.0,
        500.0,
        500.01,
        0.0,
        1000.0,
        -0.01,
        1000.01,
    ),
    "power_kw": (46.0, 69.0, 23.0, 50.5, 48.25, 0.5, 0.0, 500.0, -0.01, 500.01),
    "reactive_power_kvar": (0.0, 20.05),
    "power_factor": (1.0, 1.0, 0.9, 0.0, -0.8, 1.04),
    "solar_kw": (0.0, 12.5, 300.0, 345.0, -3.0),
    "wind_kw": (0.0, 33.5, 200.0, 267.0, -40.0),
    "grid_in_kw": (0.0, 46.0, 12.5),
    "grid_out_kw": (0.0, 254.0),
    "voltage_fluct_pct": (0.0, 0.57, -5.0, -5.01, -10.0, -10.01),
    "fault_indicator": (
        "normal",
        "unstable",
        "bad",
        "blackout",
        "Bad ",
        "",
        "3",
        "prüfung",
    ),
    "fault_num": (0, 0, 1, 2, 3, 3, -1, 9),
    "temperature_c": (18.0, 24.5, 31.2, -40.0),
    "humidity_pct": (60.0, 25.0, 98.0, 0.0, 109.0),
    "price_gbp": (0.12, 0.12, 0.12, 0.12, 0.06, 0.35, 0.0, -0.02, 2.4),
}
MALFORMED_PAYLOADS = (
    None,
    "",
    " \t\r\n",
    "heartbeat",
    "null",
    "17",
    '"ping"',
    '[{"power_kw": 1}]',
    '{"power_kw": 1',
    "{'power_kw': 1}",
    '{"power_kw": NaN}',
    '{"power_kw": 1,}',
    '{"power_kw": 1} trailing',
    '{"power_kw": 1}{"power_kw": 2}',
)
EDGE_CASE_JSON_OBJECTS = (
    "{}",
    '{"power_kw": 1, "power_kw": "x"}',
    '{"Power_KW": 5, "link": {"power_kw": 1}}',
)
EDGE_CASE_JSON_VALUES = (
    "12.5",
    True,
    [1],
    {"power_kw": 3},
    7,
    2.5,
    2**31,
    1709380800000,
)


class _RandomDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def one_of(self, values: Sequence):
        return self.maybe(self.choice(values))

    def time(self) -> datetime:
        offset = timedelta(
            seconds=5 * self.randrange(60), microseconds=self.choice((0, 0, 0, 1))
        )
        return self.choice(BASE_TIMESTAMPS) + offset

    def arrival(self) -> datetime:
        return self.choice(BASE_TIMESTAMPS[:-1]) + timedelta(
            seconds=self.randrange(100)
        )

    def minute(self) -> datetime:
        return self.choice(STORED_BASE_TIMESTAMPS) + timedelta(
            minutes=self.randrange(6)
        )

    def ids(self, count: int) -> list[int]:
        return self.sample(range(-5, 2 * count), count)

    def measurements(self, table: str) -> dict:
        return {
            name: self.one_of(MEASUREMENT_VALUES[name])
            for name in MEASUREMENT_VALUES
            if name in SCHEMAS[table]
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        """Add duplicates and shuffle, with one row repeated to make up about a third of the result."""
        complete_row = next(row for row in rows if None not in row.values())
        rows = (
            rows
            + self.sample(rows, len(rows) // 10)
            + [complete_row] * (len(rows) // 2)
        )
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    return {
        "topic_messages": _messages(rng),
        "meter_readings": [
            _generate_reading(rng, reading_id) for reading_id in rng.ids(900)
        ],
        "sensor_samples": rng.with_copies(
            [_generate_sample(rng, sample_id) for sample_id in rng.ids(400)]
        ),
        "meters": [
            {"device_id": device_id, "grid_zone": rng.choice(ZONES)}
            for device_id in (7, 0, -1, 2**40, 5)
        ],
        "zone_changes": rng.with_copies(
            [_generate_zone_change(rng, change_id) for change_id in rng.ids(120)]
        ),
        "stored_facts": [
            {"fact_id": fact_id, **_generate_fact(rng)} for fact_id in rng.ids(200)
        ],
        "fact_updates": rng.with_copies(
            [
                {"update_id": update_id, **_generate_fact(rng)}
                for update_id in rng.ids(90)
            ]
        ),
        "stored_locations": [
            _generate_location(rng, location_id) for location_id in rng.ids(30)
        ],
        "stored_prices": [_generate_price(rng, price_id) for price_id in rng.ids(30)],
        "stored_times": [
            _generate_calendar_row(rng, minute)
            for minute in sorted({rng.minute() for _ in range(20)})
        ],
    }


def _generate_reading(rng: _RandomDataGenerator, reading_id: int) -> dict:
    return {
        "reading_id": reading_id,
        "device_id": rng.choice(DEVICE_IDS),
        "event_time": rng.maybe(rng.time()),
        "received_at": rng.arrival(),
        **rng.measurements("meter_readings"),
    }


def _generate_sample(rng: _RandomDataGenerator, sample_id: int) -> dict:
    return {
        "sample_id": sample_id,
        "device_id": rng.choice(DEVICE_IDS),
        "sampled_at": rng.maybe(rng.time()),
        "received_at": rng.arrival(),
        **rng.measurements("sensor_samples"),
    }


def _generate_payload(rng: _RandomDataGenerator) -> str:
    values = {
        "epoch_seconds": to_unix_seconds(rng.time()),
        **rng.measurements("meter_readings"),
    }
    payload = {
        field.name: (
            rng.choice(EDGE_CASE_JSON_VALUES)
            if rng.random() < 0.03
            else values[field.column]
        )
        for field in rng.sample(PAYLOAD_FIELDS, rng.choice((16, 16, 14)))
    }
    return json.dumps(payload, indent=rng.choice((None, None, 1))) + rng.choice(
        ("", "", "\n")
    )


def _messages(rng: _RandomDataGenerator) -> list[dict]:
    payloads = [_generate_payload(rng) for _ in range(250)]
    payloads += [
        *rng.sample(payloads, 80),
        *MALFORMED_PAYLOADS,
        *EDGE_CASE_JSON_OBJECTS,
    ]
    offsets = [*rng.sample(range(450), len(payloads) - 1), 2**40]
    return [
        {
            "kafka_partition": rng.choice((0, 0, 0, 0, 1, 5)),
            "kafka_offset": offset,
            "received_at": rng.arrival(),
            "device_id": rng.choice((7, 7, None)),
            "payload": payload,
        }
        for offset, payload in zip(offsets, payloads)
    ]


def _generate_zone_change(rng: _RandomDataGenerator, change_id: int) -> dict:
    return {
        "change_id": change_id,
        "grid_zone": rng.choice((*ZONES, "Z-NEW")),
        "location_name": rng.choice(LOCATION_NAMES),
        "changed_at": rng.one_of((rng.time(), rng.minute())),
    }


def _generate_fact(rng: _RandomDataGenerator) -> dict:
    return {
        "time_id": rng.maybe(int(rng.minute().strftime("%Y%m%d%H%M"))),
        "location_id": rng.one_of(range(8)),
        "price_id": rng.one_of(range(20)),
        "aggregated_timestamp": rng.maybe(rng.minute()),
        "avg_power_kw": rng.one_of(MEASUREMENT_VALUES["power_kw"]),
        "max_fault_num": rng.one_of(range(4)),
        "total_solar_generated": rng.one_of(MEASUREMENT_VALUES["solar_kw"]),
        "avg_temperature_c": rng.one_of(MEASUREMENT_VALUES["temperature_c"]),
        "event_count": rng.one_of((12, 1, 0, -3)),
    }


def _generate_scd_fields(rng: _RandomDataGenerator) -> dict:
    return {
        "effective_date": rng.maybe(rng.minute()),
        "expiry_date": rng.choice((rng.minute(), None)),
        "is_current": rng.choice((True, False, None)),
    }


def _generate_location(rng: _RandomDataGenerator, location_id: int) -> dict:
    attributes = {
        "grid_zone": rng.choice(ZONES),
        "location_name": rng.choice(LOCATION_NAMES),
    }
    return {"location_id": location_id, **attributes, **_generate_scd_fields(rng)}


def _generate_price(rng: _RandomDataGenerator, price_id: int) -> dict:
    price = rng.one_of(MEASUREMENT_VALUES["price_gbp"])
    return {"price_id": price_id, "price_value": price, **_generate_scd_fields(rng)}


def _generate_calendar_row(rng: _RandomDataGenerator, minute: datetime) -> dict:
    fields = ("year", "month", "day", "hour", "minute")
    return {
        "time_id": int(minute.strftime("%Y%m%d%H%M")),
        **{name: rng.maybe(getattr(minute, name)) for name in fields},
        "day_of_week": rng.one_of(range(8)),
        "is_weekend": rng.choice((True, False, None)),
    }
