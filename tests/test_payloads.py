"""Tests that decoding matches a strict JSON parser on valid, malformed and fuzzed payloads.

All payloads here, including the corrupted ones, are synthetic test data.
"""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.support.awkward import MALFORMED_PAYLOADS, EDGE_CASE_JSON_OBJECTS
from voltlake.sources.payloads import PAYLOAD_FIELDS, parse_messages, rejection_reason

JSON_VALUE_LITERALS = (
    *(
        "0",
        "-0",
        "7",
        "2.0",
        "1e2",
        "1E-2",
        "2147483647",
        "2147483648",
        "-2147483648",
        "1e999",
    ),
    *(
        "9" * 25,
        "0." + "1" * 45,
        "01",
        "+1",
        ".5",
        "1.",
        "0x1",
        "Infinity",
        "-Infinity",
    ),
    *(
        '"12.5"',
        '"NaN"',
        '""',
        '"true"',
        '"-"',
        '"{}"',
        '"[1]"',
        r'"a\"}\u00e9"',
        '"a\tb"',
    ),
    *("true", "false", "null", "True", "[]", "[1]", "{}", '{"power_kw": 1}'),
)
PAYLOAD_TEMPLATES = (
    *(
        " %s\r\n",
        "\N{BOM}%s",
        "\f%s",
        "%s\x00",
        "%s}",
        "%s]",
        "%s,",
        "%s,1",
        "%s null",
        "[%s]",
    ),
    *("/* note */%s", "%s // note"),
)
VALID_PAYLOAD = '{"timestamp": 1709380800.25, "power_kw": 46, "fault_indicator": "bad", "fault_num": 2}'


def generate_corrupted_payloads(count):
    rng = random.Random(0)
    for _ in range(count):
        chars = list(VALID_PAYLOAD)
        for _ in range(rng.choice((1, 1, 2))):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randrange(2)] = rng.choice(
                ("", *'{}[]",:\\ \n.-e0é')
            )
        yield "".join(chars)


PAYLOADS = [
    *MALFORMED_PAYLOADS,
    *EDGE_CASE_JSON_OBJECTS,
    *(template % VALID_PAYLOAD for template in PAYLOAD_TEMPLATES),
    *(
        f'{{"wind_kw": 1, "{name}": {literal}, "solar_kw": 2}}'
        for name in ("power_kw", "fault_num", "fault_indicator", "undeclared")
        for literal in JSON_VALUE_LITERALS
    ),
    r'{"power\u005fkw": 3}',
    '{"power_kw": "x", "power_kw": 4}',
    '{"power_kw": 4, "power_kw": null}',
    json.dumps({"note": "x" * 100_000, "humidity_%": 61.5}),
    *generate_corrupted_payloads(2000),
]


def refuse(constant):
    raise ValueError(constant)


def parse_strictly(payload):
    """Return the parsed JSON object, or the rejection reason if the payload is not one."""
    if not (payload or "").strip(" \t\r\n"):
        return "empty"
    try:
        value = json.loads(payload, parse_constant=refuse)
    except ValueError:
        return "malformed"
    return value if isinstance(value, dict) else "not_object"


def coerce_value(value, data_type):
    if data_type == "string":
        return value if isinstance(value, str) else None
    if data_type == "int":
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


@pytest.fixture
def messages(spark):
    return spark.createDataFrame([(payload,) for payload in PAYLOADS], "payload string")


@pytest.mark.parametrize(
    "columns", [None, ["power_kw"], []], ids=["all", "one", "none"]
)
def test_decoded_fields_match_strict_parser(messages, columns):
    fields = [
        field for field in PAYLOAD_FIELDS if columns is None or field.column in columns
    ]
    rows = parse_messages(messages, columns).collect()
    assert len(rows) == len(PAYLOADS)
    for row in rows:
        event = parse_strictly(row.payload)
        assert row.is_decoded == isinstance(event, dict), row.payload
        for name, column, data_type in fields:
            expected = (
                coerce_value(event.get(name), data_type) if row.is_decoded else None
            )
            assert row[column] == expected, row.payload


def test_rejection_reasons_match_strict_parser(messages):
    rejected_df = parse_messages(messages, []).where("NOT is_decoded")
    reasons = rejected_df.select(
        "payload", rejection_reason(F.col("payload"))
    ).collect()
    assert {reason for _, reason in reasons} == {"empty", "malformed", "not_object"}
    for payload, reason in reasons:
        assert reason == parse_strictly(payload), payload


def test_fractional_seconds_beyond_double_precision_are_truncated(spark):
    payloads = [
        ('{"timestamp": 1709380859.99999999}',),
        ('{"timestamp": 60, "a": 0.9999}',),
    ]
    parsed_df = parse_messages(spark.createDataFrame(payloads, "payload string"))
    assert [row.event_time.second for row in parsed_df.collect()] == [59, 0]


def test_payloads_exceeding_spark_parser_limits_are_rejected_as_malformed(spark):
    def make_large_payloads(depth, num_digits, key_length):
        fields = [
            ("a", "[" * depth + "]" * depth),
            ("a", "1" * num_digits),
            ("a" * key_length, "1"),
        ]
        return [(f'{{"{name}": {value}}}',) for name, value in fields]

    payloads = make_large_payloads(900, 1_000, 50_000) + make_large_payloads(
        1_200, 1_500, 60_000
    )
    parsed_df = parse_messages(spark.createDataFrame(payloads, "payload string"))
    reason = F.when(~F.col("is_decoded"), rejection_reason(F.col("payload")))
    assert [row[0] for row in parsed_df.select(reason).collect()] == [None] * 3 + [
        "malformed"
    ] * 3
