"""Schema, decoding and encoding of JSON event payloads.

A payload is decodable if it is exactly one strictly valid JSON object. Missing or mistyped fields
decode to null, unknown fields are ignored, and a duplicate key takes its last value.
``from_json`` alone is too lenient for these rules, while variant parsing takes three times as
long. So ``from_json`` is the fast path, and variant parsing is the fallback for ambiguous payloads.
"""

import sys
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.clock import from_epoch_seconds
from voltlake.functions.common import bind, optimizer_barrier
from voltlake.schemas import to_ddl


class PayloadField(NamedTuple):
    """A payload field's JSON key, output column name and Spark type."""

    name: str
    column: str
    kind: str = "double"


# The sixteen event fields, in the order in which devices send them.
PAYLOAD_FIELDS = (
    PayloadField("timestamp", "epoch_seconds"),
    PayloadField("voltage_v", "voltage_v"),
    PayloadField("current_a", "current_a"),
    PayloadField("power_kw", "power_kw"),
    PayloadField("reactive_power_kvar", "reactive_power_kvar"),
    PayloadField("power_factor", "power_factor"),
    PayloadField("solar_kw", "solar_kw"),
    PayloadField("wind_kw", "wind_kw"),
    PayloadField("grid_in_kw", "grid_in_kw"),
    PayloadField("grid_out_kw", "grid_out_kw"),
    PayloadField("voltage_fluct_%", "voltage_fluct_pct"),
    PayloadField("fault_indicator", "fault_indicator", "string"),
    PayloadField("fault_num", "fault_num", "int"),
    PayloadField("temperature_c", "temperature_c"),
    PayloadField("humidity_%", "humidity_pct"),
    PayloadField("electricity_price_gbp_per_kwh", "price_gbp"),
)
TIMESTAMP = PAYLOAD_FIELDS[0]

JSON_WHITESPACE = " \t\r\n"
_CORRUPT_RECORD_COLUMN = "_corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# from_json coerces any JSON value into a string field. These prefixes indicate possible coercion.
_MAYBE_NON_STRING_PATTERN = r'^([-0-9\[{"]|true|false)'
# A timestamp can only round up to the next whole second as a double if it contains this substring.
_NEAR_INTEGER_FRACTION = ".9999"


def parse_json_value(payload: Column) -> Column:
    """Parse the payload as a variant; null unless it is exactly one strictly valid JSON value."""
    # Spark ignores content after the first value, so wrap the payload in an array with a hash as
    # an unpredictable sentinel. It is the second element only if just whitespace follows the value.
    sentinel = F.xxhash64(payload)
    wrapped_json = F.concat(
        F.lit("["), payload, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    return bind(
        F.try_parse_json(wrapped_json),
        lambda parsed_array: F.when(
            F.try_variant_get(parsed_array, "$[1]", "bigint") == sentinel,
            F.try_variant_get(parsed_array, "$[0]", "variant"),
        ),
    )


def parse_json_event(payload: Column) -> Column:
    """Parse the payload as a variant object, or return null if it is not decodable."""
    return F.when(_is_braced(_trim_json_whitespace(payload)), parse_json_value(payload))


def matches_json_type(value: Column, data_type: str) -> Column:
    """Check whether a variant's JSON type matches a ``double``, ``int`` or ``string`` column."""
    json_type = F.schema_of_variant(value)
    if data_type == "double":
        return F.substring_index(json_type, "(", 1).isin("DECIMAL", "BIGINT", "DOUBLE")
    if data_type == "int":
        return (json_type == "BIGINT") & value.try_cast("int").isNotNull()
    return json_type == "STRING"


def rejection_reason(payload: Column) -> Column:
    """Classify an undecodable payload as ``empty``, ``not_object`` or ``malformed``."""
    return (
        F.when(payload.isNull() | (_trim_json_whitespace(payload) == ""), "empty")
        .when(parse_json_value(payload).isNotNull(), "not_object")
        .otherwise("malformed")
    )


def parse_messages(
    messages_df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Add ``is_decoded``, ``event_time`` and one column per payload field to every message.

    Pass the required ``columns`` to avoid converting the other fields.
    """
    timestamp_field, *other_fields = PAYLOAD_FIELDS
    fields = [
        timestamp_field,
        *(f for f in other_fields if columns is None or f.column in columns),
    ]
    event = F.col("_event")
    field_exprs = (
        (_finite_or_null(event[f.name]) if f.kind == "double" else event[f.name]).alias(
            f.column
        )
        for f in fields
    )
    return (
        messages_df.select(
            "*", optimizer_barrier(_decode(F.col("payload"), fields)).alias("_event")
        )
        .select(
            *messages_df.columns, event.isNotNull().alias("is_decoded"), *field_exprs
        )
        .withColumn("event_time", from_epoch_seconds(F.col(timestamp_field.column)))
    )


def decode_messages(
    messages_df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Return the decodable messages with ``event_time`` and one column per payload field."""
    return (
        parse_messages(messages_df, columns)
        .where(F.col("is_decoded"))
        .drop("is_decoded")
    )


def to_json_object(fields: Mapping[str, Column]) -> Column:
    """Serialize the fields as a JSON object, including null values."""
    struct_col = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(struct_col, {"ignoreNullFields": "false"})


def encode_event(overrides: Mapping[str, Column]) -> Column:
    """Encode a row as a JSON payload, using ``overrides`` in place of the matching columns."""
    return to_json_object(
        {f.name: overrides.get(f.column, F.col(f.column)) for f in PAYLOAD_FIELDS}
    )


def _decode(payload: Column, fields: Sequence[PayloadField]) -> Column:
    """Decode the payload into a struct of ``fields``, or return null if it is not decodable."""

    def variant_to_struct(event: Column) -> Column:
        field_exprs = (
            _extract_field(event, field).alias(field.name) for field in fields
        )
        null_corrupt_record = F.lit(None).cast("string").alias(_CORRUPT_RECORD_COLUMN)
        return F.when(event.isNotNull(), F.struct(*field_exprs, null_corrupt_record))

    def apply_fallback(parsed: Column) -> Column:
        needs_fallback = parsed.isNull() | parsed[_CORRUPT_RECORD_COLUMN].isNotNull()
        for field in fields:
            if field.kind == "string":
                needs_fallback |= parsed[field.name].rlike(_MAYBE_NON_STRING_PATTERN)
        needs_fallback |= (parsed[TIMESTAMP.name] % 1 == 0) & payload.contains(
            _NEAR_INTEGER_FRACTION
        )
        return F.when(
            needs_fallback, bind(parse_json_event(payload), variant_to_struct)
        ).otherwise(parsed)

    schema = to_ddl(
        {**{f.name: f.kind for f in fields}, _CORRUPT_RECORD_COLUMN: "string"}
    )
    return bind(
        F.when(
            _is_flat_object(payload), F.from_json(payload, schema, _STRICT_JSON_OPTIONS)
        ),
        apply_fallback,
    )


def _extract_field(event: Column, field: PayloadField) -> Column:
    value = F.try_variant_get(event, f"$['{field.name}']", "variant")
    typed = value.try_cast(field.kind)
    if field == TIMESTAMP:
        # Variants are exact to 38 digits, so they reveal if the double rounded to another second.
        whole_seconds = value.try_cast("bigint")
        typed = F.when(
            typed.try_cast("bigint") != whole_seconds, whole_seconds.cast(field.kind)
        ).otherwise(typed)
    return F.when(matches_json_type(value, field.kind), typed)


def _is_braced(text: Column) -> Column:
    return text.startswith("{") & text.endswith("}")


def _trim_json_whitespace(payload: Column) -> Column:
    # Trimming a set of characters is slow, and few payloads need it.
    return F.when(_is_braced(payload), payload).otherwise(
        F.btrim(payload, F.lit(JSON_WHITESPACE))
    )


def _is_flat_object(payload: Column) -> Column:
    """Check for an object whose only closing brace is at the end, ruling out trailing content."""
    text = _trim_json_whitespace(payload)
    without_last_byte = F.substring(text.cast("binary"), 1, F.octet_length(text) - 1)
    return _is_braced(text) & ~without_last_byte.cast("string").contains("}")


def _finite_or_null(number: Column) -> Column:
    """Replace JSON numbers that overflow a double with null so they don't corrupt aggregates."""
    return F.when(F.abs(number) <= sys.float_info.max, number)
