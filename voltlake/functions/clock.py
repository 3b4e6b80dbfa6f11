"""Date and time expressions for UTC timestamps stored as ``timestamp_ntz``."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltlake.functions.common import explode_records

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
# Expected interval between readings from a device.
REPORTING_INTERVAL_SECONDS = 5
# How far the watermark lags behind the latest event time.
WATERMARK_DELAY_SECONDS = 5
# 9999-12-31 23:59:59 in Unix seconds.
MAX_EPOCH_SECONDS = 253_402_300_799
# Sunday (1) and Saturday (7), as numbered by Spark's dayofweek.
WEEKEND_DAYS = (1, 7)


def time_literal(value: date) -> Column:
    """Return a date or datetime as ``timestamp_ntz``. Plain ``lit`` would use the local zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def in_range(time_col: str, start: date | None, end: date | None) -> Column:
    """Check whether the timestamp is in ``[start, end)``. Pass None to omit a bound."""
    start_condition = F.col(time_col) >= time_literal(start) if start else F.lit(True)
    return (
        start_condition & (F.col(time_col) < time_literal(end))
        if end
        else start_condition
    )


def seconds(num_seconds: int) -> Column:
    """Return a day-time interval of ``num_seconds`` seconds."""
    return F.make_dt_interval(secs=F.lit(num_seconds))


def window_start(unit: str, timestamp: Column | str) -> Column:
    """Return the start of the tumbling ``minute``, ``hour`` or ``day`` window, for grouping.

    Much cheaper than :func:`period_start`, but Spark drops rows with a null timestamp.
    """
    return F.window(timestamp, f"1 {unit}")["start"]


def period_start(unit: str, timestamp: Column | str) -> Column:
    """Truncate the timestamp to the ``minute``, ``hour`` or ``day``."""
    return F.date_trunc(unit, timestamp).cast("timestamp_ntz")


def explode_trend_periods(hour_start_col: str) -> Column:
    """Explode an hour into hourly and daily rows with ``grain`` and ``period_start`` columns."""
    return explode_records(
        {"grain": F.lit(unit), "period_start": period_start(unit, hour_start_col)}
        for unit in ("hour", "day")
    )


def quarter_of_day(timestamp: Column | str) -> Column:
    """Return the six-hour bucket: 0 (night), 1 (morning), 2 (afternoon) or 3 (evening)."""
    return (F.hour(timestamp) / 6).cast("int")


def minute_id(timestamp: Column | str) -> Column:
    """Encode the minute as a yyyyMMddHHmm key. Its twelve digits require a bigint."""
    key = F.year(timestamp).cast("bigint")
    for extract_field in (F.month, F.dayofmonth, F.hour, F.minute):
        key = key * 100 + extract_field(timestamp)
    return key


def calendar_fields(timestamp: Column | str) -> list[Column]:
    """Return the time dimension columns for the timestamp, at minute grain."""
    return [
        minute_id(timestamp).alias("time_id"),
        F.year(timestamp).alias("year"),
        F.month(timestamp).alias("month"),
        F.dayofmonth(timestamp).alias("day"),
        F.hour(timestamp).alias("hour"),
        F.minute(timestamp).alias("minute"),
        F.dayofweek(timestamp).alias("day_of_week"),
        F.dayofweek(timestamp).isin(*WEEKEND_DAYS).alias("is_weekend"),
    ]


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert the timestamp to microseconds since the Unix epoch."""
    return F.unix_micros(F.to_timestamp(timestamp))


def row_order_key(timestamp: Column | str, id_col: str) -> Column:
    """Build a numeric sort key that orders rows by timestamp, then by a bigint id.

    A numeric key allows hash aggregation, whereas a struct would force Spark to sort all rows.
    """
    ids_per_microsecond = F.expr(f"{2**64}BD")
    return epoch_micros(timestamp).cast("decimal(19,0)") * ids_per_microsecond + F.col(
        id_col
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (epoch_micros(end) - epoch_micros(start)) / MICROS_PER_SECOND


def from_epoch_seconds(epoch_seconds: Column) -> Column:
    """Convert Unix seconds to a timestamp, truncating fractions; null outside years 1970-9999."""
    whole_seconds = epoch_seconds.try_cast("bigint")
    timestamp = F.timestamp_seconds(whole_seconds).cast("timestamp_ntz")
    return F.when(whole_seconds.between(0, MAX_EPOCH_SECONDS), timestamp)
