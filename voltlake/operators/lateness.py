"""Detect late-arriving readings using a watermark derived from earlier arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.clock import SECONDS_PER_MINUTE, period_start, seconds
from voltlake.functions.common import all_not_null
from voltlake.operators.lookups import preceding_max
from voltlake.operators.timeline import Timeline
from voltlake.sources.feeds import ARRIVAL_ORDER


def with_prior_max_event_time(readings: DataFrame) -> DataFrame:
    """Drop null event times and add ``newest``, the maximum event time among earlier arrivals."""
    arrivals = Timeline.of(readings, [], ARRIVAL_ORDER).where(
        all_not_null("event_time")
    )
    return arrivals.annotate(newest=preceding_max("event_time")).frame()


def minute_end(timestamp: Column | str) -> Column:
    """Return the end of the one-minute window containing the timestamp."""
    return period_start("minute", timestamp) + seconds(SECONDS_PER_MINUTE)


def is_window_closed(max_event_time: Column, delay_seconds: int) -> Column:
    """Return whether the watermark (max event time minus delay) has closed the reading's window."""
    return F.coalesce(
        minute_end("event_time") <= max_event_time - seconds(delay_seconds),
        F.lit(False),
    )
