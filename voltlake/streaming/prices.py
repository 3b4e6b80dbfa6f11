"""Maintain the full SCD Type 2 price history, handling late-arriving events.

A late event can split a closed version or merge two, which can't be determined from the versions
alone. The stream therefore stores each minute's price, rebuilds the versions from the earliest date
in each batch, and rewrites the dates that changed. Each table has at most 1,440 rows per day.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltlake.functions.clock import minute_id, time_literal
from voltlake.functions.common import all_not_null
from voltlake.operators.facts import closing_price_aggregates, aggregate_per_minute
from voltlake.operators.versions import EFFECTIVE_DATE, build_version_history
from voltlake.schemas import MINUTE, TIMESTAMP_TYPE
from voltlake.session import cached, materialize
from voltlake.sinks.layers import KAFKA_POSITION_COLUMNS, STAR_PRICES
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.payloads import decode_messages
from voltlake.streaming.runner import Runner

LIVE_PRICE_HISTORY = replace(STAR_PRICES, name="dim_price_live")
MINUTE_PRICES = Table(
    "minute_prices",
    {MINUTE: TIMESTAMP_TYPE, "price_gbp": "double", "price_position": "decimal(38,0)"},
    key=(MINUTE,),
    date_sql=MINUTE,
)
# Sort key for events within a minute: whole second, then Kafka partition, then offset.
_MESSAGE_POSITION_SQL = (
    f"second(event_time) * {2**96}BD + kafka_partition * {2**64}BD + kafka_offset"
)


def build_price_versions(minute_prices: DataFrame) -> DataFrame:
    """Build the version history of minute prices, using each start minute as a stable ID."""
    observations = minute_prices.where(all_not_null("price_gbp")).select(
        minute_id(MINUTE).alias("price_id"),
        F.col("price_gbp").alias("price_value"),
        F.col(MINUTE).alias(EFFECTIVE_DATE),
    )
    return build_version_history(observations, [], "price_value")


def rebuild_history_since(
    history: DataFrame, minute_prices: DataFrame, since: date
) -> DataFrame:
    """Rebuild the history from ``since`` onward using the minute prices for that period."""
    start = time_literal(since)
    prior_versions = history.where(F.col(EFFECTIVE_DATE) < start)
    is_expired = F.coalesce(F.col("expiry_date") < start, F.lit(False))
    # Also rebuild the version active just before the start, since its expiry date may change.
    active_version = prior_versions.where(~is_expired).select(
        EFFECTIVE_DATE, "price_value"
    )
    observations = minute_prices.select(MINUTE, "price_gbp").union(active_version)
    return prior_versions.where(is_expired).unionByName(
        build_price_versions(observations)
    )


def merge_prices(
    warehouse: ParquetWarehouse, history: Table, events: DataFrame
) -> date | None:
    """Merge events into the history and return the earliest date that may have changed, if any."""
    minute_table = replace(MINUTE_PRICES, name=f"{history.name}_minutes")
    price_events = events.where(all_not_null("price_gbp"))
    with_position = price_events.withColumn(
        "price_position", F.expr(_MESSAGE_POSITION_SQL)
    )
    with cached(
        aggregate_per_minute(with_position, *closing_price_aggregates())
    ) as closing_prices:
        if not (affected_dates := warehouse.dates_of(minute_table, closing_prices)):
            return None
        warehouse.merge(
            minute_table, closing_prices, _merge_latest_prices, affected_dates
        )

    since = date.fromisoformat(min(affected_dates))
    warehouse.recover(history)
    stored = read_versions_since(warehouse, history, since)
    prices = warehouse.read_between(minute_table, since, date.max)
    rebuilt = materialize(history.conform(rebuild_history_since(stored, prices, since)))
    differences = rebuilt.subtract(stored).union(stored.subtract(rebuilt))
    if affected_dates := warehouse.dates_of(history, differences):
        updates = rebuilt.where(F.to_date(EFFECTIVE_DATE).isin(affected_dates))
        warehouse.merge(history, updates, lambda _, new: new, affected_dates)
    return since


def read_versions_since(
    warehouse: ParquetWarehouse, history: Table, since: date
) -> DataFrame:
    """Read versions starting at the effective date of the one active just before ``since``."""
    prior_dates = (
        day for day in reversed(warehouse.dates(history)) if day and day < str(since)
    )
    start = next(
        (day for day in prior_dates if not warehouse.read(history, [day]).isEmpty()),
        since,
    )
    return warehouse.read_between(history, start, date.max)


def start_price_history(
    messages: DataFrame, warehouse: ParquetWarehouse, runner: Runner
) -> StreamingQuery:
    """Merge each micro-batch from the topic into the stored price history."""
    events = decode_messages(messages, ["price_gbp"]).select(
        "event_time", "price_gbp", *KAFKA_POSITION_COLUMNS
    )
    return runner.start(
        LIVE_PRICE_HISTORY.name,
        events,
        lambda batch_df, _: merge_prices(warehouse, LIVE_PRICE_HISTORY, batch_df),
    )


def _merge_latest_prices(stored: DataFrame, new: DataFrame) -> DataFrame:
    return stored.unionByName(new).groupBy(MINUTE).agg(*closing_price_aggregates())
