"""Stream the topic into a star schema of zone facts, with valid foreign keys after every batch.

Dimensions are written before the facts that reference them. A late event can change which price
version was active for a minute, so each batch also updates the price keys of affected stored facts.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voltlake.functions.clock import minute_id
from voltlake.functions.common import all_not_null
from voltlake.operators.facts import (
    METRIC_INPUTS,
    PARTIAL_METRICS,
    finalize_metrics,
    merge_partial_metrics,
    time_dimension,
    build_zone_partials,
)
from voltlake.operators.upserts import supersede
from voltlake.operators.versions import join_as_of_minute, null_if_expired
from voltlake.schemas import MINUTE, TIMESTAMP_TYPE
from voltlake.session import cached, materialize
from voltlake.sinks.layers import (
    LOCATION_DIMENSION,
    KAFKA_POSITION_COLUMNS,
    STAR_PRICES,
    TIME_DIMENSION,
    ZONE_FACTS,
)
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.payloads import decode_messages
from voltlake.streaming.prices import merge_prices, read_versions_since
from voltlake.streaming.revisions import RevisionStore, with_revisions
from voltlake.streaming.runner import MicroBatch, Runner

# Partial aggregates (sums and counts) used to compute the fact table's averages.
ZONE_TOTALS = with_revisions(
    Table(
        "zone_running_totals",
        {"grid_zone": "string", MINUTE: TIMESTAMP_TYPE, **PARTIAL_METRICS},
        key=ZONE_FACTS.key,
        date_sql=MINUTE,
    )
)


def start_star(
    messages: DataFrame, meters: DataFrame, warehouse: ParquetWarehouse, runner: Runner
) -> StreamingQuery:
    """Maintain the time dimension, price history and facts. Locations must already be loaded."""
    totals_store = RevisionStore(warehouse, ZONE_TOTALS)
    warehouse.create(ZONE_FACTS)
    warehouse.create(STAR_PRICES)

    def write_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        with cached(batch_df):
            repriced_since = merge_prices(warehouse, STAR_PRICES, batch_df)
            partials = materialize(build_zone_partials(batch_df, meters))
        warehouse.insert_missing(TIME_DIMENSION, time_dimension(partials, MINUTE))
        combined = totals_store.before(micro_batch, partials).unionByName(partials)
        totals = materialize(
            combined.groupBy(*ZONE_FACTS.key).agg(*merge_partial_metrics())
        )
        _upsert_facts(warehouse, totals, repriced_since)
        totals_store.add(micro_batch, totals)

    columns = (*METRIC_INPUTS, "price_gbp")
    events = decode_messages(messages, columns).where(all_not_null("event_time"))
    return runner.start(
        ZONE_TOTALS.name,
        events.select("device_id", *KAFKA_POSITION_COLUMNS, *columns),
        write_batch,
    )


def lookup_price_keys(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the ``price_id`` of the version active at each distinct minute in ``facts``."""
    joined = join_as_of_minute(
        facts.select(MINUTE).distinct(), versions, [], MINUTE, "price_id"
    )
    return joined.select(MINUTE, "version.price_id")


def _upsert_facts(
    warehouse: ParquetWarehouse, totals: DataFrame, since: date | None
) -> None:
    """Rewrite the date partitions that have new totals or stale price keys."""
    warehouse.recover(ZONE_FACTS)
    dates = {
        *warehouse.dates_of(ZONE_FACTS, totals),
        *_find_stale_price_dates(warehouse, since),
    }
    if not dates:
        return
    versions = read_versions_since(
        warehouse, STAR_PRICES, date.fromisoformat(min(dates))
    )
    locations = warehouse.read(LOCATION_DIMENSION).where(all_not_null("grid_zone"))
    facts = totals.select(
        *ZONE_FACTS.key, minute_id(MINUTE).alias("time_id"), *finalize_metrics()
    )
    with_location = join_as_of_minute(
        facts, locations, ["grid_zone"], MINUTE, "location_id"
    )
    updates = with_location.withColumn(
        "location_id", null_if_expired(MINUTE)["location_id"]
    )

    def merge_facts(stored: DataFrame, new: DataFrame) -> DataFrame:
        price_keys = lookup_price_keys(
            stored.select(MINUTE).union(totals.select(MINUTE)), versions
        )
        return (
            supersede(stored, new, ZONE_FACTS.key)
            .drop("price_id")
            .join(price_keys, MINUTE)
        )

    warehouse.merge(ZONE_FACTS, ZONE_FACTS.conform(updates), merge_facts, sorted(dates))


def _find_stale_price_dates(
    warehouse: ParquetWarehouse, since: date | None
) -> list[str]:
    if since is None or warehouse.is_empty(ZONE_FACTS):
        return []
    facts = warehouse.read_between(ZONE_FACTS, since, date.max)
    stored_keys = facts.select(MINUTE, "price_id").distinct()
    expected_keys = lookup_price_keys(
        stored_keys, read_versions_since(warehouse, STAR_PRICES, since)
    )
    return warehouse.dates_of(ZONE_FACTS, stored_keys.subtract(expected_keys))
