"""Price dimension jobs: open-ended snapshots and SCD Type 2 history."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions.common import all_not_null
from voltlake.operators.facts import (
    closing_price_aggregates,
    aggregate_per_minute,
    price_snapshots,
    with_price_position,
)
from voltlake.operators.lookups import following, row_count, row_number
from voltlake.operators.ranking import last_per_key
from voltlake.operators.timeline import Timeline
from voltlake.operators.upserts import merge_action, overlay
from voltlake.operators.versions import (
    EFFECTIVE_DATE,
    close_versions,
    keep_changes,
    build_version_history,
)
from voltlake.schemas import MINUTE
from voltlake.session import materialize
from voltlake.sinks.layers import PRICE_HISTORY, PRICE_SNAPSHOTS
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sources.archive import read_table
from voltlake.sources.feeds import DEVICE_KEY, read_readings, stream_messages
from voltlake.sources.star import read_star_table
from voltlake.streaming.prices import LIVE_PRICE_HISTORY, start_price_history
from voltlake.streaming.runner import Runner

VERSION_COLUMNS = ("price_value", "expiry_date", "is_current")

REPAIRED_PRICES = replace(PRICE_HISTORY, name="dim_price_repaired")
MERGED_SNAPSHOTS = replace(
    PRICE_SNAPSHOTS,
    name="dim_price_merged",
    columns={**PRICE_HISTORY.columns, "was_observed": "boolean"},
    per_load=False,
    defaults={**PRICE_SNAPSHOTS.defaults, "was_observed": "null"},
)


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price versions flagged as current, regardless of their validity dates."""
    return (
        read_star_table(spark, data_dir, "stored_prices")
        .where("is_current")
        .drop("is_current")
    )


def price_snapshot_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the prices observed in each minute into a stored copy of the price dimension.

    Observed prices become open-ended and current. When seeding the copy, rows with a null key
    column are dropped, duplicate keys keep the highest ``price_id``, and a missing ``is_current``
    defaults to true.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    key = MERGED_SNAPSHOTS.key
    archived = read_table(spark, data_dir, "stored_prices").where(all_not_null(*key))
    warehouse.seed(MERGED_SNAPSHOTS, last_per_key(archived, key, ["price_id"]))

    observed = price_snapshots(read_readings(spark, data_dir)).withColumn(
        "was_observed", F.lit(True)
    )
    upsert_observed = partial(
        overlay, keys=key, fixed=["price_id"], version="was_observed"
    )
    warehouse.merge(MERGED_SNAPSHOTS, observed, upsert_observed)

    action = merge_action("price_id", "was_observed").alias("action")
    merged = warehouse.read(MERGED_SNAPSHOTS)
    return merged.select(*key, "price_id", "expiry_date", "is_current", action)


def price_history_scd2(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of the network price, with one numbered version per change.

    Each minute uses the price of its latest reading. Minutes without a price don't close a version.
    """
    readings = read_readings(spark, data_dir, "price_gbp")
    closing_prices = aggregate_per_minute(
        with_price_position(readings), *closing_price_aggregates()
    )
    observed = materialize(
        closing_prices.select(MINUTE, "price_gbp").toDF(EFFECTIVE_DATE, "price_value")
    )
    history = build_version_history(observed, [], "price_value", price_id=row_number())
    stored = ParquetWarehouse(spark, warehouse_dir).store(PRICE_HISTORY, history)
    return stored.select(EFFECTIVE_DATE, "price_id", *VERSION_COLUMNS)


def device_price_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's SCD Type 2 price history and count the distinct event times per version.

    Readings are deduplicated by device and event time, keeping the highest ``reading_id``.
    """
    renames = {"event_time": EFFECTIVE_DATE, "price_gbp": "price_value"}
    observed = (
        Timeline.of(
            read_readings(spark, data_dir).withColumnsRenamed(renames),
            DEVICE_KEY,
            [EFFECTIVE_DATE],
        )
        .where(all_not_null(EFFECTIVE_DATE, "price_value"))
        .one_per_position(F.desc("reading_id"))
    )
    changes = keep_changes(
        observed, "price_value", place=row_number(), places=row_count()
    )
    versions = close_versions(changes, next_place=following("place"))
    reading_count = F.coalesce("next_place", F.col("places") + 1) - F.col("place")
    return versions.select(
        *DEVICE_KEY, EFFECTIVE_DATE, *VERSION_COLUMNS, reading_count.alias("readings")
    )


def price_history_repair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and store the price history with contiguous intervals and one current version.

    Only each row's price and effective date are trusted. Duplicate effective dates keep the
    highest ``price_id``, and rows whose price is unchanged from the previous row are dropped.
    """
    history = repair_prices(read_star_table(spark, data_dir, "stored_prices"))
    return ParquetWarehouse(spark, warehouse_dir).store(REPAIRED_PRICES, history)


def repair_prices(prices: DataFrame) -> DataFrame:
    """Rebuild the history of a price dimension, as described in :func:`price_history_repair`."""
    non_null_prices = prices.where(all_not_null("price_value")).select(
        "price_id", "price_value", EFFECTIVE_DATE
    )
    return build_version_history(
        non_null_prices, [], "price_value", tie_breaker="price_id"
    )


def price_history_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Maintain the price history from the topic. Late events may split or merge older versions."""
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    runner = Runner.beside(warehouse, continuous, data_dir)
    messages = stream_messages(spark, data_dir)
    start_price_history(messages, warehouse, runner).awaitTermination()
    return warehouse.read(LIVE_PRICE_HISTORY).select(EFFECTIVE_DATE, *VERSION_COLUMNS)
