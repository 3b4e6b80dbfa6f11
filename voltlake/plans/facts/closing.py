"""Append-only minute facts, written once when the watermark closes their window."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voltlake.functions.clock import WATERMARK_DELAY_SECONDS
from voltlake.operators.facts import METRIC_INPUTS
from voltlake.schemas import FACT_METRICS, MINUTE
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.feeds import ARRIVAL_ORDER, read_readings
from voltlake.streaming.minutes import (
    CLOSED_MINUTES,
    late_input,
    start_closed_minutes,
    timely_readings,
)
from voltlake.streaming.replay import Replay

log = logging.getLogger(__name__)

LATE_INPUT = Table("late_input", {"readings": "bigint", "dropped_readings": "bigint"})


def closed_minute_fact_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Replay the readings in arrival order and append each minute's fact when its window closes.

    Closed windows are never updated. A reading is dropped as late if and only if earlier arrivals
    had already closed its window, regardless of table or cluster size. When the job ends, the
    number of dropped readings is written to the ``late_input`` table and logged.
    """
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    columns = (*METRIC_INPUTS, *ARRIVAL_ORDER)
    drop_late_readings = partial(timely_readings, warehouse, delay_seconds)
    replay = Replay(
        warehouse,
        CLOSED_MINUTES.name,
        data_dir,
        "meter_readings",
        columns,
        admit=drop_late_readings,
    )
    for readings in replay.steps(continuous):
        start_closed_minutes(
            readings, warehouse, replay.runner(), delay_seconds
        ).awaitTermination()

    facts = warehouse.read(CLOSED_MINUTES)
    late_counts = late_input(read_readings(spark, data_dir), facts, delay_seconds)
    log.info(
        "closed minutes: %s", warehouse.store(LATE_INPUT, late_counts).first().asDict()
    )
    return facts.select(MINUTE, "time_id", *FACT_METRICS)
