"""Dashboard KPI tiles and their trends."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.functions.clock import explode_trend_periods, in_range, window_start
from voltlake.functions.common import all_not_null, positive_part
from voltlake.functions.electrical import renewable_power
from voltlake.functions.faults import BLACKOUT_RISK, is_known_fault
from voltlake.schemas import MINUTE
from voltlake.sinks.parquet import ParquetWarehouse
from voltlake.sinks.table import Table
from voltlake.sources.archive import stream_table
from voltlake.sources.feeds import read_readings, valid_readings
from voltlake.sources.star import read_facts
from voltlake.streaming.minutes import TREND_HOURS, start_hourly_trend
from voltlake.streaming.runner import Runner

RECENT_DAYS = 7
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

TILES = Table(
    "dashboard_tiles",
    {
        "scope": "string",
        "fact_rows": "bigint",
        "avg_power_kw": "double",
        "weighted_power_kw": "double",
        "total_solar_generated": "double",
        "max_fault_num": "int",
        "event_count": "bigint",
        "alert": "boolean",
    },
    key=("scope",),
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Overwrite the stored KPI tiles for all facts and for the latest seven days of data.

    Power is reported as both a simple mean of the minute facts and a mean weighted by event count.
    ``alert`` is true if any fact in scope reached blackout risk.
    """
    tiles = build_headline_tiles(read_facts(spark, data_dir, start, end))
    return ParquetWarehouse(spark, warehouse_dir).store(TILES, tiles)


def build_headline_tiles(facts: DataFrame) -> DataFrame:
    """Compute the :func:`dashboard_refresh` tiles from any fact DataFrame."""
    recent_cutoff = facts.select(
        F.max(MINUTE) - F.make_dt_interval(F.lit(RECENT_DAYS))
    ).scalar()
    scopes = {"all": F.lit(True), f"last_{RECENT_DAYS}_days": F.col("is_recent")}
    totals = facts.withColumn("is_recent", F.col(MINUTE) > recent_cutoff).select(
        *(
            _aggregate_tile(scope, in_scope).alias(scope)
            for scope, in_scope in scopes.items()
        )
    )
    return totals.select(F.inline(F.array(*scopes))).withColumn("alert", is_alert())


def is_alert() -> Column:
    """Return whether ``max_fault_num`` reached blackout risk, treating null as false."""
    return F.coalesce(F.col("max_fault_num") >= BLACKOUT_RISK, F.lit(False))


def kpi_trend(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Roll up facts to hourly and daily grain, with a period-over-period power ratio.

    The ratio is null if the immediately preceding period has no facts; older periods aren't used.
    """
    shared_aggs = [
        F.sum("total_solar_generated").alias("total_solar_generated"),
        F.max("max_fault_num").alias("max_fault_num"),
        F.sum("event_count").alias("event_count"),
    ]
    facts = read_facts(spark, data_dir, start, end)
    hourly_stats = facts.groupBy(window_start("hour", MINUTE).alias("hour_start")).agg(
        F.count("*").alias("fact_rows"),
        F.sum("avg_power_kw").alias("power_sum"),
        F.count("avg_power_kw").alias("power_count"),
        *shared_aggs,
    )
    period_stats = (
        hourly_stats.select(explode_trend_periods("hour_start"), "*")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.try_divide(F.sum("power_sum"), F.sum("power_count")).alias(
                "avg_power_kw"
            ),
            *shared_aggs,
        )
    )
    # Each window partition has at most one row per calendar hour, regardless of the number of facts.
    window = Window.partitionBy("grain").orderBy("period_start")
    period_length = F.make_dt_interval(
        hours=F.when(F.col("grain") == "day", 24).otherwise(1)
    )
    is_adjacent = F.lag("period_start").over(window) + period_length == F.col(
        "period_start"
    )
    previous_power = F.when(is_adjacent, F.lag("avg_power_kw").over(window))
    return period_stats.withColumn(
        "power_vs_previous", F.try_divide("avg_power_kw", previous_power)
    )


def hourly_trend_stream(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Keep stored minute facts and their hourly rollup in sync, even for arbitrarily late readings."""
    warehouse = ParquetWarehouse(spark, warehouse_dir)
    runner = Runner.beside(warehouse, continuous, data_dir)
    readings = stream_table(spark, data_dir, "meter_readings")
    start_hourly_trend(readings, warehouse, runner).awaitTermination()
    return warehouse.read(TREND_HOURS)


def efficiency_index(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute the hourly share of demand covered by local solar and wind.

    Coverage is computed per reading, so one device's surplus doesn't offset another's demand.
    """
    covered_power = positive_part(F.least("power_kw", renewable_power()))
    is_in_range = in_range("event_time", start, end)
    readings = valid_readings(spark, data_dir, "solar_kw", "wind_kw").where(is_in_range)
    hourly_stats = readings.groupBy(
        window_start("hour", "event_time").alias("hour_start")
    ).agg(
        F.count("*").alias("readings"),
        F.sum("power_kw").alias("demand_kw"),
        F.sum(covered_power).alias("covered_kw"),
    )
    return hourly_stats.withColumn(
        "efficiency", F.try_divide("covered_kw", "demand_kw")
    )


def active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and faulty devices per hour and per day.

    Only HyperLogLog sketches are shuffled, and hourly sketches are merged into daily ones.
    """
    device_exprs = {
        "active_devices": F.col("device_id"),
        "faulty_devices": F.when(is_known_fault(), F.col("device_id")),
    }
    readings = read_readings(spark, data_dir, "device_id")
    hourly_sketches = readings.groupBy(
        window_start("hour", "event_time").alias("hour_start")
    ).agg(
        F.count("*").alias("readings"),
        *(
            F.hll_sketch_agg(expr, SKETCH_BITS).alias(name)
            for name, expr in device_exprs.items()
        ),
    )
    return (
        hourly_sketches.select(explode_trend_periods("hour_start"), "*")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in device_exprs
            ),
        )
    )


def _aggregate_tile(scope: str, in_scope: Column) -> Column:
    """Build a struct of one tile's aggregate metrics over the facts matching ``in_scope``."""

    def scoped_col(column: str) -> Column:
        return F.when(in_scope, F.col(column))

    weight = F.when(
        all_not_null("avg_power_kw") & (F.col("event_count") > 0),
        scoped_col("event_count"),
    )
    weighted_power = F.try_divide(F.sum(F.col("avg_power_kw") * weight), F.sum(weight))
    return F.struct(
        F.lit(scope).alias("scope"),
        F.count_if(in_scope).alias("fact_rows"),
        F.avg(scoped_col("avg_power_kw")).alias("avg_power_kw"),
        weighted_power.alias("weighted_power_kw"),
        F.sum(scoped_col("total_solar_generated")).alias("total_solar_generated"),
        F.max(scoped_col("max_fault_num")).alias("max_fault_num"),
        F.sum(scoped_col("event_count")).alias("event_count"),
    )
