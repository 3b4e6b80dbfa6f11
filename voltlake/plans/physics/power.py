"""Power, grid flow, voltage and energy metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltlake.functions import electrical
from voltlake.functions.clock import REPORTING_INTERVAL_SECONDS
from voltlake.functions.common import all_not_null
from voltlake.functions.faults import DROP_THRESHOLD_PCT, SAG_THRESHOLD_PCT
from voltlake.operators.ranking import lowest_id_per_key
from voltlake.sources.feeds import read_distinct_samples, valid_readings

HOURS_PER_READING = REPORTING_INTERVAL_SECONDS / 3600
# Maps each energy column to the power column it is integrated from.
ENERGIES = {
    "demand_kwh": "power_kw",
    "solar_kwh": "solar_kw",
    "wind_kwh": "wind_kw",
    "import_kwh": "grid_in_kw",
    "export_kwh": "grid_out_kw",
}


def power_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each sample's apparent, real and reactive power."""
    apparent = electrical.apparent_power()
    real = apparent * F.col("power_factor")
    return read_distinct_samples(
        spark, data_dir, "device_id", *electrical.POWER_INPUT_COLUMNS
    ).select(
        "sample_id",
        "device_id",
        apparent.alias("apparent_kva"),
        real.alias("power_kw"),
        electrical.reactive_power(apparent, real).alias("reactive_power_kvar"),
    )


def grid_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grid import and export power for each sample."""
    demand = electrical.real_power()
    samples = read_distinct_samples(
        spark, data_dir, *electrical.POWER_INPUT_COLUMNS, "solar_kw", "wind_kw"
    )
    return samples.select(
        "sample_id",
        demand.alias("power_kw"),
        electrical.renewable_power().alias("renewable_kw"),
        electrical.grid_import(demand).alias("grid_in_kw"),
        electrical.grid_export(demand).alias("grid_out_kw"),
    )


def voltage_deviation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each device's deviation from nominal voltage per day, and count drops and sags."""
    required_columns = ("sampled_at", "voltage_v")
    samples = read_distinct_samples(
        spark, data_dir, "device_id", *required_columns
    ).where(all_not_null(*required_columns))
    fluctuation = F.col("fluctuation")
    is_sag = fluctuation < SAG_THRESHOLD_PCT
    return (
        samples.withColumn("fluctuation", electrical.voltage_fluctuation())
        .groupBy("device_id", F.to_date("sampled_at").alias("sample_date"))
        .agg(
            F.count("*").alias("samples"),
            F.min(fluctuation).alias("min_fluct_pct"),
            F.max(fluctuation).alias("max_fluct_pct"),
            F.avg(F.abs(fluctuation)).alias("mean_abs_fluct_pct"),
            F.count_if((fluctuation < DROP_THRESHOLD_PCT) & ~is_sag).alias("drops"),
            F.count_if(is_sag).alias("sags"),
        )
    )


def device_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid readings into daily energy and import cost per device.

    Each reading covers one reporting interval. Readings are deduplicated, and gaps aren't filled.
    """
    readings = valid_readings(spark, data_dir, "event_time").select(
        "event_time", "device_id", "reading_id", "price_gbp", *ENERGIES.values()
    )
    hourly_rates = {
        **ENERGIES,
        "import_cost_gbp": F.col("grid_in_kw") * F.col("price_gbp"),
    }
    return (
        lowest_id_per_key(readings, ["event_time", "device_id"], "reading_id")
        .groupBy("device_id", F.to_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("readings"),
            *(
                (F.sum(rate) * HOURS_PER_READING).alias(name)
                for name, rate in hourly_rates.items()
            ),
        )
    )
