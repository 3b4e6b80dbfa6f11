"""Power, grid flow and voltage deviation expressions. All propagate null inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltlake.functions.common import positive_part

NOMINAL_VOLTAGE_V = 230.0
# Number of decimal places in the derived values that devices report.
REPORTED_DECIMALS = 2
POWER_INPUT_COLUMNS = ("voltage_v", "current_a", "power_factor")


def apparent_power() -> Column:
    """Compute apparent power in kVA from ``voltage_v`` and ``current_a``."""
    return F.col("voltage_v") * F.col("current_a") / 1000


def real_power() -> Column:
    """Compute real power in kW from ``voltage_v``, ``current_a`` and ``power_factor``."""
    return F.col("voltage_v") * F.col("current_a") * F.col("power_factor") / 1000


def reactive_power(apparent_kva: Column, real_kw: Column) -> Column:
    """Compute reactive power in kVAr, or 0 if the inputs don't form a valid power triangle."""
    reactive_kvar = F.sqrt(apparent_kva * apparent_kva - real_kw * real_kw)
    return F.when(apparent_kva <= F.abs(real_kw), 0.0).otherwise(reactive_kvar)


def renewable_power() -> Column:
    """Compute on-site generation in kW from ``solar_kw`` and ``wind_kw``."""
    return F.col("solar_kw") + F.col("wind_kw")


def grid_import(demand: Column) -> Column:
    """Compute demand in excess of on-site generation, in kW."""
    return positive_part(demand - renewable_power())


def grid_export(demand: Column) -> Column:
    """Compute on-site generation in excess of demand, in kW."""
    return positive_part(renewable_power() - demand)


def voltage_deviation() -> Column:
    """Compute the signed percentage deviation of ``voltage_v`` from the nominal voltage."""
    return (F.col("voltage_v") - NOMINAL_VOLTAGE_V) / NOMINAL_VOLTAGE_V * 100


def round_for_reporting(value: Column) -> Column:
    """Round to reporting precision, with ties rounded away from zero."""
    return F.round(value, REPORTED_DECIMALS)


def voltage_fluctuation() -> Column:
    """Return the voltage deviation at reporting precision, as used by the fault rules."""
    return round_for_reporting(voltage_deviation())
