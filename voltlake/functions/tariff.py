"""Dynamic pricing based on supply and demand, in GBP per kWh."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltlake.functions.electrical import renewable_power

# Pricing coefficients, and the kW scales used to normalise demand and renewable generation.
BASE_PRICE_GBP = 0.11
DEMAND_COEFFICIENT = 0.08
RENEWABLE_COEFFICIENT = -0.06
PEAK_SURCHARGE_GBP = 0.04
DEMAND_SCALE_KW = 400.0
RENEWABLE_SCALE_KW = 250.0
# First and last hour of the evening peak, inclusive.
PEAK_HOURS = (17, 22)


def is_peak(timestamp: Column | str) -> Column:
    """Check whether the timestamp is between 17:00 (inclusive) and 23:00 (exclusive)."""
    return F.hour(timestamp).between(*PEAK_HOURS)


def surcharge(is_peak_hour: Column) -> Column:
    """Return the surcharge during peak hours, otherwise 0."""
    return F.when(is_peak_hour, PEAK_SURCHARGE_GBP).otherwise(0.0)


def price_terms(demand: Column, timestamp: Column | str) -> dict[str, Column]:
    """Return the three pricing formula inputs. Requires ``solar_kw`` and ``wind_kw`` columns."""
    return {
        "demand": demand / DEMAND_SCALE_KW,
        "renewable": renewable_power() / RENEWABLE_SCALE_KW,
        "peak": is_peak(timestamp).cast("double"),
    }


def target_price(demand: Column, timestamp: Column | str) -> Column:
    """Compute the target price before smoothing and clamping."""
    terms = price_terms(demand, timestamp)
    return (
        BASE_PRICE_GBP
        + DEMAND_COEFFICIENT * terms["demand"]
        + RENEWABLE_COEFFICIENT * terms["renewable"]
        + PEAK_SURCHARGE_GBP * terms["peak"]
    )
