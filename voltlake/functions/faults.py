"""Fault classes and classification rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fault numbers and the corresponding device-reported labels, in the same order.
NORMAL, VOLTAGE_DROP, OVERLOAD, BLACKOUT_RISK = range(4)
FAULT_LABELS = ("normal", "unstable", "bad", "blackout")

# Thresholds are exclusive: a value equal to the threshold doesn't trigger the rule.
DROP_THRESHOLD_PCT = -5.0
SAG_THRESHOLD_PCT = -10.0
OVERLOAD_THRESHOLD_A = 500.0
SPIKE_THRESHOLD_RATIO = 0.5


def relative_power_change(power: Column, previous_power: Column) -> Column:
    """Divide the absolute power change by the previous power, flooring the divisor at 1 kW."""
    return F.abs(power - previous_power) / F.greatest(previous_power, F.lit(1.0))


def classify_fault(
    power: Column, previous_power: Column, fluctuation: Column
) -> Column:
    """Return the most severe fault class that applies. Requires a ``current_a`` column.

    A device's first sample has a null previous power, so its only possible fault is an overload.
    """
    has_history = previous_power.isNotNull()
    is_spike = relative_power_change(power, previous_power) > SPIKE_THRESHOLD_RATIO
    return (
        F.when(
            has_history & (is_spike | (fluctuation < SAG_THRESHOLD_PCT)), BLACKOUT_RISK
        )
        .when(F.col("current_a") > OVERLOAD_THRESHOLD_A, OVERLOAD)
        .when(has_history & (fluctuation < DROP_THRESHOLD_PCT), VOLTAGE_DROP)
        .otherwise(NORMAL)
    )


def fault_label(fault_num: Column) -> Column:
    """Return the standard label for a fault number, or null if the number is unknown."""
    return F.get(F.lit(list(FAULT_LABELS)), fault_num)


def has_known_fault_class() -> Column:
    """Check whether ``fault_num`` is one of the four classes, including ``NORMAL``."""
    return F.col("fault_num").between(NORMAL, BLACKOUT_RISK)


def is_known_fault() -> Column:
    """Check whether ``fault_num`` is one of the three faults, excluding ``NORMAL``."""
    return F.col("fault_num").between(VOLTAGE_DROP, BLACKOUT_RISK)
