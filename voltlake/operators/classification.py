"""Fault classification using rules that depend on each device's previous power reading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.functions.electrical import real_power, voltage_fluctuation
from voltlake.functions.faults import classify_fault, fault_label
from voltlake.operators.lookups import previous
from voltlake.operators.timeline import Timeline


def with_previous_power(samples: Timeline) -> DataFrame:
    """Add each sample's ``power_kw`` and its per-device lag, ``previous_power_kw``."""
    samples_with_power = samples.with_columns(power_kw=real_power())
    return samples_with_power.annotate(previous_power_kw=previous("power_kw")).frame()


def with_fault(samples: DataFrame) -> DataFrame:
    """Add ``fault_num`` and ``fault_indicator`` to samples that have ``previous_power_kw``."""
    fault_num = classify_fault(
        F.col("power_kw"), F.col("previous_power_kw"), voltage_fluctuation()
    )
    classified_df = samples.withColumn("fault_num", fault_num)
    return classified_df.withColumn("fault_indicator", fault_label(F.col("fault_num")))


def classify_samples(samples: Timeline) -> DataFrame:
    """Add power and fault class to samples that have voltage, current and power factor."""
    return with_fault(with_previous_power(samples))
