"""Baseline models for solar power, wind power, temperature and humidity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltlake.functions.common import clamp, positive_part
from voltlake.functions.signals import SIGNAL_LIMITS

# Clear-sky model: peak output at noon, and the first and last daylight hour (inclusive).
SOLAR_PEAK_KW = SIGNAL_LIMITS["solar_kw"][1]
DAYLIGHT_HOURS = (7, 17)

# Daily temperature sinusoid: mean, amplitude and the hour at which it rises through the mean.
MEAN_TEMPERATURE_C = 24.0
TEMPERATURE_SWING_C = 9.0
WARMING_HOUR = 5

# Linear humidity model: 90% at 18 degrees Celsius, falling two percentage points per degree.
BASE_HUMIDITY_PCT = 90.0
BASE_HUMIDITY_AT_C = 18.0
HUMIDITY_LOSS_PER_C = 2.0

# Mean-reverting wind model: long-run mean, reversion rate per step and initial value.
MEAN_WIND_KW = 120.0
WIND_REVERSION = 0.1
START_WIND_KW = 100.0


def clear_sky_solar(hour: Column) -> Column:
    """Return the clear-sky solar output in kW for an integer hour of the day."""
    return SOLAR_PEAK_KW * positive_part(F.cos((hour - 12) * math.pi / 12))


def baseline_temperature(hour: Column) -> Column:
    """Return the baseline temperature in degrees Celsius for an integer hour of the day."""
    return MEAN_TEMPERATURE_C + TEMPERATURE_SWING_C * F.sin(
        math.pi * (hour - WARMING_HOUR) / 12
    )


def baseline_humidity(temperature: Column) -> Column:
    """Return the baseline relative humidity in percent for the given temperature."""
    return BASE_HUMIDITY_PCT - HUMIDITY_LOSS_PER_C * (temperature - BASE_HUMIDITY_AT_C)


def expected_wind(previous_wind: Column) -> Column:
    """Predict the next wind output in kW. ``previous_wind`` is null for a device's first sample."""
    wind = F.coalesce(previous_wind, F.lit(START_WIND_KW))
    return clamp(
        wind + WIND_REVERSION * (MEAN_WIND_KW - wind), *SIGNAL_LIMITS["wind_kw"]
    )
