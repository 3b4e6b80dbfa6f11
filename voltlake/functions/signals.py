"""Physical limits and smoothing parameters for slowly varying signals."""

import sys
from typing import NamedTuple

UNBOUNDED = (-sys.float_info.max, sys.float_info.max)

# Minimum and maximum value of each signal.
SIGNAL_LIMITS = {
    "solar_kw": (0.0, 300.0),
    "wind_kw": (0.0, 200.0),
    "humidity_pct": (25.0, 98.0),
    "price_gbp": (0.06, 0.35),
}


class Smoothing(NamedTuple):
    """Parameters of the exponential moving average ``y = inertia * y + (1 - inertia) * x``.

    y is initialised to ``start`` and clamped to ``limits`` after each step. Nulls are skipped.
    """

    inertia: float
    start: float
    limits: tuple[float, float] = UNBOUNDED

    def unlimited(self) -> "Smoothing":
        """Return a copy with clamping disabled."""
        return self._replace(limits=UNBOUNDED)


# Decay factor (inertia), initial value and limits of each smoothed signal.
SMOOTHING_PARAMS = {
    "solar_kw": Smoothing(0.6, 0.0, SIGNAL_LIMITS["solar_kw"]),
    "temperature_c": Smoothing(0.85, 24.0),
    "humidity_pct": Smoothing(0.8, 60.0, SIGNAL_LIMITS["humidity_pct"]),
    "price_gbp": Smoothing(0.85, 0.12, SIGNAL_LIMITS["price_gbp"]),
}
SMOOTHED_COLUMNS = {name: f"smooth_{name}" for name in SMOOTHING_PARAMS}
