"""Data quality rules that a reading must pass to enter the silver layer."""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class RangeRule(NamedTuple):
    """A rule requiring a column to be non-null and within an inclusive range."""

    name: str
    column: str
    low: float
    high: float

    @property
    def flag(self) -> str:
        """The quality flag for rows that fail this rule."""
        return f"INVALID_{self.name.upper()}"

    def holds(self) -> Column:
        """Check whether the row passes this rule. The result is never null."""
        value = F.col(self.column)
        return value.isNotNull() & value.between(self.low, self.high)

    def violation(self) -> Column:
        """Return the failure reason, such as ``power_high``, or null if the row passes."""
        value = F.col(self.column)
        return (
            F.when(value.isNull(), f"{self.name}_missing")
            .when(value < self.low, f"{self.name}_low")
            .when(value > self.high, f"{self.name}_high")
        )


# Valid ranges in kW, V and A. A reading is flagged with the first rule that it fails.
POWER_RULE = RangeRule("power", "power_kw", 0.0, 500.0)
VOLTAGE_RULE = RangeRule("voltage", "voltage_v", 100.0, 300.0)
CURRENT_RULE = RangeRule("current", "current_a", 0.0, 1000.0)
VALIDATION_RULES = (POWER_RULE, VOLTAGE_RULE, CURRENT_RULE)
VALIDATED_COLUMNS = tuple(rule.column for rule in VALIDATION_RULES)

OK_FLAG = "OK"
MAX_QUALITY_SCORE = 100


def is_valid() -> Column:
    """Check whether the row passes every rule. The result is never null."""
    return reduce(operator.and_, (rule.holds() for rule in VALIDATION_RULES))


def quality_flag() -> Column:
    """Return the flag of the first failed rule, or ``OK`` if all rules pass."""
    return F.coalesce(
        *(F.when(~rule.holds(), rule.flag) for rule in VALIDATION_RULES), F.lit(OK_FLAG)
    )


def quality_score() -> Column:
    """Return 100 for a valid row, otherwise 0."""
    return is_valid().cast("int") * MAX_QUALITY_SCORE


def failed_rules() -> Column:
    """Every violation, joined by commas, such as ``power_high,current_missing``."""
    return F.concat_ws(",", *(rule.violation() for rule in VALIDATION_RULES))
