"""Column expressions for monetary amounts, percentages and target statuses."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"
STATUS_ON_TARGET = "CUMPLE"
STATUS_ALERT = "ALERTA"

# In double precision, exp(x) overflows to infinity and exp(-x) underflows to 0 at this value.
_EXPONENT_RANGE = 746

# Number of growth factor powers precomputed as plan literals. Higher powers are computed at runtime.
_TABULATED_POWERS = 128


def round_cents(amount: Column) -> Column:
    """Round a double to cents, applying half-even rounding to the amount in cents."""
    return F.rint(amount * 100) / 100


def sum_money(amount: Column | str) -> Column:
    """Sum a decimal amount exactly. Nulls are ignored, and empty input returns 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)


def future_tuition(tuition: str, terms: str, growth_rate: float) -> Column:
    """Sum ``tuition * (1 + growth_rate) ** i`` for i from 1 to ``terms``.

    ``tuition`` and ``terms`` are SQL expressions. With nonzero growth, the series is always summed term
    by term: typical tuitions often land on half a cent, where the closed-form formula would round the
    other way. The sum stops early only once the power overflows to infinity or underflows to 0, when
    further terms cannot change the result.
    """
    if not growth_rate:
        return F.expr(f"if({terms} < 1, 0D, {tuition} * {terms})")
    factor = 1.0 + growth_rate
    last_term = f"least({terms}, {math.ceil(_EXPONENT_RANGE / abs(math.log(factor)))})"
    powers = ", ".join(f"{factor**term!r}D" for term in range(_TABULATED_POWERS))
    add_term = f"(total, term) -> total + {tuition} * coalesce(get(array({powers}), term), pow({factor!r}D, term))"
    return F.expr(
        f"if({terms} < 1 OR {tuition} = 0, 0D, aggregate(sequence(1, int({last_term})), 0D, {add_term}))"
    )


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` as an unrounded double, or null if ``denominator`` is 0."""
    return F.expr(f"try_divide(100D * {numerator}, {denominator})")


def rounded_percent(numerator: str, denominator: str, decimals: int) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up using exact integer arithmetic."""
    scale = 10**decimals
    scaled_percent = f"(cast({numerator} AS decimal(20,0)) * {200 * scale} + {denominator}) div (2 * {denominator})"
    return F.expr(
        f"cast(cast({scaled_percent} AS decimal(12,0)) / {scale} AS decimal(5,2))"
    )


def target_status(is_met: Column) -> Column:
    """Return the dashboard status label for a met or missed target. Null is treated as an alert."""
    return F.when(is_met, STATUS_ON_TARGET).otherwise(STATUS_ALERT)
