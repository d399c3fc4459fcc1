"""Rounding helpers and statistics over short arrays of a forecast's hourly values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIE_TOLERANCE = 1e-9

# Doubles at or above this value have no fractional part and may overflow `floor`.
_MIN_INTEGRAL_DOUBLE = 2.0**52


def round_to_integer(value: Column) -> Column:
    """Round to the nearest integer, half to even. Adding zero normalizes -0.0 to 0.0."""
    return F.rint(value) + 0.0


def round_score(value: Column) -> Column:
    """Round to 2 decimal places, half to even.

    Values within `TIE_TOLERANCE` of a tie are treated as ties, so that floating-point summation
    order does not affect the rounding direction.
    """
    hundredths = value * 100
    nearest_half = F.rint(hundredths * 2) / 2
    is_close = F.abs(hundredths - nearest_half) <= TIE_TOLERANCE * 100
    return round_to_integer(F.when(is_close, nearest_half).otherwise(hundredths)) / 100


def to_count(value: Column, rounding: str = "floor") -> Column:
    """Round a prediction to a non-negative count. Null, NaN and positive infinity become null."""
    rounded = (
        round_to_integer(value)
        if rounding == "half_even"
        else F.floor(value).cast("double")
    )
    return (
        F.when(value < 0, 0.0)
        .when(value < _MIN_INTEGRAL_DOUBLE, rounded)
        .when(value < float("inf"), value)
    )


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column | str) -> Column:
    return array_sum(values) / F.size(values)


def array_squared_deviations(values: Column | str) -> Column:
    """Sum the squared deviations from the array mean, using two passes for numerical stability."""

    def sum_squared_deviations(mean: Column) -> Column:
        return F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)
        )

    # Bind the mean to a lambda argument so it is evaluated once instead of once per element.
    return F.transform(F.array(array_mean(values)), sum_squared_deviations)[0]
