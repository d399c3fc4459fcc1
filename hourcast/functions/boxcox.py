"""The shifted Box-Cox transform (Box and Cox, 1964) and its inverse.

The shifted value is divided by `scale` before exponentiation. This is an affine change to the
result, so it does not affect tree models, but it prevents floating-point precision loss: with
volumes in the billions and a negative exponent, all unscaled values map to the same number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

Number = Column | float


def boxcox(
    value: Column, shift: Number, exponent: Number, scale: Number = 1.0
) -> Column:
    """Apply the Box-Cox transform to `value + shift`. Return null if that sum is not positive."""
    exponent = F.lit(exponent)
    shifted = (value + shift) / scale
    transformed = F.when(exponent == 0, F.ln(shifted)).otherwise(
        F.try_divide(F.pow(shifted, exponent) - 1, exponent)
    )
    return F.when(shifted > 0, transformed)


def inverse_boxcox(
    value: Column, shift: Number, exponent: Number, scale: Number = 1.0
) -> Column:
    """Apply the inverse of `boxcox`.

    Predictions can fall outside the transform's range. Values below the range (positive exponent)
    are clipped to `-shift`; values above it (negative exponent) become null.
    """
    exponent = F.lit(exponent)
    base = 1 + exponent * value
    shifted = (
        F.when(exponent == 0, F.exp(value))
        .when(base > 0, F.pow(base, F.try_divide(F.lit(1.0), exponent)))
        .when((base <= 0) & (exponent > 0), 0.0)
    )
    return shifted * scale - shift
