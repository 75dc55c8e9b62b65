"""The Yeo-Johnson power transform (Biometrika, 2000), numerically stable for any exponent.

When nearly all customers buy once, the optimal exponent for frequency is strongly negative, and the
standard formula maps frequencies of 1 and 2 to the same double. In terms of the signed logarithm
``u`` of a value, the transform is the integral of ``exp(p * u)``, where ``p`` is the exponent for
``u >= 0`` and the exponent minus 2 otherwise. Integrating from the *anchor*, the endpoint of the
fitted range with the largest derivative, and dividing by that derivative changes the result only by
a shift and a positive scale factor. Standardization removes both, and values in the fitted range
avoid overflow and catastrophic cancellation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Avoids division by zero at p = 0, where expm1(p * u) / p tends to u. Too small to alter other powers.
_EPSILON = 2.0**-600


def signed_log(value: Column) -> Column:
    """Return ``sign(x) * ln(1 + |x|)``."""
    return F.signum(value) * F.log1p(F.abs(value))


def _power(u: Column, exponent: Column) -> Column:
    return F.when(u < 0, exponent - 2).otherwise(exponent) + _EPSILON


def log_derivative(u: Column, exponent: Column) -> Column:
    """Return the log of the standard transform's derivative with respect to ``u``."""
    return _power(u, exponent) * u


def select_anchor(low: Column, high: Column, exponent: Column) -> Column:
    """Return the signed-log endpoint, ``low`` or ``high``, with the larger derivative."""
    return F.when(
        log_derivative(low, exponent) >= log_derivative(high, exponent), low
    ).otherwise(high)


def yeo_johnson_transform(u: Column, exponent: Column, anchor: Column) -> Column:
    """Return the Yeo-Johnson transform of the value with signed log ``u``, up to shift and scale."""
    power = _power(u, exponent)
    log_scale = log_derivative(anchor, exponent)
    value_at_zero = F.expm1(-log_scale) / _power(anchor, exponent)
    return F.when(
        (u < 0) == (anchor < 0), F.expm1(power * (u - anchor)) / power
    ).otherwise(value_at_zero + F.exp(-log_scale) * F.expm1(power * u) / power)
