"""Column expressions for rounding, clipping, log transforms and order-independent sums."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exp,
    expm1,
    log,
    regr_sxx,
    regr_sxy,
    regr_syy,
    rint,
    sqrt,
    try_divide,
    when,
)

# Differences below this are floating-point noise, not a change in the data.
TOLERANCE = 1e-9
# A series with variance below this is treated as constant.
MIN_VARIANCE = 1e-12

_QUANTIZATION_SCALE = float(2**20)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale, round to the nearest integer with ties to even, then unscale."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to the given bounds. Unlike `greatest` and `least`, this preserves nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def exceeds_with_tolerance(value: Column, threshold: float) -> Column:
    """Check whether a value exceeds the threshold by more than the floating-point tolerance."""
    return value > threshold + TOLERANCE


def log_shift(value: Column, offset: Column | float) -> Column:
    """Return ln(value + offset). The offset keeps the result finite for zero values."""
    return log(value + offset)


def inverse_log(
    log_value: Column,
    offset: Column | float,
    mode: Literal["exact", "expm1", "exp"] = "exact",
) -> Column:
    """Invert `log_shift`.

    Only 'exact' is the true inverse. 'expm1' is too low by one and 'exp' does not subtract the
    offset; both exist for comparison with figures published using those back-transforms.
    """
    if mode == "exact":
        return exp(log_value) - offset
    if mode == "expm1":
        return expm1(log_value) - offset
    if mode == "exp":
        return exp(log_value)
    raise ValueError(f"Unknown back-transform {mode!r}")


def split_for_stable_sum(value: Column) -> tuple[Column, Column]:
    """Split a value into a multiple of 2^-20 and a remainder.

    For values in the sensor range, each part leaves spare bits in a double, so many of them can
    be summed without loss of precision.
    """
    quantized = rint(value * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE
    return quantized, value - quantized


def stable_sum(value: Column) -> Column:
    """Return a sum aggregate whose low-order bits do not depend on row order.

    Model fitting amplifies rounding differences, so this keeps models reproducible across runs.
    """
    quantized, remainder = split_for_stable_sum(value)
    return F.sum(quantized) + F.sum(remainder)


def has_variance(value: Column) -> Column:
    """Return an aggregate that checks whether a group's range is at least `TOLERANCE`."""
    return F.max(value) - F.min(value) >= TOLERANCE


def pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over non-null pairs, or null if either side is constant."""
    both_vary = has_variance(when(y.isNotNull(), x)) & has_variance(
        when(x.isNotNull(), y)
    )
    denominator = sqrt(regr_sxx(y, x) * regr_syy(y, x))
    return when(both_vary, try_divide(regr_sxy(y, x), denominator))
