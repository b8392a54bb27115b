"""Ratios and rounding that give the same result under any partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    coalesce,
    greatest,
    least,
    lit,
    percentile_approx,
    rint,
    try_divide,
    when,
)

TICKS_PER_POINT = 10_000
NOISE_ROUNDING_DECIMALS = 9


def to_ticks(points: Column) -> Column:
    """Convert points to fixed-point ticks: integer values that a double represents exactly."""
    return rint(points.cast("double") * TICKS_PER_POINT)


def percentage(part: Column, whole: Column) -> Column:
    """Return the double nearest to ``100 * part / whole``, or null if ``whole`` is null or zero.

    Both must be integer-valued, such as counts or ticks, so that only the division rounds. Adding
    zero normalises negative zero.
    """
    return try_divide(100 * part, whole) + 0.0


def round_float_noise(value: Column) -> Column:
    """Round off floating-point noise so that ``value`` can be ranked or compared to a threshold.

    Uses only double arithmetic; ``round`` would convert each value to a decimal and back.
    """
    scale_factor = 10.0**NOISE_ROUNDING_DECIMALS
    return rint(value * scale_factor) / scale_factor + 0.0


def clamp(value: Column, low, high) -> Column:
    """Clamp ``value`` between two constants, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def share(points: Column, max_points: Column) -> Column:
    """Return the fraction of the maximum points earned, clamped between 0 and 1."""
    return clamp(try_divide(points.cast("double"), max_points.cast("double")), 0.0, 1.0)


def nearest_whole(value: Column) -> Column:
    """Round ``value`` to an integer using half-even rounding."""
    return bround(value).cast("int")


def coalesce_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with zero."""
    return coalesce(value, lit(0))


def approx_quantiles(value: str, percentiles: Sequence[int]) -> list[Column]:
    """Return approximate percentile aggregates named ``p10``, ``p50`` and so on.

    Each is a value from the data, with a rank error of at most 0.1%. They share one mergeable
    sketch, so no group is ever sorted or held fully in memory.
    """
    estimates = percentile_approx(value, [pct / 100 for pct in percentiles], 1000)
    return [estimates[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)]
