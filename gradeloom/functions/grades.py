"""The 1 to 10 grade scale: two linear segments that meet at the cut score, which maps to 5.5."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, sequence, try_divide, when

from gradeloom.functions.arithmetic import clamp, round_float_noise, share

LOWEST_GRADE = 1
PASS_GRADE = 5.5
HIGHEST_GRADE = 10
_HALF_SCALE = PASS_GRADE - LOWEST_GRADE


def points_to_grade(points: Column, max_points: Column, cut_pct: Column) -> Column:
    """Convert ``points`` to a grade. Null if any input is null or the maximum is not positive.

    The grade is rounded to nine decimals, so that points exactly at the cut score always pass.
    """
    margin_pct = 100 * share(points, max_points) - cut_pct
    segment_width = when(margin_pct < 0, cut_pct).otherwise(100 - cut_pct)
    return when(
        max_points > 0,
        round_float_noise(
            PASS_GRADE + _HALF_SCALE * try_divide(margin_pct, segment_width)
        ),
    )


def grade_to_points(grade: Column, max_points: Column, cut_pct: Column) -> Column:
    """Convert ``grade`` to points, from 0 to the maximum. Null if the scale is undefined.

    A decimal ``grade`` is converted in exact arithmetic, so that printed boundaries do not
    depend on floating-point error.
    """
    cut = cut_to_decimal(cut_pct)
    pass_grade = Decimal(PASS_GRADE)
    lower_segment = clamp(grade, LOWEST_GRADE, pass_grade) - LOWEST_GRADE
    upper_segment = clamp(grade, pass_grade, HIGHEST_GRADE) - pass_grade
    scaled_pct = (lower_segment * cut + upper_segment * (100 - cut)).cast(
        "decimal(20,17)"
    )
    return when(
        max_points > 0,
        (scaled_pct * max_points / int(100 * _HALF_SCALE)).cast("double"),
    )


def grade_range(
    whole_grade: Column, max_points: Column, cut_pct: Column
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of a whole grade, in points."""
    half = Decimal("0.5")
    return (
        grade_to_points(whole_grade - half, max_points, cut_pct),
        grade_to_points(whole_grade + half, max_points, cut_pct),
    )


def is_passing_grade(grade: Column) -> Column:
    """Check whether ``grade`` is a pass. Null if the grade is null."""
    return grade >= PASS_GRADE


def whole_grades() -> Column:
    """Return an array of all whole grades."""
    return sequence(lit(LOWEST_GRADE), lit(HIGHEST_GRADE))


def pass_points(max_points: Column, cut_pct: Column) -> Column:
    """Return the minimum points needed to pass."""
    return (max_points * cut_to_decimal(cut_pct) / 100).cast("double")


def guess_pct(cut_pct: Column) -> Column:
    """Return the implied guessing score, assuming the cut is halfway between it and full marks."""
    return (2 * cut_to_decimal(cut_pct) - 100).cast("double")


def cut_to_decimal(cut_pct: Column) -> Column:
    """Cast the cut score to its intended decimal value, e.g. 66.7 instead of the nearest double."""
    return cut_pct.try_cast("decimal(18,16)")
