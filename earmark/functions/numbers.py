"""Exact integer arithmetic that avoids floating-point errors at ties and thresholds."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_wide_decimal(column: Column) -> Column:
    """Cast to ``decimal(38,0)`` for sums and products that would overflow 64 bits."""
    return column.cast("decimal(38,0)")


def floor_div(numerator: Column, denominator: Column) -> Column:
    """Return the floor of the quotient; ``denominator`` must be positive."""
    return F.call_function(
        "div", numerator - F.pmod(numerator, denominator), denominator
    )


def rounded_fraction(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integers and round to ``places`` decimals, with ties away from zero.

    Only the last step uses floating point, so 23/40 gives 0.58 rather than 0.57.
    """
    scale = 10**places
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    scaled_quotient = F.call_function(
        "div",
        to_wide_decimal(numerator) * (2 * scale) + rounding_offset,
        to_wide_decimal(denominator) * 2,
    )
    return scaled_quotient / scale


def meets_min_ratio(
    numerator: Column, denominator: Column, min_ratio: Fraction
) -> Column:
    """Return whether ``numerator`` is at least ``min_ratio`` times ``denominator``."""
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def is_similar(
    intersection_size: Column,
    left_size: Column,
    right_size: Column,
    threshold: Fraction,
) -> Column:
    """Return whether the Jaccard similarity of two sets is at least ``threshold``."""
    return meets_min_ratio(
        intersection_size, left_size + right_size, threshold / (1 + threshold)
    )


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))
