"""Column expressions for parsing, filtering and rounding numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

from holdfast.functions.text import WHITE_SPACE

REPORTED_DECIMALS = 4

_PADDING = f"[{WHITE_SPACE}]*+"
_NUMBER_PATTERN = rf"\A{_PADDING}[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING}\z"


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation. Return null for anything else.

    A cast alone would also accept ``nan``, ``1.5d`` and ``0x1p3``.
    """
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & is_finite(value), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the ratio is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_for_report(value: Column) -> Column:
    """Round a probability or proportion to the precision used in exports and responses.

    Spark's ``round`` converts through a decimal string, which costs as much per row as scoring.
    """
    return rint(value * 10**REPORTED_DECIMALS) / 10**REPORTED_DECIMALS


def reported_metric(value: Column) -> Column:
    """Round a metric half-up to reporting precision, even if floating-point error left it just below a tie."""
    return F.round(F.round(value, 13), REPORTED_DECIMALS)
