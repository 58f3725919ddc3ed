"""Numeric helpers for provider values, which may be missing, quoted, zero or non-finite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept surrounding whitespace, hexadecimal and suffixes such as "1.5d".
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def is_finite(value: Column) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so one comparison suffices."""
    return F.abs(value) < math.inf


def is_positive(value: Column) -> Column:
    """Check that a value is finite and positive, in a form that allows Parquet filter pushdown."""
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double. Return null for anything else, such as "N/A"."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def percentage_change(price: Column, previous: Column) -> Column:
    """Return the unrounded percentage change; null if either price is null or ``previous`` is 0."""
    return F.try_divide(price - previous, previous) * 100


def log_ratio(price: Column, previous: Column) -> Column:
    """Return the log ratio of two positive prices, which is finite even if the ratio overflows."""
    ratio = price / previous
    return F.when(is_positive(ratio), F.ln(ratio)).otherwise(
        F.ln(price) - F.ln(previous)
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without the precision loss of doubles."""
    return F.call_function("div", dividend, F.lit(divisor))


def log2_bucket(size: Column, min_size: float, max_bucket: int) -> Column:
    """Return a log2 bucket: 0 below ``min_size``, 1 up to twice that, capped at ``max_bucket``."""
    clamped = F.greatest(
        F.lit(0.5), F.least(size / min_size, F.lit(2.0 ** (max_bucket - 0.5)))
    )
    return F.when(size.isNotNull(), F.floor(F.log2(clamped)).cast("int") + 1)
