"""Dollar formatting that rounds a double's exact binary value to match browser behaviour.

Spark's built-in formatting rounds the shortest decimal representation instead, so it would
format 1.005, which is stored as 1.00499999999999989..., as 1.01.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.numbers import is_finite, integer_divide

_LIMB_DIGITS = 18
_LIMB_BASE = 10**_LIMB_DIGITS
_MAX_DOUBLE_LIMBS = 18


def format_price(price: Column) -> Column:
    """Format a price as ``$1.23`` or ``$-1.23``, or return null if it is not finite."""
    amount = F.abs(price)
    cents = _round_to_cents(amount % 1)
    dollars = F.when(
        amount < 2.0**62,
        (amount.cast("long") + integer_divide(cents, 100)).cast("string"),
    ).otherwise(_format_large_double(amount))
    label = F.concat(
        F.when(price < 0, "$-").otherwise("$"),
        dollars,
        F.lit("."),
        F.lpad((cents % 100).cast("string"), 2, "0"),
    )
    return F.when(is_finite(price), label)


def _round_to_cents(fraction: Column) -> Column:
    """Convert a fraction of a dollar to 0-100 cents, rounding half up.

    Any fraction near or above half a cent is an exact multiple of 2**-60. The multiplication is
    split into two 30-bit halves to avoid overflowing a long.
    """
    fixed_point = (fraction * 2.0**60).cast("long")
    high = F.shiftright(fixed_point, 30)
    low = fixed_point % 2**30
    return F.shiftright(high * 100 + F.shiftright(low * 100, 30) + 2**29, 30)


def _format_large_double(amount: Column) -> Column:
    """Return the exact decimal digits of a double that is too large for a long.

    The mantissa is doubled repeatedly using multi-precision arithmetic.
    """
    exponent = (F.floor(F.log2(amount)) - 56).cast("int")
    mantissa = (amount / F.pow(F.lit(2.0), exponent)).cast("long")
    zeros = F.array_repeat(F.lit(0).cast("long"), _MAX_DOUBLE_LIMBS - 1)

    def double_limbs(limbs: Column, _step: Column) -> Column:
        def double_with_carry(limb: Column, index: Column) -> Column:
            carry = integer_divide(F.get(limbs, index + 1) * 2, _LIMB_BASE)
            return limb * 2 % _LIMB_BASE + F.coalesce(carry, F.lit(0))

        return F.transform(limbs, double_with_carry)

    limbs = F.aggregate(
        F.sequence(F.lit(1), exponent), F.array_append(zeros, mantissa), double_limbs
    )
    padded = F.transform(
        limbs, lambda limb: F.lpad(limb.cast("string"), _LIMB_DIGITS, "0")
    )
    return F.ltrim(F.array_join(padded, ""), F.lit("0"))
