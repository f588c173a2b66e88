"""Number parsing and formatting for dirty data. These functions never fail on bad input."""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    call_function,
    concat,
    floor,
    greatest,
    isnan,
    lit,
    log2,
    lpad,
    pmod,
    regexp_replace,
    split,
    when,
    zip_with,
)

# At or above this magnitude, Spark's formatter replaces a double's trailing digits with zeros.
_EXACT_FORMAT_LIMIT = 2.0**45
_MAX_INTEGER_DIGITS = sys.float_info.max_10_exp + 1


def number(text: Column) -> Column:
    """Parse decimal text as a double, allowing NaN and infinity. Return null if unparsable."""
    return text.try_cast("double")


def finite_number(text: Column) -> Column:
    """Parse like ``number``, but also return null for NaN and infinity."""
    return finite_or_null(number(text))


def number_between(text: Column, low: float, high: float) -> Column:
    """Parse like ``number``, but return null outside the inclusive range ``low`` to ``high``."""
    return _null_if_out_of_range(number(text), low, high)


def whole_number(text: Column) -> Column:
    """Parse and truncate toward zero; return null if unparsable, non-finite or beyond 64 bits."""
    return truncate_to_long(number(text))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return _null_if_out_of_range(value, -sys.float_info.max, sys.float_info.max)


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero; return null if it is non-finite or overflows a long."""
    return _null_if_out_of_range(
        value, -(2.0**63), math.nextafter(2.0**63, 0)
    ).cast("long")


def mean_or_zero(total: Column, count: Column) -> Column:
    """Return ``total / count`` if the count is positive, otherwise 0."""
    return when(count > 0, total / count).otherwise(0.0)


def two_decimals(value: Column) -> Column:
    """Format a double to two decimal places, rounding its exact binary value half to even.

    For example, 2.675 is stored as a slightly smaller value and formats as ``2.67``, whereas
    ``round``, ``bround`` and ``format_string`` give 2.68.
    """
    magnitude = F.abs(value)
    sign = when(value < 0, "-").otherwise("")
    return (
        when(magnitude < _EXACT_FORMAT_LIMIT, _format_number(value, "0.00"))
        .when(isnan(value), "nan")
        .when(magnitude == math.inf, concat(sign, lit("inf")))
        .otherwise(
            concat(
                sign, _integer_digits(magnitude), _format_number(magnitude % 1, ".00")
            )
        )
    )


def floor_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def _null_if_out_of_range(value: Column, low: float, high: float) -> Column:
    return when(value.between(low, high), value)


def _format_number(value: Column, pattern: str) -> Column:
    return call_function("format_number", value, lit(pattern))


def _integer_digits(magnitude: Column) -> Column:
    """Format the integer part exactly by repeatedly doubling the mantissa's decimal digits."""
    exponent = greatest(floor(log2(magnitude)) - 56, lit(0)).cast("int")
    mantissa = (magnitude / F.pow(2, exponent)).cast("long").cast("string")
    digits = split(lpad(mantissa, _MAX_INTEGER_DIGITS, "0"), "").cast("array<int>")

    def double_digits(acc: Column, _: Column) -> Column:
        shifted = F.slice(acc, 2, _MAX_INTEGER_DIGITS)
        return zip_with(
            acc,
            shifted,
            lambda digit, right: digit * 2 % 10 + when(right >= 5, 1).otherwise(0),
        )

    exact_digits = aggregate(array_repeat(lit(0), exponent), digits, double_digits)
    return regexp_replace(array_join(exact_digits.cast("array<string>"), ""), "^0+", "")
