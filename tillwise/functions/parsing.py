"""Exact parsers that return null for invalid input instead of failing the job.

Spark's built-in casts are too permissive (non-ASCII digits, time zone suffixes, partial dates),
so every cast is guarded by a regex. Parsed values never pass through floating point.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillwise.functions.text import strip
from tillwise.schemas import AMOUNT, TIMESTAMP_NTZ

_PLAIN_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?\z"
)

# Casting 1e999999999 to decimal throws, and casting 1e-999999999 takes minutes. Values beyond
# these thresholds would overflow any column or round to zero, so they are never cast.
_OVERFLOW_THRESHOLD = 1e20
_UNDERFLOW_THRESHOLD = 1e-20


def parse_amount(text: Column) -> Column:
    """Parse a decimal literal as a monetary amount, rounded half away from zero to four places."""

    def underflow_to_zero(number: Column) -> Column:
        return F.when(_magnitude(number) < _UNDERFLOW_THRESHOLD, "0").otherwise(number)

    fast_path = F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text)
    return fast_path.otherwise(_convert_if_numeric(text, underflow_to_zero)).try_cast(
        AMOUNT
    )


def parse_whole(text: Column, data_type: IntegralType) -> Column:
    """Parse an integer-valued literal, such as ``12``, ``12.0`` or ``1.2e1``, as ``data_type``."""

    def cast_if_integral(number: Column) -> Column:
        significant_digits = _count_significant_digits(number)
        return F.when(significant_digits == 0, 0).when(
            significant_digits <= _count_integer_digits(number),
            number.try_cast("decimal(19,0)").try_cast(data_type),
        )

    fast_path = F.when(text.rlike(_PLAIN_INTEGER_PATTERN), text.try_cast(data_type))
    return fast_path.otherwise(_convert_if_numeric(text, cast_if_integral))


def parse_clock_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm[:ss]``."""
    stripped = strip(text)
    valid_text = F.when(text.rlike(_TIMESTAMP_PATTERN), text).when(
        stripped.rlike(_TIMESTAMP_PATTERN), stripped
    )
    return valid_text.try_cast(TIMESTAMP_NTZ)


def _convert_if_numeric(text: Column, convert: Callable[[Column], Column]) -> Column:
    """Apply ``convert`` to the stripped text if it is a decimal literal, otherwise return null.

    Using a higher-order function strips the text only once, however often ``convert`` references
    it. It also excludes this rare path from codegen, which would otherwise produce code too large
    for the JVM to compile.
    """

    def try_convert(number: Column) -> Column:
        return F.when(
            number.rlike(_NUMBER_PATTERN) & (_magnitude(number) < _OVERFLOW_THRESHOLD),
            convert(number),
        )

    return F.transform(F.array(strip(text)), try_convert)[0]


def _magnitude(number: Column) -> Column:
    return F.abs(number.try_cast("double"))


def _count_significant_digits(number: Column) -> Column:
    """Count the digits in the mantissa, excluding trailing zeros."""
    digits = F.replace(number, F.lit("."))
    return F.length(F.regexp_extract(digits, r"\A[+-]?([0-9]*[1-9])", 1))


def _count_integer_digits(number: Column) -> Column:
    """Count the digits before the decimal point after applying the exponent."""
    exponent = F.regexp_extract(number, r"[eE](.+)", 1).try_cast("double")
    integer_digits = F.length(F.regexp_extract(number, r"\A[+-]?([0-9]*)", 1))
    return integer_digits + F.coalesce(exponent, F.lit(0))
