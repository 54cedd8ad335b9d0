"""Lenient numeric helpers: invalid values become null instead of raising, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    rpad,
    substring_index,
    when,
    zeroifnull,
)

# Regex patterns for the numeric literals that the file formats accept.
INTEGER = r"[+-]?[0-9]++"
DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
PLAIN_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?"
JSON_NUMBER = rf"{PLAIN_NUMBER}(?:[eE][+-]?[0-9]++)?"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optionally signed integer as ``data_type``; null on invalid input or overflow."""
    return when(matches_pattern(text, INTEGER), text.try_cast(data_type))


def parse_truncated(
    text: Column, data_type: str, pattern: str = DECIMAL_NUMBER
) -> Column:
    """Parse a number matching ``pattern`` and truncate toward zero; null on mismatch or overflow.

    Truncation is done on the string, without rounding, so the result is exact at any precision.
    """
    integer_part = when(
        matches_pattern(text, PLAIN_NUMBER), substring_index(text, ".", 1)
    )
    integer_part = integer_part.when(
        matches_pattern(text, pattern), _extract_integer_part(text)
    )
    return integer_part.try_cast("bigint").try_cast(data_type)


def _extract_integer_part(number: Column) -> Column:
    """Return the sign and integer digits of a numeric string after applying its exponent."""
    sign = regexp_extract(number, r"\A\s*+(-?)", 1)
    digits = regexp_replace(number, r"\A[^1-9eE]++|[eE].*+|[.\s]", "")
    scale = length(regexp_extract(number, r"\.([0-9]*+)", 1))
    exponent = zeroifnull(
        regexp_extract(number, r"[eE]([+-]?[0-9]++)", 1).try_cast("double")
    )
    # Cap the length at 20 digits, which already overflows every integer type.
    num_digits = least(greatest(length(digits) - scale + exponent, lit(0)), lit(20))
    return concat(sign, lit("0"), rpad(digits, num_digits.cast("int"), "0"))


def lenient_int(value: Column) -> Column:
    """Truncate any value, such as ``' 07'`` or ``3.7``, to a 32-bit integer; null on failure."""
    return parse_truncated(value.cast("string"), "int", rf"\s*+{DECIMAL_NUMBER}\s*+")


def whole_number(value: Column, mode: str = "truncate") -> Column:
    """Convert a number to ``bigint``, or null if it is not finite or has over 18 integer digits.

    ``truncate`` rounds toward zero and ``round`` rounds half away from zero.
    """
    if mode not in ("truncate", "round"):
        raise ValueError(f"Unknown mode {mode!r}; use 'truncate' or 'round'")
    if mode == "round":
        value = F.round(value)
    return when(F.abs(value) < 10**18, value.cast("bigint"))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def to_wide_decimal(count: Column) -> Column:
    """Cast a count to a 38-digit decimal for exact products that would overflow 64 bits."""
    return count.cast("decimal(38,0)")


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)
