"""Numeric parsing for untrusted strings, and arithmetic that returns null when undefined.

Spark's cast accepts Java literals such as ``12f`` and ``0x1p3``, so every parser here validates
against a regex first. This also avoids the cost of a JVM exception on each failed cast.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cistern.functions.text import WHITE_SPACE, matches


def _build_decimal_pattern(digits: str) -> str:
    return rf"[+-]?(?:{digits}(?:\.(?:{digits})?)?|\.{digits})(?:[eE][+-]?{digits})?"


INTEGER = r"[+-]?[0-9]+"
PLAIN_DECIMAL = r"-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
DECIMAL = _build_decimal_pattern("[0-9]++")
GROUPED_DECIMAL = _build_decimal_pattern("[0-9]++(?:_[0-9]++)*+")
INFINITY = r"[+-]?(?i:infinity|inf)"
NOT_A_NUMBER = r"[+-]?(?i:nan)"


def parse_number(
    text: Column, pattern: str, padding: str = "", to: str = "double"
) -> Column:
    """Parse a string as a number if it fully matches ``pattern``; otherwise return null.

    ``padding`` is a regex character class allowed on either side of the number.
    """
    text = text.cast("string")
    pad = f"{padding}*+" if padding else ""
    stripped = F.regexp_replace(text, f"[_{padding}]", "")
    is_clean = matches(text, pattern) & ~text.contains("_")
    validated = F.when(is_clean, text).when(
        matches(text, f"{pad}(?:{pattern}){pad}"), stripped
    )
    return validated.try_cast(to)


def clean_float(
    text: Column,
    default: float | None = None,
    minimum: float | None = None,
    maximum: float | None = None,
) -> Column:
    """Parse a double leniently, accepting ``.5``, ``5.``, ``1e3``, ``1_000`` and ``inf``.

    Surrounding whitespace is ignored. Return ``default`` for missing or invalid input, NaN, and
    values outside the optional inclusive bounds.
    """
    number = parse_number(text, f"{GROUPED_DECIMAL}|{INFINITY}", WHITE_SPACE)
    if minimum is not None or maximum is not None:
        number = null_out_of_range(number, minimum, maximum)
    return number if default is None else F.coalesce(number, F.lit(float(default)))


def clean_integer(text: Column) -> Column:
    """Parse with :func:`clean_float`, then apply :func:`truncate_to_long`."""
    return truncate_to_long(clean_float(text))


def truncate_to_long(number: Column) -> Column:
    """Truncate a double toward zero; null if infinite or outside the 64-bit range."""
    return F.when(number < 2.0**63, number.try_cast("bigint"))


def coerce_number(text: Column) -> Column:
    """Parse an exported number like :func:`clean_float`, but reject underscores (``1_000``)."""
    return parse_number(text, f"{DECIMAL}|{INFINITY}", r"\s")


def null_out_of_range(
    number: Column, minimum: float | None, maximum: float | None
) -> Column:
    """Replace values outside the inclusive range with null. ``None`` means unbounded."""
    lower_bound = float("-inf") if minimum is None else minimum
    upper_bound = float("inf") if maximum is None else maximum
    return F.when(number.between(lower_bound, upper_bound), number)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return F.when(~F.isnan(number), number)


def is_finite(number: Column) -> Column:
    """Check whether a number is neither NaN nor infinite; null for null."""
    return F.abs(number) < float("inf")


def overflows(number: Column, dtype: DecimalType) -> Column:
    """Check whether a double is NaN, infinite or overflows the decimal type after rounding."""
    half_unit = Decimal(5).scaleb(-dtype.scale - 1)
    return F.abs(number) >= float(10 ** (dtype.precision - dtype.scale) - half_unit)


def sum_or_zero(counts: Column | str) -> Column:
    """Sum the counts in a group, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(counts), F.lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change. An increase is positive even from a negative baseline."""
    return percent(current - previous, F.abs(previous))
