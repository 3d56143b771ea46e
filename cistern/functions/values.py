"""Typed values, for feeds where a field is a string in some records and a number in others.

A typed value is a string tagged with a pipe as its type marker. The marker follows a number, which
keeps its source formatting, and precedes a string: ``12.50|`` is a number and ``|12.50`` a string.
Nulls stay null, and anything else (``true``, an array, an object) is encoded as JSON. Spark's
VARIANT also preserves types, but it reads ``12.50`` back as ``12.5``, which is a different
identifier, and it cannot be a grouping key. Typed values exist only within a query plan; tables
store standard JSON.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cistern.functions import numbers
from cistern.functions.text import WHITE_SPACE, matches

TYPE_MARKER = "|"
# JSON has no infinity literal, but this number overflows to infinity when parsed as a double.
INFINITY = "1e+9999"

_CHARACTERS = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_KEY = rf'"{_CHARACTERS}"\s*+:'
_ZERO = r"-?[0.]++(?:[eE][+-]?[0-9]++)?"
_FALSY = rf"(?:{_ZERO})?\||false|\[\]|\{{\}}"
_ANY_FLOAT = (
    f"{WHITE_SPACE}*+"
    f"(?:{numbers.GROUPED_DECIMAL}|{numbers.INFINITY}|{numbers.NOT_A_NUMBER})"
    f"{WHITE_SPACE}*+"
)


def tag_scalars(json: Column, non_finite: bool = True) -> Column:
    """Encode every string and numeric value in a JSON document as a typed value.

    This preserves types and number formatting that Spark's JSON functions would otherwise lose.
    Each match is anchored to the end of the previous one, so a quote, colon or digit inside a
    string is never treated as JSON syntax, and malformed JSON stays malformed. ``non_finite``
    allows ``NaN`` and ``Infinity``, which are invalid JSON but may appear in staged documents.
    """
    number, first_chars = (
        (f"{_NUMBER}|NaN|-?Infinity", "NI") if non_finite else (_NUMBER, "")
    )
    structure = rf'(?:[^"0-9{first_chars}-]++|{_KEY})*+'
    scalar = rf'"({_CHARACTERS})"|({number})(?!\s*+:)'
    return F.regexp_replace(
        json, rf"\G({structure})(?:{scalar})", f'$1"$3{TYPE_MARKER}$2"'
    )


def untag_scalars(json: Column) -> Column:
    """Restore the JSON encoded by :func:`tag_scalars`."""
    scalar = rf'(")\|({_CHARACTERS}")|"([^|]++)\|"'
    return F.regexp_replace(json, rf'\G((?:[^"]++|{_KEY})*+)(?:{scalar})', "$1$2$3$4")


def from_text(text: Column) -> Column:
    """Encode a string as a typed value."""
    return F.concat(F.lit(TYPE_MARKER), text)


def from_digits(digits: Column) -> Column:
    """Encode a digit string of any length as a typed integer, stripping leading zeros."""
    unpadded = F.regexp_replace(digits, r"\A0+(?=[0-9])", "")
    return F.concat(
        F.when(digits.startswith("0"), unpadded).otherwise(digits), F.lit(TYPE_MARKER)
    )


def from_double(number: Column) -> Column:
    """Encode a double as a typed float using its shortest round-trip representation.

    Zero and magnitudes in [0.0001, 1e16) use fixed-point notation with at least one decimal place.
    Other values use scientific notation, such as ``2e+23`` and ``-2.5e-05``.
    """

    def format_double(value: Column) -> Column:
        fixed_point = F.regexp_replace(
            F.format_string("%.21f", value), "(?<=[0-9])0++$", ""
        )
        # The JVM formats some large doubles with more digits than a round trip requires.
        candidates = F.array(
            *(F.format_string(f"%.{places}e", value) for places in (14, 15, 16))
        )
        shortest = F.filter(candidates, lambda text: text.cast("double") == value)[0]
        return (
            F.when(
                F.abs(value) == math.inf,
                F.when(value > 0, INFINITY).otherwise(f"-{INFINITY}"),
            )
            .when((F.abs(value) >= 1e-4) & (F.abs(value) < 1e16), fixed_point)
            .otherwise(F.regexp_replace(shortest, r"\.?0*e", "e"))
        )

    raw = number.cast("string")
    # Bind the number via a one-element array to avoid duplicating its expression in the plan.
    formatted = F.transform(F.array(number), format_double)[0]
    return F.concat(
        F.when(raw.rlike("[EI]"), formatted).otherwise(raw), F.lit(TYPE_MARKER)
    )


def is_text(value: Column) -> Column:
    """Check whether the typed value is a string."""
    return value.startswith(TYPE_MARKER)


def is_number(value: Column) -> Column:
    """Check whether the typed value is an integer or a float."""
    return ~is_text(value) & value.endswith(TYPE_MARKER)


def is_truthy(value: Column) -> Column:
    """Return false for empty strings, zero, ``false`` and empty containers; null for null."""
    # Only non-empty strings sort after the type marker, so most values skip the regex.
    return (value > TYPE_MARKER) | ~matches(value, _FALSY)


def type_of(value: Column) -> Column:
    """Return ``text``, ``int`` (no fraction or exponent), ``float``, ``null`` or ``other``."""
    return (
        F.when(value.isNull(), "null")
        .when(is_text(value), "text")
        .when(matches(value, r"-?[0-9]++\|"), "int")
        .when(value.endswith(TYPE_MARKER), "float")
        .otherwise("other")
    )


def untag_text(text: Column) -> Column:
    """Strip the type marker from a typed string."""
    return F.substr(text, F.lit(2))


def untag_number(number: Column) -> Column:
    """Strip the type marker from a typed number, leaving its JSON literal."""
    return F.substring_index(number, TYPE_MARKER, 1)


def as_text(value: Column) -> Column:
    """Decode to a string, preserving number formatting. NaN is ``nan`` and infinity is ``inf``."""
    return (
        F.when(is_text(value), untag_text(value))
        .when(value == f"NaN{TYPE_MARKER}", "nan")
        .when(value.isin(f"{INFINITY}{TYPE_MARKER}", f"Infinity{TYPE_MARKER}"), "inf")
        .when(
            value.isin(f"-{INFINITY}{TYPE_MARKER}", f"-Infinity{TYPE_MARKER}"), "-inf"
        )
        .when(value.endswith(TYPE_MARKER), untag_number(value))
        .otherwise(untag_scalars(value))
    )


def as_number(value: Column) -> Column:
    """Cast a typed number to double; null for all other types, including numeric strings."""
    return F.when(is_number(value), untag_number(value).cast("double"))


def as_measure(value: Column) -> Column:
    """Parse the value as ``clean_float`` would, skipping format validation for typed numbers."""
    number = F.when(
        is_number(value) & (value != f"NaN{TYPE_MARKER}"),
        untag_number(value).cast("double"),
    )
    return number.when(is_text(value), numbers.clean_float(untag_text(value)))


def describe(value: Column) -> list[Column]:
    """Expand a typed value into ``kind``, ``text_value`` and ``number_value`` columns."""
    return [
        type_of(value).alias("kind"),
        F.when(is_text(value), untag_text(value)).alias("text_value"),
        F.nanvl(as_number(value), F.lit(None).cast("double")).alias("number_value"),
    ]


def normalize_number(value: Column) -> Column:
    """Canonicalize numbers so that ``1e3`` and ``1000.00`` are the same identifier."""
    # From 0.0001 up, at most 15 digits with no exponent or trailing zero is already canonical.
    needs_reformat = is_number(value) & value.rlike(
        r"[eE]|\.[0-9]*0\||\A(?=.{18}).*\.|0\.0000"
    )
    return (
        F.when(needs_reformat, from_double(untag_number(value).cast("double")))
        .when(value == f"-0{TYPE_MARKER}", f"0{TYPE_MARKER}")
        .otherwise(value)
    )


def infer_float(text: Column, strict: bool = False) -> Column:
    """Encode markup text as a typed float if it parses as one, or as a typed string otherwise.

    ``strict`` accepts only plain decimals, so codes like ``1e3`` or ``+7`` remain strings.
    """
    if strict:
        pattern = numbers.PLAIN_DECIMAL
        number = text.try_cast("double")
    else:
        pattern = _ANY_FLOAT
        number = numbers.clean_float(text, default=float("nan"))
    return F.when(matches(text, pattern), from_double(number)).otherwise(
        from_text(text)
    )


def infer_scalar(text: Column, strict: bool = False) -> Column:
    """Encode markup text as an integer if it is all ASCII digits, else use :func:`infer_float`."""
    return F.when(matches(text, "[0-9]++"), from_digits(text)).otherwise(
        infer_float(text, strict)
    )
