"""String cleaning and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the separators U+001C to U+001F that legacy exports use as whitespace.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_WORD = r"(?>[!-~\xa1-\xff]+)"

# Placeholders for missing values in source data, and the label we store for a missing value.
NULL_TOKENS = ("none", "null", "n/a", "na")
UNKNOWN = "Unknown"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def clean_string(text: Column) -> Column:
    """Collapse and trim whitespace; null for empty strings and case-insensitive null tokens."""
    text = text.cast("string")
    null_pattern = f"(?i:{'|'.join(NULL_TOKENS)})"
    # Fast path: most strings are already clean, and checking is much cheaper than rewriting.
    is_clean = matches(text, rf"(?!{null_pattern}\z){_WORD}(?: {_WORD})*+")
    is_missing = matches(text, f"{WHITE_SPACE}*+{null_pattern}?{WHITE_SPACE}*+")
    collapsed = F.trim(F.regexp_replace(text, f"{WHITE_SPACE}+", " "))
    return F.when(is_clean, text).when(~is_missing, collapsed)


def truncate(text: Column, max_length: int) -> Column:
    """Truncate to ``max_length`` code points and trim trailing spaces."""
    return F.rtrim(F.substring(text, 1, max_length))


def format_count(count: Column) -> Column:
    """Format an integer with commas as thousands separators."""
    return F.format_number(count, 0)


def format_fixed(number: Column, decimals: int) -> Column:
    """Format as fixed-point with half-even rounding and no thousands separators; null for null."""
    return F.replace(F.format_number(number, decimals), F.lit(","))


def format_values(template: str, *values: Column) -> Column:
    """Substitute a value for each ``{}`` placeholder. Return null if any value is null."""
    prefix, *suffixes = template.split("{}")
    parts = [F.lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [value.cast("string"), F.lit(suffix)]
    return F.concat(*parts)
