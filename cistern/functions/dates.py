"""Date arithmetic in UTC, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000


def _year_start_ms(year: int) -> int:
    return (date(year, 1, 1) - date(1970, 1, 1)).days * _MS_PER_DAY


def _epoch_ms_to_date(epoch_ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(epoch_ms / _MS_PER_DAY).cast("int"))


def epoch_ms_year(epoch_ms: Column, min_year: int, max_year: int) -> Column:
    """Extract the UTC year from epoch milliseconds; null outside the inclusive year range."""
    in_range = (epoch_ms >= _year_start_ms(min_year)) & (
        epoch_ms < _year_start_ms(max_year + 1)
    )
    return F.when(in_range, F.year(_epoch_ms_to_date(F.floor(epoch_ms))))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return _epoch_ms_to_date(F.unix_millis(instant))
