"""Parse years and integers from free-text source fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    locate,
    nullif,
    regexp_substr,
    substr,
    trim,
)

YEAR_PATTERN = "[0-9]{4}"

_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Rounding to a 32-bit integer depends on at most ten integer digits and one decimal place.
_SIGNIFICANT_PART_PATTERN = r"\A[+-]?0*[0-9]{1,10}(\.[0-9](?=[0-9]*\z)|\z)"


def zero_to_null(col: Column | str) -> Column:
    """Replace 0, the sources' sentinel for an unknown value, with null."""
    return nullif(col, lit(0))


def written_year(date: Column | str) -> Column:
    """Extract the first four consecutive digits of a free-text date: 1590 for 'c. 1590', 0 for '0000'."""
    return regexp_substr(date, lit(YEAR_PATTERN)).cast("int")


def known_year(date: Column | str) -> Column:
    """Extract the year from a free-text date, treating 0 as null."""
    return zero_to_null(written_year(date))


def positional_year(date: Column | str) -> Column:
    """Parse the four characters after the first space (or at the start if none) as a year; null unless all digits."""
    return written_year(substr(date, locate(" ", date) + 1, lit(4)))


def period_start(year: Column, period_years: int) -> Column:
    """Round the year down to a multiple of `period_years`: 10 for its decade, 100 for its century."""
    return (floor(year / period_years) * period_years).cast("int")


def is_number(text: Column | str) -> Column:
    """Check whether the trimmed text consists of digits with an optional sign and decimal fraction."""
    return trim(text).rlike(_NUMBER_PATTERN)


def whole_number(text: Column | str) -> Column:
    """Parse the text as an integer, rounding half away from zero; return null if invalid, zero or out of range."""
    decimal_value = regexp_substr(trim(text), lit(_SIGNIFICANT_PART_PATTERN)).cast(
        "decimal(11,1)"
    )
    return zero_to_null(F.round(decimal_value).try_cast("int"))
