"""Strict numeric parsing and formatting.

A plain cast is too lenient for scraped text: it accepts '1d', '1e2' and 'NaN' as numbers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    when,
)

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    return regexp_extract(text, rf"(?U)\A\s*+({pattern})\s*+\z", 1)


def normalize_minus_signs(text: Column | str) -> Column:
    """Replace Unicode minus signs with ASCII hyphens."""
    return replace(text, lit("\N{MINUS SIGN}"), lit("-"))


def parse_integer(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer, returning null if invalid."""
    return _extract_full_match(text, _INTEGER).try_cast("int")


def parse_decimal(text: Column | str) -> Column:
    """Parse an optionally signed ASCII decimal number as a double, returning null if invalid."""
    return _extract_full_match(text, _DECIMAL).try_cast("double")


def parse_percentage(text: Column | str) -> Column:
    """Parse a percentage as a fraction: both '25%' and '25' return 0.25."""
    return parse_decimal(replace(text, lit("%"), lit(""))) / 100


def decimal_text(number: Column) -> Column:
    """Format a double in its shortest fixed-point form, with at least one decimal place."""
    default_text = number.cast("string")
    fixed_point = regexp_replace(format_string("%.330f", number), r"(\.\d+?)0*\z", "$1")
    return when(default_text.contains("E"), fixed_point).otherwise(default_text)
