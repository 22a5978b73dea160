"""Strict parsers for raw string columns. Unparseable values become null.

Spark's casts are too lenient for raw input files: they accept '3d' as a number, '2007' as a date
and 'T1' as a timestamp. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate, when

_INTEGER = r"[+-]?\d+"
_NUMBER = r"NaN|[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_DATE = r"\d{4}-\d\d-\d\d"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
_TIMESTAMP = rf"{_DATE}T\d\d:\d\d(:\d\d([.,]\d+)?)?{_OFFSET}"
_BASIC_TIMESTAMP = rf"\d{{8}}T\d{{4}}(\d\d([.,]\d+)?)?{_OFFSET}"
_TIMESTAMP_PARTS = r"(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d):?"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A({pattern})\z"), text)


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return _null_unless_matches(text, _INTEGER).try_cast("bigint")


def parse_number(text: Column) -> Column:
    """Parse a double: digits with an optional sign, decimal point and exponent, or NaN."""
    return _null_unless_matches(text, _NUMBER).try_cast("double")


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _null_unless_matches(text, _DATE).try_cast("date")


def parse_instant(text: Column) -> Column:
    """An ISO 8601 date and time that names its offset: 2025-03-01T08:15:00Z or 20250301T081500Z."""
    validated = _null_unless_matches(text, f"{_TIMESTAMP}|{_BASIC_TIMESTAMP}")
    extended = regexp_replace(validated, _TIMESTAMP_PARTS, "$1-$2-$3T$4:$5:")
    with_seconds = regexp_replace(extended, r":(?!\d)", ":00")
    return translate(with_seconds, ",", ".").try_cast("timestamp")
