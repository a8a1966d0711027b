"""Lenient parsers for text fields that return null for malformed values.

Spark's casts are too permissive on their own (``NaN``, ``1f``, ``2024``, whitespace around a number), so each value
is validated against a regex for its type before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
LEADING_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
LEADING_TIMESTAMP_PATTERN = LEADING_DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"


def split_fields(line: Column) -> Column:
    """Split a line on runs of ASCII whitespace, ignoring leading and trailing whitespace."""
    return F.regexp_extract_all(line, F.lit(r"\S+"), 0)


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer that fits ``data_type``. Leading zeros are accepted; ``45.0`` is not."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_leading_date(text: Column) -> Column:
    """Parse the ``yyyy-MM-dd`` date at the start of ``text``, ignoring any time zone offset."""
    return F.when(
        text.rlike(LEADING_DATE_PATTERN),
        text.substr(1, len("yyyy-MM-dd")).try_cast("date"),
    )


def parse_leading_timestamp(text: Column) -> Column:
    """Parse the timestamp at the start of ``text``, ignoring fractional seconds and any time zone offset."""
    return F.when(
        text.rlike(LEADING_TIMESTAMP_PATTERN),
        text.substr(1, len("yyyy-MM-dd HH:mm:ss")).try_cast("timestamp_ntz"),
    )
