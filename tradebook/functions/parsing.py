"""Strict parsers for dates, timestamps, numbers and lines. Malformed input returns null instead of raising.

Spark's casts trim whitespace and accept many formats, so the format is validated before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, col, lit, replace, split, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_PATTERNS_BY_TYPE = {
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN + r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    LongType(): r"[+-]?\d+",
    DoubleType(): r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?",
}


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as a date, timestamp, long or double, or return it unchanged for ``StringType``."""
    if data_type == StringType():
        return text
    return when(
        text.rlike(rf"\A{_PATTERNS_BY_TYPE[data_type]}\z"), text.try_cast(data_type)
    )


def parse_date(column: str) -> Column:
    """Parse a YYYY-MM-DD string column, returning null for invalid dates."""
    return parse_text(col(column), DateType())


def split_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF, keeping empty lines."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def split_non_empty_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF, dropping empty lines."""
    return array_remove(split_lines(text), "")
