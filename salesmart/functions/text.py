"""Text helpers: cursor text, staging line ends and display strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped around a stored cursor: space, tab, carriage return, line feed.
_CURSOR_PADDING = r"^[ \t\r\n]+|[ \t\r\n]+$"


def cursor_value(text: Column | str) -> Column:
    """Read stored cursor text as a BIGINT; null, empty or blank text is 0."""
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(c, _CURSOR_PADDING, "")
    return F.when(c.isNull() | (trimmed == ""), F.lit(0).cast("bigint")).otherwise(trimmed.try_cast("bigint"))


def strip_one_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return, as left by CRLF line ends."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def currency_text(value: Column | str) -> Column:
    """'$' and the value rounded to cents with comma thousands: 1234.5 -> '$1,234.50'."""
    c = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit("$"), F.format_number(c, 2))


def count_text(value: Column | str) -> Column:
    """A count with comma thousands separators: 12345 -> '12,345'."""
    c = F.col(value) if isinstance(value, str) else value
    return F.format_number(c, 0)
