"""Parsing of sale-time text.

A sale time is local wall-clock time without a zone, written as
``YYYY-MM-DDTHH:MM:SS`` with an optional dot and 1 to 6 fraction digits.  Any
other text (padded, empty, other formats, impossible dates) is unparseable and
yields null.  Text with and without a ``.000000`` fraction parse to the same
instant, so two spellings of one instant agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted sale-time text: date, 'T', time, optional 1-6 digit fraction.
# ``\z`` anchors at the very end, so a trailing line feed is rejected too.
SALE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def parse_sale_time(text: Column | str) -> Column:
    """Return the ``TIMESTAMP_NTZ`` instant of sale-time text, or null.

    The regular expression fixes the accepted shape; ``try_cast`` then rejects
    impossible calendar values (month 13, 30 February, hour 24) as null instead
    of failing the job under ANSI mode.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(SALE_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a ``TIMESTAMP_NTZ`` value, time-zone free."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
