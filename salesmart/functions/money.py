"""Money columns.

Sources carry money as binary floating point with two intended decimals.  The
star stores it as ``DECIMAL(18,2)`` (rounded half up to the cent), sums it
exactly and returns report figures as doubles of the exact cent total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.schemas import MONEY


def cents(value: Column | str) -> Column:
    """Round a float or text amount to the nearest cent as ``DECIMAL(18,2)``."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast(MONEY)


def cents_to_double(value: Column | str) -> Column:
    """Report an exact decimal amount or sum as a double."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("double")
