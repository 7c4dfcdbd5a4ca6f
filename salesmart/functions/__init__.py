"""Column expressions shared by the operators; all run inside the JVM."""

from salesmart.functions.money import cents, cents_to_double
from salesmart.functions.text import count_text, currency_text, cursor_value, strip_one_cr
from salesmart.functions.timeparse import SALE_TIME_PATTERN, epoch_micros, parse_sale_time

__all__ = [
    "SALE_TIME_PATTERN",
    "cents",
    "cents_to_double",
    "count_text",
    "currency_text",
    "cursor_value",
    "epoch_micros",
    "parse_sale_time",
    "strip_one_cr",
]
