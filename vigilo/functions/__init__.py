"""Column expressions shared by the jobs."""

from .dates import drop_timezone, format_date, format_dates, next_calendar_day, parse_date
from .numbers import (CODE_NUMBER, MONEY, as_number, code_in, code_is, fixed_is_invalid,
                      fixed_number, format_amount, from_decimal_comma, in_thousands, is_close,
                      round_amount, safe_ratio, to_decimal_comma, to_number)
from .text import (attr, blank_to_null, clean_id, clean_key, col_of, fit_width, is_blank,
                   is_filled, join_sorted, normalize_code, pair_key, quote, strip, zero_pad)

__all__ = [
    "CODE_NUMBER", "MONEY", "as_number", "attr", "blank_to_null", "clean_id", "clean_key",
    "code_in", "code_is", "col_of", "drop_timezone", "fit_width", "fixed_is_invalid",
    "fixed_number", "format_amount", "format_date", "format_dates", "from_decimal_comma",
    "in_thousands", "is_blank", "is_close", "is_filled", "join_sorted", "next_calendar_day",
    "normalize_code", "pair_key", "parse_date", "quote", "round_amount", "safe_ratio", "strip",
    "to_decimal_comma", "to_number", "zero_pad",
]
