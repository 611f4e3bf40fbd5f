"""Scalar column functions: parsing delivered text into typed values."""

from roomtally.functions.parse import (
    DECIMAL_PATTERN,
    MISSING_TOKENS,
    double_fails,
    exact_int,
    exact_long,
    int_fails,
    is_decimal_text,
    is_missing,
    lenient_double,
    long_fails,
    strict_double,
    text_value,
    utc_day,
)

__all__ = [
    "DECIMAL_PATTERN",
    "MISSING_TOKENS",
    "double_fails",
    "exact_int",
    "exact_long",
    "int_fails",
    "is_decimal_text",
    "is_missing",
    "lenient_double",
    "long_fails",
    "strict_double",
    "text_value",
    "utc_day",
]
