"""Column expressions shared by the jobs; all are Spark built-ins."""

from equilake.functions.columns import (
    hash_id,
    is_decimal_text,
    nan_to_null,
    normalize_cik,
    normalize_symbol,
    parse_vendor_date,
    strip_ws,
    ticker_from_file_name,
    trimmed_upper,
    utc_date,
)

__all__ = [
    "hash_id",
    "is_decimal_text",
    "nan_to_null",
    "normalize_symbol",
    "parse_vendor_date",
    "strip_ws",
    "ticker_from_file_name",
    "trimmed_upper",
    "utc_date",
]
