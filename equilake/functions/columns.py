"""Scalar column expressions.

Every function takes and returns a ``Column`` and is built only from
``pyspark.sql.functions``, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A vendor date: a calendar date, alone or followed by 'T' and a time of day
# (optionally with fractional seconds and a zone suffix).
VENDOR_DATE_PATTERN = (r"^\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
                       r"(Z|[+-]\d{2}:?\d{2})?)?\z")

# Leading or trailing white space as listing files carry it: space, tab, CR, LF.
EDGE_WHITESPACE_PATTERN = r"^[ \t\r\n]+|[ \t\r\n]+$"

# A whole decimal number, optionally signed and with an exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_vendor_date(c: Column | str) -> Column:
    """Calendar date of a vendor date text, or NULL when it does not parse.

    The date part is taken as written, so ``2024-01-02T00:00:00.000Z`` is
    2024-01-02 in any session time zone; impossible dates such as
    ``2025-02-30`` give NULL.
    """
    c = _col(c)
    # The pattern fixes the shape, so a checked cast (no formatter) validates the calendar.
    return F.when(c.rlike(VENDOR_DATE_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that aggregates and comparisons skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs, CRs and LFs."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE_PATTERN, "")


def trimmed_upper(c: Column | str) -> Column:
    """Stripped and upper-cased text, as tickers are compared."""
    return F.upper(strip_ws(c))


def normalize_symbol(c: Column | str) -> Column:
    """Listing symbol to ticker form: strip, map '^' and '.' to '-', upper-case.

    Blank input gives NULL. The mapping is idempotent.
    """
    s = F.upper(F.translate(strip_ws(c), "^.", "--"))
    return F.when(s != "", s)


def ticker_from_file_name(c: Column | str) -> Column:
    """Ticker of a raw bar file: the name without ``.parquet``, upper-cased."""
    c = _col(c)
    stem = F.when(F.lower(c).endswith(".parquet"),
                  F.substring(c, F.lit(1), F.length(c) - F.lit(8))).otherwise(c)
    return F.upper(stem)


def normalize_cik(c: Column | str) -> Column:
    """SEC company id as ten zero-padded digits.

    Non-digits are dropped; longer ids are kept whole rather than cut, and
    text without digits gives NULL.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return (F.when(F.length(digits) == 0, F.lit(None).cast("string"))
            .when(F.length(digits) >= 10, digits)
            .otherwise(F.lpad(digits, 10, "0")))


def hash_id(key: Column | str) -> Column:
    """Stable 64-bit id: the first 16 hex digits of MD5(key), read as signed.

    ``hash_id('shares')`` is -1498349305466487468.
    """
    return F.conv(F.substring(F.md5(_col(key)), 1, 16), 16, -10).cast("long")


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a whole decimal number (e.g. ``-1.5E3``)."""
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))
