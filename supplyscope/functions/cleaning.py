"""Cleaning of raw text exports.

All raw fields arrive as text. These helpers turn them into typed values
without rejecting rows: labels are stripped and defaulted, measures that do
not parse count as zero, dates that do not parse become null. Everything is
a built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around labels: ASCII controls that count as space,
# NEL, and every Unicode separator (\p{Z}: no-break space, thin spaces,
# ideographic space, line and paragraph separators). The same class works in
# Java regular expressions and in RE2.
SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\p{Z}]"
STRIP_PATTERN = rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$"

# Accepted date forms: ISO day, optionally followed by a time of day.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

# Measures are parsed as exact decimals of up to 20 whole and 8 further
# digits; their sums have room for ten more digits, and only results are rounded.
MEASURE_TYPE = "decimal(28,8)"

UNKNOWN_LABEL = "Unknown"
UNCLASSIFIED_LABEL = "Unclassified"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def clean_label(c: Column | str, default: str = UNKNOWN_LABEL) -> Column:
    """Stripped label; null or empty becomes ``default``. Case is kept."""
    stripped = strip_space(c)
    return F.when(stripped.isNull() | (stripped == ""), F.lit(default)).otherwise(stripped)


def is_measure(c: Column | str) -> Column:
    """Whether a string is a number that fits :data:`MEASURE_TYPE`."""
    return _col(c).try_cast(MEASURE_TYPE).isNotNull()


def parse_measure(c: Column | str) -> Column:
    """Exact decimal value of a measure string, 0 when missing or unparseable.

    ``1e3`` reads as 1000; ``x``, ``NaN``, ``1,200``, ``12d``, the empty string
    and numbers of more than 20 whole digits read as 0, and the input quality
    report counts them. Negative values (returns) are kept.
    """
    return F.coalesce(_col(c).try_cast(MEASURE_TYPE), F.lit(0).cast(MEASURE_TYPE))


def parse_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD`` with an optional `` HH:MM:SS`` as a local timestamp, else null.

    Timestamps without a zone keep day arithmetic free of daylight-saving
    shifts.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("timestamp_ntz"))


def lead_days(ordered: Column, received: Column) -> Column:
    """Whole days elapsed from order to receipt, floored; null if not valid.

    A lead time is valid only when both timestamps exist and the receipt is
    not before the order. Elapsed time is non-negative there, so truncation
    equals flooring.
    """
    return F.when(received >= ordered, F.timestamp_diff("DAY", ordered, received))


def is_present(c: Column | str) -> Column:
    """True for a non-null, non-empty string."""
    c = _col(c)
    return c.isNotNull() & (c != "")
