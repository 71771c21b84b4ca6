"""Timestamp parsing and calendar parts, as column expressions.

Casting text to ``timestamp_ntz`` accepts partial forms such as ``'2022'``, so
every parse is guarded by a pattern for the exact accepted shape first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 calendar date and time: 'T' or space, optional seconds and fraction,
# optional 'Z' or numeric offset (dropped, the wall clock is kept).
ISO_DATE_TIME = (r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)"
                 r"(?:Z|[+-]\d{2}(?::?\d{2}(?::?\d{2})?)?)?$")
# The exact text form orders are matched on in the order dimension.
SECOND_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Text with an optional fraction of up to six digits.
SECOND_FRACTION_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def parse_iso_wall_clock(text: Column) -> Column:
    """ISO 8601 date-time text to ``timestamp_ntz`` keeping the wall clock; null when invalid."""
    date = F.regexp_extract(text, ISO_DATE_TIME, 1)
    time = F.regexp_extract(text, ISO_DATE_TIME, 2)
    joined = F.concat_ws(" ", date, time)
    return F.when(text.rlike(ISO_DATE_TIME), joined.try_cast("timestamp_ntz"))


def parse_second_text(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; null for any other form."""
    return F.when(text.rlike(SECOND_TEXT), text.try_cast("timestamp_ntz"))


def parse_fraction_text(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` text to ``timestamp_ntz``; null otherwise."""
    return F.when(text.rlike(SECOND_FRACTION_TEXT), text.try_cast("timestamp_ntz"))


def time_of_day(ts: Column) -> Column:
    """``HH:mm:ss``, with ``.ffffff`` appended only when microseconds are non-zero."""
    micros = F.date_format(ts, "SSSSSS")
    return F.when(micros == "000000", F.date_format(ts, "HH:mm:ss")).otherwise(
        F.date_format(ts, "HH:mm:ss.SSSSSS"))


def cut_to_second(ts: Column) -> Column:
    return F.date_trunc("second", ts).cast("timestamp_ntz")
