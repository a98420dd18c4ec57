"""Device clock text.

Edge devices stamp readings with their local wall-clock time as text: the date,
a newline, then the time (``2026-03-04\\n13:07:09``). Some firmware writes a
space instead of the newline or drops leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day, any run of white space, hour:minute:second; one- or two-digit fields
DEVICE_CLOCK_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}\s+\d{1,2}:\d{1,2}:\d{1,2}\z"

# The text layout devices send: date, a newline, time.
DEVICE_CLOCK_FORMAT = "yyyy-MM-dd'\n'HH:mm:ss"


def parse_device_clock(text: Column) -> Column:
    """Device clock text to a zone-less timestamp; null when it does not fit or is impossible."""
    normalised = F.regexp_replace(text, r"\s+", " ")
    return F.when(text.rlike(DEVICE_CLOCK_PATTERN), normalised.try_cast("timestamp_ntz"))


def utc_wall_clock(ts: Column) -> Column:
    """An instant as the zone-less time that a clock set to UTC shows, whatever the session's time zone."""
    seconds = F.unix_micros(ts).cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def format_device_clock(ts: Column) -> Column:
    """An instant as device clock text in UTC (date, newline, time)."""
    return F.date_format(utc_wall_clock(ts), DEVICE_CLOCK_FORMAT)
