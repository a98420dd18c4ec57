"""Column expressions over hub envelopes and instants.

All time helpers work on microseconds since the epoch, so a UTC date, hour or
window never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEVICE_ID_KEY = "iothub-connection-device-id"
MESSAGE_ID_KEY = "message-id"
CORRELATION_ID_KEY = "correlation-id"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def device_id(system_properties: str = "system_properties") -> Column:
    """The sending device, as the hub stamps it on the envelope (null if absent)."""
    return F.col(system_properties).getItem(DEVICE_ID_KEY)


def message_id(system_properties: str = "system_properties") -> Column:
    """The device-assigned message id carried on the envelope (null if absent)."""
    return F.col(system_properties).getItem(MESSAGE_ID_KEY)


def body_text(body: str = "body") -> Column:
    """The body bytes decoded as UTF-8 text, unchanged."""
    return F.col(body).cast("string")


def body_bytes(body: str = "body") -> Column:
    """Body length in bytes, 0 for a null body."""
    return F.coalesce(F.octet_length(F.col(body)), F.lit(0)).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of an instant."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / MICROS_PER_HOUR), F.lit(24)).cast("int")


def truncate_micros(ts: Column | str, width_micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_micros`` holding an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / width_micros) * F.lit(width_micros))


def hour_start(ts: Column | str) -> Column:
    """Instant truncated to the start of its UTC hour."""
    return truncate_micros(ts, MICROS_PER_HOUR)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, to the microsecond; null if either is null."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))


def arrival_order(prefix: str = "") -> list[Column]:
    """Columns fixing arrival order across hub partitions."""
    return [F.col(prefix + "enqueued_time"), F.col(prefix + "partition"), F.col(prefix + "offset")]


def arrival_key() -> Column:
    """A single comparable value for arrival order, for max_by/min_by style aggregates."""
    return F.struct(*arrival_order())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
