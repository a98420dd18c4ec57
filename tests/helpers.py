"""Small envelope tables built in tests."""

from __future__ import annotations

import datetime as dt

from thermohub.sources.tables import ENVELOPE

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=UTC)


def envelope(body, partition=0, offset=0, enqueued=None, created=None, source=None, input_name=None,
             device="dev-1", message_id=None, properties=None):
    sysprops = {}
    if device is not None:
        sysprops["iothub-connection-device-id"] = device
    if message_id is not None:
        sysprops["message-id"] = message_id
    raw = None if body is None else (body if isinstance(body, bytes) else body.encode("utf-8"))
    return (raw, partition, offset, enqueued or T0, created, source, input_name, properties or {}, sysprops)


def envelopes(spark, rows):
    return spark.createDataFrame(rows, ENVELOPE)
