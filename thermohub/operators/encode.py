"""Re-encode logged sensor samples as the messages devices send, for replay and backfill.

Direct devices (ids starting ``pi-th-``) send ``messageId``, ``deviceId``,
``temperature`` and ``humidity`` plus a ``temperatureAlert`` property; gateways
send ``messageCount``, ``humidity``, ``temperature`` and their clock text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermohub.functions.clock import format_device_clock
from thermohub.operators.commands import DIRECT_DEVICE_PREFIX, failed_read, number_attempts
from thermohub.operators.readings import ALERT_THRESHOLD, alert_flag, alert_property
from thermohub.sources.tables import ENVELOPE

# Module output paths the replayed messages are stamped with, per dialect.
EDGE_SOURCE = "/messages/modules/thermo_reader/outputs/readings"


def _bare_nan(body: Column) -> Column:
    """Devices send the bare token NaN, where the JSON writer puts it in quotes."""
    for name in ("temperature", "humidity"):
        body = F.replace(body, F.lit(f'"{name}":"NaN"'), F.lit(f'"{name}":NaN'))
    return body


def _is_direct(device: Column) -> Column:
    return device.startswith(DIRECT_DEVICE_PREFIX)


def reading_replay_encode(samples: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """One outgoing message per successful sample; failed reads use up a number."""
    numbered = number_attempts(samples).where(~failed_read())
    direct = _is_direct(F.col("device_id"))
    clock = format_device_clock(F.col("sampled_at"))
    direct_body = F.to_json(
        F.struct(
            F.col("message_number").cast("int").alias("messageId"),
            F.col("device_id").alias("deviceId"),
            F.col("temperature"),
            F.col("humidity"),
        ),
        {"ignoreNullFields": "false"},
    )
    edge_body = F.to_json(
        F.struct(
            F.col("message_number").cast("int").alias("messageCount"),
            F.col("humidity"),
            F.col("temperature"),
            clock.alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )
    return numbered.select(
        "sample_id",
        "device_id",
        "message_number",
        F.when(~direct, clock).alias("device_clock"),
        "temperature",
        "humidity",
        F.when(direct, alert_property(alert_flag(F.col("temperature"), threshold))).alias("temperature_alert"),
        _bare_nan(F.when(direct, direct_body).otherwise(edge_body)).alias("body"),
        F.expr("uuid()").alias("message_id"),
        "sampled_at",
    )


def as_envelopes(encoded: DataFrame, edge_source: str = EDGE_SOURCE) -> DataFrame:
    """Wrap encoded messages in hub envelopes, arriving at their sample time.

    Direct devices send straight to the hub (no source path); gateway readings
    leave the reader module's output, addressed to the scorer's input.
    """
    direct = _is_direct(F.col("device_id"))
    props = F.when(
        direct, F.create_map(F.lit("temperatureAlert"), F.col("temperature_alert"))
    ).otherwise(F.create_map().cast(ENVELOPE["properties"].dataType))
    system = F.create_map(
        F.lit("iothub-connection-device-id"), F.col("device_id"), F.lit("message-id"), F.col("message_id")
    )
    return encoded.select(
        F.col("body").cast("binary").alias("body"),
        F.lit(0).alias("partition"),
        F.col("sample_id").alias("offset"),
        F.col("sampled_at").alias("enqueued_time"),
        F.col("sampled_at").alias("created_time"),
        F.when(~direct, F.lit(edge_source)).alias("source"),
        F.when(~direct, F.lit("telemetryInput")).alias("input_name"),
        props.alias("properties"),
        system.alias("system_properties"),
    )
