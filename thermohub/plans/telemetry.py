"""Batch reports over the hub message log.

Each function takes the session and the folder holding the tables and returns
a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermohub.operators import level_shifts, messages, readings, routing, series
from thermohub.sources import sinks, tables
from thermohub.sources.workspace import run_folder


def _hub(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.hub_messages(spark, data_dir)


def message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages received per device before parsing, and how many were addressed to the scorer."""
    return messages.message_count(_hub(spark, data_dir))


def hourly_device_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperature and humidity statistics per device."""
    return readings.hourly_device_stats(_hub(spark, data_dir))


def daily_fleet_summary(spark: SparkSession, data_dir: str, threshold: float = readings.ALERT_THRESHOLD) -> DataFrame:
    """One line per day: messages, active devices, usable readings, rejects, mean temperature, alerts."""
    return readings.daily_fleet_summary(_hub(spark, data_dir), threshold)


def alert_rate_by_device_day(spark: SparkSession, data_dir: str, threshold: float = readings.ALERT_THRESHOLD) -> DataFrame:
    """Share of each device's readings above the alert threshold, per day."""
    return readings.alert_rate_by_device_day(_hub(spark, data_dir), threshold)


def alert_episodes(spark: SparkSession, data_dir: str, threshold: float = readings.ALERT_THRESHOLD) -> DataFrame:
    """Consecutive over-threshold readings per device grouped into episodes."""
    return readings.alert_episodes(_hub(spark, data_dir), threshold)


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate delivery per device: repeated exports and resent messages."""
    return messages.redelivered_messages(_hub(spark, data_dir))


def quarantine_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per day and reason."""
    return readings.quarantine_reason_summary(_hub(spark, data_dir))


def clock_skew_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far arrival lags the device send time, per device."""
    return messages.clock_skew_by_device(_hub(spark, data_dir))


def partition_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load per hub partition and hour with the busiest device's share."""
    return messages.partition_load_profile(_hub(spark, data_dir))


def series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages as chart points on the device's own clock."""
    return series.series_points(_hub(spark, data_dir))


def device_series(spark: SparkSession, data_dir: str, device_id: str | None = None) -> DataFrame:
    """One device's chart points. Without a device id, the busiest device's series is shown."""
    hub = _hub(spark, data_dir)
    if device_id is None:
        device_id = busiest_device(hub)
    return series.device_series(hub, device_id)


def busiest_device(hub: DataFrame) -> str:
    """The device with the most messages (a default for the device picker)."""
    top = (
        messages.message_count(hub).where("device_id is not null")
        .orderBy("n_messages", "device_id", ascending=[False, True]).limit(1).collect()
    )
    if not top:
        raise LookupError("no device has sent a message")
    return top[0]["device_id"]


def last_n_per_device(spark: SparkSession, data_dir: str, n: int = series.CHART_POINTS) -> DataFrame:
    """Each device's newest points by arrival."""
    return series.last_n_per_device(_hub(spark, data_dir), n)


def last_n_global(spark: SparkSession, data_dir: str, n: int = series.CHART_POINTS) -> DataFrame:
    """The newest points by arrival across all devices."""
    return series.last_n_global(_hub(spark, data_dir), n)


def device_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's most recent usable reading."""
    return readings.device_latest_reading(_hub(spark, data_dir))


def device_offline_gaps(spark: SparkSession, data_dir: str, threshold_seconds: float = 600) -> DataFrame:
    """Silences longer than the threshold between a device's messages."""
    return messages.device_offline_gaps(_hub(spark, data_dir), threshold_seconds)


def payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every body parsed into the union of the known payload fields."""
    return readings.payload_parse(_hub(spark, data_dir))


def bad_record_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid and rejected messages stored apart, under ``valid=true`` and ``valid=false``, with the reason."""
    flagged = readings.bad_record_quarantine(_hub(spark, data_dir))
    return sinks.split_table(flagged, "valid", out_dir or run_folder(spark, "quarantine"))


def ttl_expiry(
    spark: SparkSession, data_dir: str, ttl_seconds: int = messages.OFFLINE_LIMIT_SECONDS, out_dir: str | None = None
) -> DataFrame:
    """Live and expired messages stored apart, under ``expired=false`` and ``expired=true``, with their offline age."""
    flagged = messages.ttl_expiry(_hub(spark, data_dir), ttl_seconds)
    return sinks.split_table(flagged, "expired", out_dir or run_folder(spark, "ttl-expiry"))


def edge_message_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message delivered to every matching route."""
    return routing.edge_message_routing(_hub(spark, data_dir), tables.message_routes(spark, data_dir))


def route_volume_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per routing destination and hour."""
    return routing.route_volume_by_destination(_hub(spark, data_dir), tables.message_routes(spark, data_dir))


def temperature_alert(spark: SparkSession, data_dir: str, threshold: float = readings.ALERT_THRESHOLD) -> DataFrame:
    """Every message with its temperature and alert flag."""
    return readings.temperature_alert(_hub(spark, data_dir), threshold)


def approx_distinct_devices_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active devices per hour."""
    return messages.approx_distinct_devices_hourly(_hub(spark, data_dir))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 temperature per device."""
    return readings.approx_temperature_quantiles(_hub(spark, data_dir))


def delivery_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate send-to-arrival delay percentiles per device and day."""
    return messages.delivery_latency_quantiles(_hub(spark, data_dir))


def device_send_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly message counts against each device's send-rate ceiling."""
    return messages.device_send_rate_check(_hub(spark, data_dir))


def dialect_mix_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per device and payload kind."""
    return messages.dialect_mix_by_device(_hub(spark, data_dir))


def message_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost readings of direct devices estimated from gaps in their message numbers."""
    return readings.message_id_gaps(_hub(spark, data_dir))


def expired_message_summary(
    spark: SparkSession, data_dir: str, ttl_seconds: int = messages.OFFLINE_LIMIT_SECONDS
) -> DataFrame:
    """Messages per device and day that exceeded the offline limit."""
    return messages.expired_message_summary(_hub(spark, data_dir), ttl_seconds)


def sensor_fault_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings at sensor fault values per device and day."""
    return readings.sensor_fault_readings(_hub(spark, data_dir))


def alert_property_mismatch(spark: SparkSession, data_dir: str, threshold: float = readings.ALERT_THRESHOLD) -> DataFrame:
    """Direct devices' own alert flags checked against the alert rule."""
    return readings.alert_property_mismatch(_hub(spark, data_dir), threshold)


def sensor_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date on which each device's temperature and humidity level changed most."""
    return level_shifts.level_shifts(level_shifts.measured_values(_hub(spark, data_dir)))
