"""Jobs over the devices' own logs: read attempts and start/stop commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermohub.operators import commands, encode, readings
from thermohub.sources import tables


def start_stop_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read attempts taken while the device was on, columns unchanged."""
    samples = tables.sensor_samples(spark, data_dir).select("sample_id", "device_id", "sampled_at", "temperature", "humidity")
    return commands.start_stop_gate(samples, tables.device_commands(spark, data_dir))


def message_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device message numbers of the read attempts that pass the gate."""
    samples = tables.sensor_samples(spark, data_dir).select("sample_id", "device_id", "sampled_at", "temperature", "humidity")
    return commands.message_sequence(samples, tables.device_commands(spark, data_dir))


def command_state_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """On and off intervals of each device from its commands."""
    return commands.command_state_intervals(tables.device_commands(spark, data_dir))


def sensor_read_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed sensor reads per device and day."""
    return readings.sensor_read_failure_rate(tables.sensor_samples(spark, data_dir))


def reading_replay_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged samples re-encoded as the messages their devices would send."""
    encoded = encode.reading_replay_encode(tables.sensor_samples(spark, data_dir))
    return encoded.drop("sampled_at")


def stop_command_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that devices sent while they were told to be off."""
    return commands.stop_command_check(tables.hub_messages(spark, data_dir), tables.device_commands(spark, data_dir))
