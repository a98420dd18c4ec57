"""Declared schemas and batch readers for the telemetry tables.

Every table is read with an explicit schema, so no job depends on schema
inference and every scan prunes to the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STRING_MAP = T.MapType(T.StringType(), T.StringType())

# The hub envelope: one message as the hub delivers it.
ENVELOPE = T.StructType(
    [
        T.StructField("body", T.BinaryType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("enqueued_time", T.TimestampType()),
        T.StructField("created_time", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("input_name", T.StringType()),
        T.StructField("properties", STRING_MAP),
        T.StructField("system_properties", STRING_MAP),
    ]
)

SENSOR_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("sampled_at", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("sensor", T.StringType()),
    ]
)

DEVICE_COMMANDS = T.StructType(
    [
        T.StructField("command_id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("command_time", T.TimestampType()),
        T.StructField("command", T.StringType()),
    ]
)

ANOMALY_TRAINING = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("ambient_temperature", T.DoubleType()),
        T.StructField("ambient_humidity", T.DoubleType()),
        T.StructField("anomaly", T.IntegerType()),
    ]
)

MESSAGE_ROUTES = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("source_pattern", T.StringType()),
        T.StructField("destination", T.StringType()),
    ]
)

MODEL_REGISTRY = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("tags", STRING_MAP),
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("path", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

# The classification report of training and evaluation runs, one partition per run id.
RUN_METRICS = T.StructType(
    [
        T.StructField("row_name", T.StringType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1_score", T.DoubleType()),
        T.StructField("support", T.DoubleType()),
        T.StructField("run_id", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "hub_messages": ENVELOPE,
    "sensor_samples": SENSOR_SAMPLES,
    "device_commands": DEVICE_COMMANDS,
    "anomaly_training": ANOMALY_TRAINING,
    "message_routes": MESSAGE_ROUTES,
    "model_registry": MODEL_REGISTRY,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one telemetry table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def hub_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hub_messages")


def sensor_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_samples")


def device_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_commands")


def anomaly_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "anomaly_training")


def message_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_routes")


def model_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_registry")
