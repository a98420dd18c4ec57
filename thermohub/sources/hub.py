"""The hub message log as a source, batch or streaming.

The log is read as a folder of envelope files (parquet by default). Kafka or
another broker plugs in through ``broker_envelopes``, which projects broker
records onto the same envelope, so every downstream job is source-agnostic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermohub.functions.envelope import body_text, device_id
from thermohub.sources.sinks import file_kind
from thermohub.sources.tables import ENVELOPE


def _stream_path(spark: SparkSession, path: str) -> str:
    """File streams list a folder; a single file is turned into a one-file glob."""
    if file_kind(spark, path) == "file":
        return path[:-1] + "[" + path[-1] + "]"
    return path


def file_stream(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a table that grows by files under ``path``. ``max_files_per_trigger`` bounds a micro-batch."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(_stream_path(spark, path))


def hub_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the message log stored as envelope files under ``path``.

    The envelope schema is declared, never inferred. ``max_files_per_trigger``
    bounds the size of each micro-batch (back-pressure).
    """
    return file_stream(spark, path, ENVELOPE, fmt, max_files_per_trigger)


def broker_stream(spark: SparkSession, options: Mapping[str, str], fmt: str = "kafka") -> DataFrame:
    """Subscribe to the log on a broker (e.g. ``kafka.bootstrap.servers``, ``subscribe``,
    ``startingOffsets``) and project its records onto envelopes."""
    return broker_envelopes(spark.readStream.format(fmt).options(**dict(options)).load())


def broker_envelopes(records: DataFrame) -> DataFrame:
    """Project Kafka-style records (value, partition, offset, timestamp, headers) onto envelopes.

    Broker headers become ``properties``; the device id is expected under the
    header ``iothub-connection-device-id`` and is copied into ``system_properties``.
    """
    headers = F.map_from_entries(
        F.transform(F.coalesce(F.col("headers"), F.array()), lambda h: F.struct(h["key"], h["value"].cast("string")))
    )
    sys_keys = ["iothub-connection-device-id", "message-id", "correlation-id"]
    system = F.map_filter(headers, lambda k, v: k.isin(*sys_keys))
    app = F.map_filter(headers, lambda k, v: ~k.isin(*sys_keys))
    return records.select(
        F.col("value").alias("body"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").alias("enqueued_time"),
        F.lit(None).cast("timestamp").alias("created_time"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("input_name"),
        app.alias("properties"),
        system.alias("system_properties"),
    )


def latest_offsets(spark: SparkSession, path: str, fmt: str = "parquet") -> dict[int, int]:
    """Highest offset per hub partition currently in the log (one small row per partition)."""
    rows = (
        spark.read.schema(ENVELOPE)
        .format(fmt)
        .load(path)
        .groupBy("partition")
        .agg(F.max("offset").alias("last"))
        .collect()
    )
    return {r["partition"]: r["last"] for r in rows if r["partition"] is not None}


def first_seen_end(spark: SparkSession, path: str, folder: str, fmt: str = "parquet") -> dict[int, int]:
    """The log's end when this was first asked with ``folder``, which keeps the answer."""
    if file_kind(spark, f"{folder}/_SUCCESS") is None:
        rows = list(latest_offsets(spark, path, fmt).items())
        spark.createDataFrame(rows, "partition int, offset long").coalesce(1).write.mode("overwrite").parquet(folder)
    return {r["partition"]: r["offset"] for r in spark.read.parquet(folder).collect()}


def start_position_filter(
    position: str = "earliest",
    start_offsets: Mapping[int, int] | None = None,
    current_latest: Mapping[int, int] | None = None,
) -> Column | None:
    """Predicate keeping rows at or after the requested start of each partition.

    ``earliest`` keeps everything, ``latest`` keeps only offsets beyond
    ``current_latest`` (the log's end when the query starts). Explicit
    per-partition offsets are inclusive and override the position. The bounds
    are literals resolved before the query starts, so the filter needs no join.
    """
    if position not in ("earliest", "latest"):
        raise ValueError(f"position must be 'earliest' or 'latest', not {position!r}")
    bounds: dict[int, int] = {}
    if position == "latest":
        bounds.update({p: o + 1 for p, o in (current_latest or {}).items()})
    bounds.update(dict(start_offsets or {}))
    if not bounds:
        return None
    pairs: list[Column] = []
    for p, o in sorted(bounds.items()):
        pairs += [F.lit(int(p)), F.lit(int(o)).cast("bigint")]
    start = F.element_at(F.create_map(*pairs), F.col("partition"))
    return start.isNull() | (F.col("offset") >= start)


def from_position(
    envelopes: DataFrame,
    position: str = "earliest",
    start_offsets: Mapping[int, int] | None = None,
    current_latest: Mapping[int, int] | None = None,
) -> DataFrame:
    """Apply ``start_position_filter`` to an envelope stream or table."""
    cond = start_position_filter(position, start_offsets, current_latest)
    return envelopes if cond is None else envelopes.where(cond)


def raw_tail(envelopes: DataFrame) -> DataFrame:
    """Each raw message as text with its position, for inspecting the live log."""
    return envelopes.select(
        "partition", "offset", "enqueued_time", device_id().alias("device_id"), body_text().alias("body_text")
    )
