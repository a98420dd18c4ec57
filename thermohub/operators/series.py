"""Time-series points for the monitoring view.

A point is a message carrying the device's own clock text (``timestamp``),
plotted at that local time. The chart keeps the newest points by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermohub.functions.clock import parse_device_clock
from thermohub.functions.envelope import body_text, device_id
from thermohub.functions.payload import with_payload

CHART_POINTS = 10

_POINT_FIELDS = {"timestamp": "string", "temperature": "double", "humidity": "double"}


def series_points(envelopes: DataFrame) -> DataFrame:
    """Messages with a device clock string, as chart points; repeats kept."""
    p = F.col("p")
    return (
        with_payload(envelopes, body_text(), _POINT_FIELDS)
        .select("partition", "offset", "enqueued_time", device_id().alias("device_id"), "p")
        .where(p.getField("timestamp").isNotNull())
        .select(
            "partition", "offset", "enqueued_time", "device_id",
            parse_device_clock(p.getField("timestamp")).alias("point_time"),
            p.getField("temperature").alias("temperature"),
            p.getField("humidity").alias("humidity"),
        )
    )


def device_series(envelopes: DataFrame, device: str) -> DataFrame:
    """One device's chart points (exact id match); an unknown device gives no rows."""
    return (
        envelopes.where(device_id() == F.lit(device))
        .transform(series_points)
        .select("partition", "offset", "enqueued_time", "point_time", "temperature", "humidity")
    )


def chart_points(envelopes: DataFrame) -> DataFrame:
    """Points the chart can plot: parsed clock and numeric values (copies of a message kept)."""
    return series_points(envelopes).where(
        F.col("point_time").isNotNull() & F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
    )


def _newest_first() -> list:
    return [F.desc("enqueued_time"), F.desc("partition"), F.desc("offset")]

_POINT_COLS = ["partition", "offset", "enqueued_time", "point_time", "temperature", "humidity"]


def last_n_per_device(envelopes: DataFrame, n: int = CHART_POINTS) -> DataFrame:
    """Each device's newest ``n`` points by arrival, rank 1 the newest.

    Copies of a message share their arrival key, so ``dense_rank() <= n``
    keeps the ``n`` newest distinct positions with their copies. It plans as a
    partial window-group limit before the shuffle: each map task forwards at
    most ``n`` positions per device, and only those few rows are deduplicated.
    """
    pts = chart_points(envelopes).where(F.col("device_id").isNotNull())
    newest = Window.partitionBy("device_id").orderBy(*_newest_first())
    top = pts.withColumn("_r", F.dense_rank().over(newest)).where(F.col("_r") <= n)
    return (
        top.select("device_id", F.col("_r").cast("int").alias("rank"), *_POINT_COLS)
        .distinct()
        .select("device_id", "rank", *_POINT_COLS)
    )


def last_n_global(envelopes: DataFrame, n: int = CHART_POINTS) -> DataFrame:
    """The newest ``n`` points by arrival across all devices, rank 1 the newest."""
    newest = Window.orderBy(*_newest_first())
    top = chart_points(envelopes).withColumn("_r", F.dense_rank().over(newest)).where(F.col("_r") <= n)
    return (
        top.select(F.col("_r").cast("int").alias("rank"), "device_id", *_POINT_COLS)
        .distinct()
        .select("rank", "device_id", *_POINT_COLS)
    )
