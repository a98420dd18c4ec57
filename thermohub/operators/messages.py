"""Operators on hub envelopes: counts, delivery, latency and load.

These read only envelope columns (and at most the body's top-level keys), so
scans prune to a few small columns. Every aggregate is algebraic or a mergeable
sketch and runs with map-side partial aggregation, so a device carrying a large
share of the traffic does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermohub.functions.envelope import (
    body_bytes,
    body_text,
    device_id,
    hour_start,
    message_id,
    seconds_between,
    utc_date,
)
from thermohub.functions.payload import KIND_FIELDS, payload_kind, with_payload
from thermohub.operators.segments import segmented

TELEMETRY_INPUT = "telemetryInput"
OFFLINE_LIMIT_SECONDS = 7200

# Hourly message ceiling per device: direct devices send every 2 s, gateways every 1 s.
DIRECT_DEVICE_PREFIX = "pi-th-"
DIRECT_HOURLY_CEILING = 1800
GATEWAY_HOURLY_CEILING = 3600


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per (partition, offset) of a narrow projection of envelopes.

    Rows sharing a position are identical copies of one message, so every
    column derived from them is equal too and a keys-only ``distinct`` (a plain
    hash aggregate with map-side combine) removes exactly the repeats.
    """
    return df.distinct()


def envelope_project(envelopes: DataFrame) -> DataFrame:
    """Arrival time, sender and body: the envelope fields the curated table is built from."""
    return envelopes.select("enqueued_time", device_id().alias("device_id"), "body")


def device_filter(df: DataFrame, device: str) -> DataFrame:
    """One device's rows (exact match on ``device_id``)."""
    return df.where(F.col("device_id") == F.lit(device))


def input_filter(envelopes: DataFrame, name: str = TELEMETRY_INPUT) -> DataFrame:
    """Keep messages addressed to input ``name`` (exact, case-sensitive)."""
    return envelopes.where(F.col("input_name") == F.lit(name))


def message_count(envelopes: DataFrame, input_name: str = TELEMETRY_INPUT) -> DataFrame:
    """Messages received per device before parsing, repeats included."""
    return (
        envelopes.select(device_id().alias("device_id"), "input_name")
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count(F.when(F.col("input_name") == F.lit(input_name), 1)).alias("n_telemetry_input"),
        )
    )


def redelivered_messages(envelopes: DataFrame) -> DataFrame:
    """Per device: rows exported twice and messages the device sent more than once."""
    rows = envelopes.select(
        device_id().alias("device_id"), message_id().alias("message_id"), "partition", "offset"
    )
    # Copies of a position share its message id, so grouping on it is exact.
    per_position = rows.groupBy("device_id", "partition", "offset", "message_id").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_position.groupBy("device_id", "message_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("positions")
    )
    per_device = per_id.groupBy("device_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum("positions").cast("bigint").alias("n_positions"),
        F.sum(F.when(F.col("message_id").isNotNull(), F.col("positions")).otherwise(0)).cast("bigint").alias("n_with_id"),
        F.count("message_id").alias("n_ids"),
    )
    return per_device.select(
        "device_id",
        "n_rows",
        "n_positions",
        (F.col("n_rows") - F.col("n_positions")).alias("n_repeats"),
        "n_ids",
        (F.col("n_with_id") - F.col("n_ids")).alias("n_resends"),
        (F.col("n_positions") - F.col("n_with_id")).alias("n_no_id"),
    )


def partition_load_profile(envelopes: DataFrame) -> DataFrame:
    """Load per hub partition and hour, with the busiest device's share."""
    rows = envelopes.select(
        "partition", hour_start("enqueued_time").alias("hour_start"), device_id().alias("device_id"), body_bytes().alias("b")
    )
    per_device = rows.groupBy("partition", "hour_start", "device_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("b").alias("b")
    )
    out = per_device.groupBy("partition", "hour_start").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum("b").cast("bigint").alias("body_bytes"),
        F.count("device_id").alias("n_devices"),
        F.coalesce(F.max(F.when(F.col("device_id").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias(
            "top_device_rows"
        ),
    )
    return out.withColumn("top_device_share", F.col("top_device_rows") / F.col("n_rows"))


def device_send_rate_check(envelopes: DataFrame) -> DataFrame:
    """Hourly message count per device against its configured send-rate ceiling."""
    rows = distinct_positions(
        envelopes.select("partition", "offset", "enqueued_time", device_id().alias("device_id"))
    ).where(F.col("device_id").isNotNull())
    counts = rows.groupBy("device_id", hour_start("enqueued_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    ceiling = F.when(
        F.col("device_id").startswith(DIRECT_DEVICE_PREFIX), F.lit(DIRECT_HOURLY_CEILING)
    ).otherwise(F.lit(GATEWAY_HOURLY_CEILING)).cast("bigint")
    return counts.select(
        "device_id",
        "hour_start",
        "n_messages",
        ceiling.alias("ceiling"),
        (F.col("n_messages") / ceiling).alias("utilisation"),
        (F.col("n_messages") > ceiling).alias("over_ceiling"),
    )


def _lags(envelopes: DataFrame) -> DataFrame:
    rows = envelopes.select(
        "partition", "offset", "enqueued_time", "created_time", device_id().alias("device_id")
    ).where(F.col("created_time").isNotNull() & F.col("device_id").isNotNull())
    return distinct_positions(rows).withColumn("lag", seconds_between("enqueued_time", "created_time"))


def clock_skew_by_device(envelopes: DataFrame, limit_seconds: int = OFFLINE_LIMIT_SECONDS) -> DataFrame:
    """How far arrival lags the device send time, per device."""
    return _lags(envelopes).groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("n_ahead"),
        F.count(F.when(F.col("lag") > limit_seconds, 1)).alias("n_over_limit"),
    )


def delivery_latency_quantiles(envelopes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of send-to-arrival delay per device and day.

    ``percentile_approx`` keeps a mergeable sketch per group, exact up to
    ``accuracy`` values and within ``1/accuracy`` of the rank beyond that.
    """
    lags = _lags(envelopes).withColumn("day", utc_date("enqueued_time"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (
        lags.groupBy("device_id", "day")
        .agg(F.count(F.lit(1)).alias("n_messages"), q.alias("q"))
        .select("device_id", "day", "n_messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def ttl_expiry(envelopes: DataFrame, ttl_seconds: int = OFFLINE_LIMIT_SECONDS) -> DataFrame:
    """Flag messages held offline longer than ``ttl_seconds`` (exactly at the limit is kept)."""
    age = seconds_between("enqueued_time", "created_time")
    return envelopes.select(
        "partition",
        "offset",
        device_id().alias("device_id"),
        "enqueued_time",
        "created_time",
        age.alias("age_seconds"),
        F.coalesce(age > F.lit(ttl_seconds), F.lit(False)).alias("expired"),
    )


def expired_message_summary(envelopes: DataFrame, ttl_seconds: int = OFFLINE_LIMIT_SECONDS) -> DataFrame:
    """Per device and day, messages the gateway would have discarded for age."""
    rows = distinct_positions(
        envelopes.select("partition", "offset", "enqueued_time", "created_time", device_id().alias("device_id"))
    ).where(F.col("device_id").isNotNull())
    age = seconds_between("enqueued_time", "created_time")
    return (
        rows.withColumn("age", age)
        .groupBy("device_id", utc_date("enqueued_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count(F.when(F.col("age") > F.lit(ttl_seconds), 1)).alias("n_expired"),
            F.max("age").alias("max_age"),
        )
    )


def approx_distinct_devices_hourly(envelopes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active devices per hour (HyperLogLog++), exact row counts."""
    rows = envelopes.select(hour_start("enqueued_time").alias("hour_start"), device_id().alias("device_id")).where(
        F.col("device_id").isNotNull()
    )
    return rows.groupBy("hour_start").agg(
        F.approx_count_distinct("device_id", rsd).alias("n_devices"), F.count(F.lit(1)).alias("n_rows")
    )


def dialect_mix_by_device(envelopes: DataFrame) -> DataFrame:
    """Messages per device and payload kind (scored, direct, edge, status, other, unreadable)."""
    rows = distinct_positions(
        with_payload(envelopes, body_text(), KIND_FIELDS).select(
            "partition", "offset", device_id().alias("device_id"), payload_kind(body_text(), F.col("p")).alias("kind")
        )
    )
    return rows.groupBy("device_id", "kind").agg(F.count(F.lit(1)).alias("n_messages"))


def device_offline_gaps(envelopes: DataFrame, threshold_seconds: float = 600) -> DataFrame:
    """Silences longer than ``threshold_seconds`` between a device's consecutive arrivals."""
    times = (
        envelopes.select(device_id().alias("device_id"), "enqueued_time")
        .where(F.col("device_id").isNotNull())
        .dropDuplicates(["device_id", "enqueued_time"])
    )
    with_prev = segmented(
        times, ["device_id"], "enqueued_time", ["enqueued_time"], [("prev", "enqueued_time", "gap_start")]
    )
    gap = seconds_between("enqueued_time", "gap_start")
    return with_prev.where(gap > F.lit(float(threshold_seconds))).select(
        "device_id", "gap_start", F.col("enqueued_time").alias("gap_end"), gap.alias("gap_seconds")
    )
