"""Streaming jobs over the hub message log.

Each job takes a source path and its own output and checkpoint folders, so
several consumers can run beside each other on the same log and each resumes
from its own progress. ``available_now`` runs process what is there and stop
(scheduled runs, tests); pass ``processing_time`` for a continuously running
query.

Deduplication by (partition, offset) keeps one state entry per position seen.
``dedup_horizon`` (e.g. ``"6 hours"``) bounds that state with a watermark on
arrival time, at the price of ignoring copies older than the horizon; the
default keeps exact, unbounded state (use the RocksDB state store at scale).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermohub.functions.envelope import body_text, device_id, hour_start, message_id, seconds_between, utc_date, utc_hour
from thermohub.functions.payload import is_reading, reading_fields, reject_reason, with_payload
from thermohub.functions.scoring import LinearModel, confidence, prediction
from thermohub.operators.messages import OFFLINE_LIMIT_SECONDS, TELEMETRY_INPUT, input_filter
from thermohub.operators.readings import ALERT_THRESHOLD, curated_telemetry, readings, scored_telemetry
from thermohub.operators.series import series_points
from thermohub.sources import partitions, sinks
from thermohub.sources.hub import first_seen_end, from_position, hub_stream, raw_tail
from thermohub.streaming.changelog import changelog_sink
from thermohub.streaming.monitor import CHART_POINTS, partial_top_points, rolling_buffers


OLDER_PARTITIONS = ("Date_Enqueued", "Hour_Enqueued")


def dedup_positions(stream: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop rows whose (partition, offset) was seen before in the stream."""
    if horizon:
        return stream.withWatermark("enqueued_time", horizon).dropDuplicatesWithinWatermark(["partition", "offset"])
    return stream.dropDuplicates(["partition", "offset"])


def ingest_curated(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    debug_view: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    with_message_id: bool = True,
) -> StreamingQuery:
    """Message log to the curated telemetry table, partitioned by arrival date and hour.

    With ``debug_view`` the rows go to an in-memory view of that name instead. Without message ids
    the table has the columns of the older ingest.
    """
    stream = hub_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    if debug_view:
        return sinks.memory_view(curated_telemetry(stream), debug_view, checkpoint)
    by = sinks.CURATED_PARTITIONS if with_message_id else OLDER_PARTITIONS
    return partitions.append_stream(
        curated_telemetry(stream, with_message_id), table_path, checkpoint, by, fmt,
        available_now=available_now, processing_time=processing_time,
    )


def ingest_scored(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, fmt: str = "parquet", **trigger
) -> StreamingQuery:
    """Scored gateway messages to a curated table that keeps prediction, confidence and device clock."""
    scored = scored_telemetry(hub_stream(spark, source))
    return sinks.partitioned_append(scored, table_path, checkpoint, fmt=fmt, **trigger)


def archive_raw(spark: SparkSession, source: str, archive_path: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Every message, unparsed and unfiltered, to an Avro archive."""
    return sinks.avro_archive(hub_stream(spark, source), archive_path, checkpoint, **trigger)


def tail_raw(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, debug_view: str | None = None, **trigger
) -> StreamingQuery:
    """Decoded raw messages with their position, as files for inspection.

    With ``debug_view`` they go to an in-memory view of that name instead, through the driver.
    """
    messages = raw_tail(hub_stream(spark, source))
    if debug_view:
        return sinks.memory_view(messages, debug_view, checkpoint)
    return sinks.table_append(messages, out_path, checkpoint, **trigger)


def read_from_position(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    position: str = "earliest",
    start_offsets: dict[int, int] | None = None,
    **trigger,
) -> StreamingQuery:
    """Envelopes from the requested start position onward, appended as parquet.

    The end of the log that ``latest`` means is stored beside the checkpoint on the first start, so
    a restart goes on from there.
    """
    end = first_seen_end(spark, source, f"{checkpoint}_start") if position == "latest" else None
    stream = from_position(hub_stream(spark, source), position, start_offsets, end)
    return sinks.table_append(stream, out_path, checkpoint, **trigger)


def count_messages(
    spark: SparkSession, source: str, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None, **trigger,
) -> StreamingQuery:
    """Running message count per (partition, input_name), every row counted, before parsing."""
    stream = hub_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    counts = stream.groupBy("partition", "input_name").agg(F.count(F.lit(1)).alias("n_messages"))
    return changelog_sink(counts, out_path, checkpoint, **trigger)


def count_alerts(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    threshold: float = ALERT_THRESHOLD,
    dedup_horizon: str | None = None,
    max_files_per_trigger: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Running over-threshold reading count and peak per device and hour."""
    stream = hub_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    alerts = readings(stream, dedup=False).where(F.col("temperature") > F.lit(float(threshold)))
    counts = dedup_positions(alerts, dedup_horizon).groupBy("device_id", hour_start("enqueued_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_alerts"), F.max("temperature").alias("max_temperature")
    )
    return changelog_sink(counts, out_path, checkpoint, **trigger)


def track_last_seen(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, dedup_horizon: str | None = None,
    max_files_per_trigger: int | None = None,
    **trigger,
) -> StreamingQuery:
    """First and last arrival and message total per device; late rows never move last_seen back."""
    stream = hub_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    rows = stream.select("partition", "offset", "enqueued_time", device_id().alias("device_id"))
    rows = dedup_positions(rows.where(F.col("device_id").isNotNull()), dedup_horizon)
    seen = rows.groupBy("device_id").agg(
        F.min("enqueued_time").alias("first_seen"),
        F.max("enqueued_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_messages"),
    )
    return changelog_sink(seen, out_path, checkpoint, **trigger)


def window_averages(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    window: str = "5 minutes",
    dedup_horizon: str | None = None,
    max_files_per_trigger: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Tumbling-window (epoch-aligned) averages per device, in a table with one row per window.

    Late readings replace the row of their window. The table is partitioned by the window's date.
    """
    stream = hub_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    r = dedup_positions(readings(stream, dedup=False), dedup_horizon)
    win = F.window("enqueued_time", window)
    agg = r.groupBy("device_id", win.alias("w")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
    )
    out = agg.select(
        "device_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "n_readings", "avg_temperature", "avg_humidity", utc_date("w.start").alias("window_date"),
    )
    return partitions.upsert_stream(out, out_path, checkpoint, ["device_id", "window_start"], ["window_date"], **trigger)


def anomaly_feed(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    min_probability: float = 0.5,
    dedup_horizon: str | None = None,
    max_files_per_trigger: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Confident anomaly verdicts from the gateways, each position once, appended to a folder."""
    fields = {"prediction": "int", "probability": "double", "temperature": "double", "humidity": "double", "timestamp": "string"}
    stream = hub_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    rows = with_payload(stream, body_text(), fields).select(
        "partition", "offset", "enqueued_time", device_id().alias("device_id"), "p"
    ).where(
        (F.col("p.prediction") == 1)
        & (F.col("p.probability") >= F.lit(float(min_probability)))
        & ~F.isnan("p.probability")
    ).select(
        "partition", "offset", "device_id", "enqueued_time",
        F.col("p.timestamp").alias("device_clock"), F.col("p.temperature").alias("temperature"),
        F.col("p.humidity").alias("humidity"), F.col("p.probability").alias("probability"),
    )
    return sinks.table_append(dedup_positions(rows, dedup_horizon), out_path, checkpoint, **trigger)


def first_deliveries(spark: SparkSession, source: str, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
    **trigger,
) -> StreamingQuery:
    """One row per message identity, the first delivery by arrival order, however late copies come.

    Identity is (device id, message id) when both are present, else the position. State and output
    hold the position of that delivery, not its body, which stays in the log.
    """
    env = hub_stream(spark, source, max_files_per_trigger=max_files_per_trigger).select(
        device_id().alias("device_id"), message_id().alias("message_id"), "partition", "offset", "enqueued_time"
    )
    has_ids = F.col("device_id").isNotNull() & F.col("message_id").isNotNull()
    keyed = env.select(
        F.when(has_ids, F.lit("id")).otherwise(F.lit("pos")).alias("k_kind"),
        F.when(has_ids, F.col("device_id")).otherwise(F.col("partition").cast("string")).alias("k1"),
        F.when(has_ids, F.col("message_id")).otherwise(F.col("offset").cast("string")).alias("k2"),
        F.struct("enqueued_time", "partition", "offset").alias("row"),
    )
    firsts = keyed.groupBy("k_kind", "k1", "k2").agg(F.min("row").alias("row"))
    return changelog_sink(firsts, out_path, checkpoint, **trigger)


def score_stream(
    spark: SparkSession,
    source: str,
    model: LinearModel,
    out_path: str,
    rejects_path: str,
    counts_path: str,
    checkpoint: str,
    input_name: str = TELEMETRY_INPUT,
    output: str = "upstream",
    **trigger,
) -> list[StreamingQuery]:
    """Score readings addressed to the scorer with a model resolved before start.

    Rows are filtered on input name before parsing; unusable ones go to the
    rejects folder with a reason. Each scored payload is forwarded as a JSON
    message with a fresh UUID to ``output``. Messages received on the input are
    counted in a third query.
    """
    # per-batch count of messages received on the input, reported in the query progress
    env = input_filter(hub_stream(spark, source), input_name).observe(
        "received", F.count(F.lit(1)).alias("n_received")
    )
    text = body_text()
    parsed = with_payload(env, text, reading_fields({"timestamp": "string"}), lenient=("timestamp",)).select(
        "partition", "offset", "enqueued_time", device_id().alias("device_id"), "p",
        reject_reason(text, F.col("p")).alias("reason"),
    )
    scored_in = parsed.where(is_reading(F.col("p")) & F.col("reason").isNull())
    cols = {"ambient_temperature": "p.temperature", "ambient_humidity": "p.humidity"}
    margin = model.margin(cols)
    payload = F.struct(
        F.col("p.timestamp").alias("timestamp"),
        F.col("p.temperature").alias("temperature"),
        F.col("p.humidity").alias("humidity"),
        prediction(margin).alias("prediction"),
        confidence(margin).alias("probability"),
    )
    messages = (
        scored_in.select("partition", "offset", "device_id", payload.alias("payload"))
        .select("partition", "offset", "device_id", "payload.*", *sinks.encode_message(F.col("payload"), output))
        .withColumnRenamed("message_id", "out_message_id")
    )
    q_out = sinks.message_files(messages, out_path, f"{checkpoint}/scored", fmt="parquet", **trigger)
    rejects = parsed.where(F.col("reason").isNotNull()).select("partition", "offset", "device_id", "reason")
    q_rej = sinks.table_append(rejects, rejects_path, f"{checkpoint}/rejects", **trigger)
    received = env.groupBy(F.lit(input_name).alias("input_name")).agg(F.count(F.lit(1)).alias("n_received"))
    q_cnt = changelog_sink(received, counts_path, f"{checkpoint}/counts", **trigger)
    return [q_out, q_rej, q_cnt]


def telemetry_service(
    spark: SparkSession,
    source: str,
    archive_path: str,
    table_path: str,
    checkpoint: str,
    ttl_seconds: int = OFFLINE_LIMIT_SECONDS,
    max_files_per_trigger: int | None = None,
    **trigger,
) -> list[StreamingQuery]:
    """Archive every message, and store it once more by what becomes of it.

    The table is partitioned by ``outcome`` (expired, rejected or stored) and by arrival date and
    hour. Rejected messages carry a reason, stored ones their reading.
    """
    stream = hub_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    archive = sinks.avro_archive(stream, archive_path, f"{checkpoint}/archive", **trigger)
    text = body_text()
    expired = F.coalesce(seconds_between("enqueued_time", "created_time") > ttl_seconds, F.lit(False))
    parsed = with_payload(stream, text, reading_fields()).select(
        "*", expired.alias("expired"), reject_reason(text, F.col("p")).alias("reason")
    )
    outcome = F.when(F.col("expired"), "expired").when(F.col("reason").isNotNull(), "rejected").otherwise("stored")
    sorted_out = parsed.select(
        *stream.columns,
        F.when(~F.col("expired"), F.col("reason")).alias("reason"),
        F.col("p.temperature").alias("temperature"),
        F.col("p.humidity").alias("humidity"),
        outcome.alias("outcome"),
        utc_date("enqueued_time").alias("date_enqueued"),
        utc_hour("enqueued_time").alias("hour_enqueued"),
    )
    partitions = ["outcome", *sinks.CURATED_PARTITIONS]
    return [archive, sinks.partitioned_append(sorted_out, table_path, f"{checkpoint}/table", partition_by=partitions, **trigger)]


def monitor_buffers(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    n: int = CHART_POINTS,
    max_files_per_trigger: int | None = None,
    **trigger,
) -> StreamingQuery:
    """Per-device rolling chart buffers from the stream, one snapshot per changed device per batch."""
    pts = series_points(hub_stream(spark, source, max_files_per_trigger=max_files_per_trigger)).where(
        F.col("device_id").isNotNull() & F.col("point_time").isNotNull()
        & F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
    )
    return changelog_sink(rolling_buffers(partial_top_points(pts, n), n), out_path, checkpoint, **trigger)
