"""Streaming jobs run to completion over the message log, returning what they stored.

Each run takes fresh output and checkpoint folders under the session's shared
checkpoint folder, processes everything available (``availableNow``) and reads
its sink back, so a scheduled run and a test see the same thing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermohub.functions.envelope import device_id, message_id, utc_date, utc_hour
from thermohub.operators import model as clf
from thermohub.operators.messages import OFFLINE_LIMIT_SECONDS
from thermohub.operators.readings import OLDER_COLUMNS, curated_telemetry
from thermohub.sources import partitions, sinks, tables
from thermohub.sources.workspace import run_folder
from thermohub.streaming import handover, jobs, live_gate, live_scoring, silences
from thermohub.streaming.changelog import current_snapshots, current_state, read_changelog


CURATED = (
    "message_id int, date_enqueued date, hour_enqueued int, enqueued_time timestamp, device_id string, temperature double, humidity double"
)


def _source(data_dir: str) -> str:
    return tables.table_path(data_dir, "hub_messages")


def hub_to_curated_ingest(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "parquet",
    debug_view: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Stream the log into the curated table (or a named in-memory view in debug mode)."""
    work = work_dir or run_folder(spark, "curated-ingest")
    q = jobs.ingest_curated(spark, _source(data_dir), f"{work}/curated", f"{work}/_checkpoint", fmt=fmt, debug_view=debug_view)
    sinks.run_to_end(q)
    if debug_view:
        return spark.table(debug_view)
    return curated_table(spark, f"{work}/curated", fmt)


def curated_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The curated rows of a stored table, without the name of the batch that they came with."""
    columns = [field.split()[0] for field in CURATED.split(", ")]
    return spark.read.schema(CURATED).format(fmt).load(path).select(columns)


def curated_partition_backfill(
    spark: SparkSession,
    data_dir: str,
    from_date: str | None = None,
    to_date: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Rebuild the curated table's rows for arrival dates in [from_date, to_date] from the log.

    All other dates stay as they are, and a rerun gives the same table. The ingest must be stopped
    meanwhile and should have caught up with the log; it goes on from its checkpoint afterwards.
    Without a table path, the log is first ingested into a new table. Without dates, the log's first
    and last arrival dates are used.
    """
    hub = tables.hub_messages(spark, data_dir)
    if table_path is None:
        work = run_folder(spark, "backfill")
        table_path = f"{work}/curated"
        sinks.run_to_end(jobs.ingest_curated(spark, _source(data_dir), table_path, f"{work}/_checkpoint"))
    if from_date is None or to_date is None:
        first, last = hub.select(F.min(utc_date("enqueued_time")), F.max(utc_date("enqueued_time"))).first()
        from_date = from_date or str(first)
        to_date = to_date or str(last)
    start = F.lit(f"{from_date}T00:00:00Z").cast("timestamp")
    end = F.lit(f"{to_date}T00:00:00Z").cast("timestamp") + F.expr("INTERVAL 1 DAY")
    in_range = hub.where((F.col("enqueued_time") >= start) & (F.col("enqueued_time") < end))
    dates = F.col("date_enqueued").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date"))
    partitions.finish_interrupted(spark, table_path)
    rows = curated_telemetry(in_range).withColumn(partitions.BATCH, F.lit(None).cast("string"))
    scope = curated_table(spark, table_path).where(dates)
    partitions.replace(rows, table_path, sinks.CURATED_PARTITIONS, scope)
    return curated_table(spark, table_path).where(dates)


def curated_table_compaction(
    spark: SparkSession, table_path: str, target_bytes: int = partitions.TARGET_BYTES
) -> DataFrame:
    """Merge the small files that the ingest leaves in each hour of the curated table.

    Returns the rows of every hour and its files before and after. Rows stay as they are. The ingest
    must be stopped meanwhile; it goes on from its checkpoint afterwards.
    """
    return partitions.compact(spark, table_path, sinks.CURATED_PARTITIONS, target_bytes).select(
        "date_enqueued", F.col("hour_enqueued").cast("int").alias("hour_enqueued"), "n_rows", "n_files_before", "n_files_after"
    )


def curated_table_repair(spark: SparkSession, messages: DataFrame, table_path: str) -> DataFrame:
    """Find the hours in which the curated table differs from the messages, and rebuild only those.

    Hours are compared by a checksum first, so only the rows of those that differ are matched one by
    one. Returns how many rows each of these hours lacked and how many it had too many. A second run
    finds none. The ingest must have caught up with the messages and be stopped meanwhile; it goes on
    from its checkpoint afterwards.
    """
    partitions.finish_interrupted(spark, table_path)
    hour = list(sinks.CURATED_PARTITIONS)
    wanted, stored = curated_telemetry(messages), curated_table(spark, table_path)
    columns = wanted.columns

    def checksums(rows: DataFrame, name: str) -> DataFrame:
        # the hash of a row passes over nulls, so their places are hashed as well
        row = F.xxhash64(*columns, *[F.isnull(column) for column in columns])
        return rows.groupBy(*hour).agg(F.struct(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)"))).alias(name))

    both = checksums(wanted, "wanted").join(checksums(stored, "stored"), hour, "full")
    suspect = both.where(~F.col("wanted").eqNullSafe(F.col("stored"))).select(*hour)
    suspect = spark.createDataFrame(suspect.collect(), suspect.schema)  # at most one row per hour
    of_hour = (utc_date("enqueued_time") == F.col(hour[0])) & (utc_hour("enqueued_time") == F.col(hour[1]))
    wanted = curated_telemetry(messages.join(F.broadcast(suspect), of_hour, "left_semi"))
    stored = stored.join(F.broadcast(suspect), hour, "left_semi")
    surplus = (
        wanted.withColumn("n", F.lit(1)).unionByName(stored.withColumn("n", F.lit(-1)))
        .groupBy(*columns).agg(F.sum("n").alias("n")).where("n != 0")
    )
    found = surplus.groupBy(*hour).agg(
        F.sum(F.greatest("n", F.lit(0))).alias("n_missing"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("n_extra")
    )
    found = spark.createDataFrame(found.collect(), found.schema)  # as it was before the repair
    if not found.isEmpty():
        partitions.replace(wanted.withColumn(partitions.BATCH, F.lit(None).cast("string")), table_path, hour, scope=suspect)
    return found


def older_table_merge(spark: SparkSession, older_path: str, table_path: str) -> DataFrame:
    """Add to the curated table what only the table of the older ingest holds.

    These are the older rows from before the curated table's earliest message; they have no message
    id. A second merge finds none. Returns the merged table.
    """
    partitions.finish_interrupted(spark, table_path)
    older = spark.read.parquet(older_path).select(*[F.col(old).alias(new) for old, new in OLDER_COLUMNS.items()])
    added = older.withColumn("message_id", F.lit(None).cast("int"))
    current = None
    if sinks.path_exists(spark, table_path):
        current = spark.read.schema(f"{CURATED}, {partitions.BATCH} string").parquet(table_path)
        first = current.agg(F.min("enqueued_time")).first()[0]
        added = added if first is None else added.where(F.col("enqueued_time") < F.lit(first))
    added = added.withColumn(partitions.BATCH, F.lit("older table"))
    touched = added.select(*sinks.CURATED_PARTITIONS).distinct()
    if not touched.isEmpty():
        # the hour in which the curated table begins has rows of both
        both = added if current is None else added.unionByName(current.join(touched, list(sinks.CURATED_PARTITIONS), "left_semi"))
        partitions.replace(both, table_path, sinks.CURATED_PARTITIONS)
    return curated_table(spark, table_path)


def ingest_resume_after_stop(
    spark: SparkSession, landing_dir: str, work_dir: str | None = None, poll_seconds: float = 0.2, timeout_seconds: float = 600,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Stop the ingest after its first committed batch, restart it on the same checkpoint, run it again.

    ``landing_dir`` holds the log as two or more files; each micro-batch takes
    ``max_files_per_trigger`` of them. The final table must hold every message exactly once; the last
    start, with no new input, must add nothing (checked here).
    """
    work = work_dir or run_folder(spark, "ingest-resume")
    table, ckpt = f"{work}/curated", f"{work}/_checkpoint"
    first = jobs.ingest_curated(
        spark, landing_dir, table, ckpt, max_files_per_trigger=max_files_per_trigger, available_now=False, processing_time="0 seconds"
    )
    deadline = time.monotonic() + timeout_seconds
    while first.lastProgress is None or first.lastProgress.get("batchId", -1) < 0:
        if first.exception() is not None:
            raise first.exception()
        if time.monotonic() > deadline:
            first.stop()
            raise TimeoutError("ingest committed no batch in time")
        time.sleep(poll_seconds)
    first.stop()
    sinks.run_to_end(jobs.ingest_curated(spark, landing_dir, table, ckpt, max_files_per_trigger=max_files_per_trigger))
    before = curated_table(spark, table).count()
    last = sinks.run_to_end(jobs.ingest_curated(spark, landing_dir, table, ckpt, max_files_per_trigger=max_files_per_trigger))
    after = curated_table(spark, table).count()
    if after != before:
        raise RuntimeError(f"a restart with no new input wrote {after - before} rows")
    del last
    return curated_table(spark, table)


def scored_telemetry_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream scored gateway messages into their curated table."""
    work = work_dir or run_folder(spark, "scored-ingest")
    sinks.run_to_end(jobs.ingest_scored(spark, _source(data_dir), f"{work}/scored", f"{work}/_checkpoint"))
    cols = ["date_enqueued", "hour_enqueued", "enqueued_time", "device_id", "device_clock", "temperature",
            "humidity", "prediction", "probability"]
    return spark.read.parquet(f"{work}/scored").select(
        *[F.col(c).cast("int") if c == "hour_enqueued" else F.col(c) for c in cols]
    )


def raw_message_archive(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream every message to the Avro archive and read the archive back."""
    work = work_dir or run_folder(spark, "raw-archive")
    sinks.run_to_end(jobs.archive_raw(spark, _source(data_dir), f"{work}/archive", f"{work}/_checkpoint"))
    return sinks.read_avro_archive(spark, f"{work}/archive")


def raw_message_tail(spark: SparkSession, data_dir: str, view: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Decoded raw messages with partition and offset, from files or, if named, an in-memory view."""
    work = work_dir or run_folder(spark, "raw-tail")
    sinks.run_to_end(jobs.tail_raw(spark, _source(data_dir), f"{work}/rows", f"{work}/_checkpoint", view))
    return spark.table(view) if view else spark.read.parquet(f"{work}/rows")


def stream_start_position(
    spark: SparkSession,
    data_dir: str,
    position: str = "earliest",
    start_offsets: dict[int, int] | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Read the log as a stream from its beginning, its end or given per-partition offsets."""
    work = work_dir or run_folder(spark, "start-position")
    q = jobs.read_from_position(spark, _source(data_dir), f"{work}/rows", f"{work}/_checkpoint", position, start_offsets)
    sinks.run_to_end(q)
    return spark.read.schema(tables.ENVELOPE).parquet(f"{work}/rows")


def _changelog(spark: SparkSession, path: str) -> DataFrame:
    return read_changelog(spark, path)


def stream_message_count(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Final running counts per (partition, input_name)."""
    work = work_dir or run_folder(spark, "message-count")
    sinks.run_to_end(jobs.count_messages(spark, _source(data_dir), f"{work}/counts", f"{work}/_checkpoint"))
    return current_state(_changelog(spark, f"{work}/counts"), ["partition", "input_name"])


def stream_alert_counts(spark: SparkSession, data_dir: str, threshold: float = 30.0, work_dir: str | None = None) -> DataFrame:
    """Final over-threshold counts per device and hour."""
    work = work_dir or run_folder(spark, "alert-counts")
    sinks.run_to_end(jobs.count_alerts(spark, _source(data_dir), f"{work}/counts", f"{work}/_checkpoint", threshold))
    return current_state(_changelog(spark, f"{work}/counts"), ["device_id", "hour_start"])


def stream_device_last_seen(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Final first/last arrival and message totals per device."""
    work = work_dir or run_folder(spark, "last-seen")
    sinks.run_to_end(jobs.track_last_seen(spark, _source(data_dir), f"{work}/seen", f"{work}/_checkpoint"))
    return current_state(_changelog(spark, f"{work}/seen"), ["device_id"])


def stream_window_averages(
    spark: SparkSession, data_dir: str, window: str = "5 minutes", work_dir: str | None = None
) -> DataFrame:
    """Final tumbling-window averages per device."""
    work = work_dir or run_folder(spark, "window-averages")
    sinks.run_to_end(jobs.window_averages(spark, _source(data_dir), f"{work}/windows", f"{work}/_checkpoint", window))
    return spark.read.parquet(f"{work}/windows").select(
        "device_id", "window_start", "window_end", "n_readings", "avg_temperature", "avg_humidity"
    )


def stream_anomaly_feed(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5, work_dir: str | None = None
) -> DataFrame:
    """The feed of confident anomaly verdicts, read back from its output folder."""
    work = work_dir or run_folder(spark, "anomaly-feed")
    sinks.run_to_end(jobs.anomaly_feed(spark, _source(data_dir), f"{work}/feed", f"{work}/_checkpoint", min_probability))
    return spark.read.parquet(f"{work}/feed")


def stream_dedup_messages(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """One row per message identity: its first delivery by arrival order."""
    work = work_dir or run_folder(spark, "dedup")
    sinks.run_to_end(jobs.first_deliveries(spark, _source(data_dir), f"{work}/firsts", f"{work}/_checkpoint"))
    firsts = current_state(_changelog(spark, f"{work}/firsts"), ["k_kind", "k1", "k2"]).select("row.partition", "row.offset")
    log = tables.hub_messages(spark, data_dir).join(firsts, ["partition", "offset"], "left_semi")
    return log.select(
        device_id().alias("device_id"), message_id().alias("message_id"), "partition", "offset", "enqueued_time", "body"
    ).dropDuplicates(["partition", "offset"])


def edge_scoring_stream(spark: SparkSession, data_dir: str, name: str = clf.MODEL_NAME, work_dir: str | None = None) -> DataFrame:
    """Score readings addressed to the scorer with the newest model, as a stream; read the scored output back."""
    work = work_dir or run_folder(spark, "edge-scoring")
    model = clf.resolve_model(tables.model_registry(spark, data_dir), name)
    queries = jobs.score_stream(
        spark, _source(data_dir), model, f"{work}/messages", f"{work}/rejects", f"{work}/received", f"{work}/_checkpoint"
    )
    for q in queries:
        sinks.run_to_end(q)
    return spark.read.parquet(f"{work}/messages").select(
        "partition", "offset", "device_id", "timestamp", "temperature", "humidity", "prediction", "probability", "out_message_id"
    )


def monitor_last_points_stream(spark: SparkSession, data_dir: str, n: int = 10, work_dir: str | None = None) -> DataFrame:
    """Final per-device rolling buffers kept from the stream."""
    work = work_dir or run_folder(spark, "monitor")
    sinks.run_to_end(jobs.monitor_buffers(spark, _source(data_dir), f"{work}/buffers", f"{work}/_checkpoint", n))
    return current_snapshots(_changelog(spark, f"{work}/buffers"), ["device_id"]).select(
        "device_id", "rank", "partition", "offset", "enqueued_time", "point_time", "temperature", "humidity"
    )


def stream_offline_alerts(
    spark: SparkSession, data_dir: str, threshold_seconds: float = 600, work_dir: str | None = None
) -> DataFrame:
    """Alerts for silences longer than the threshold, those of devices that never returned included."""
    work = work_dir or run_folder(spark, "offline-alerts")
    sinks.run_to_end(silences.offline_alerts(spark, _source(data_dir), f"{work}/alerts", f"{work}/_checkpoint", threshold_seconds))
    return silences.standing_alerts(spark, f"{work}/alerts")


def live_telemetry_service(
    spark: SparkSession, data_dir: str, ttl_seconds: int = OFFLINE_LIMIT_SECONDS, work_dir: str | None = None
) -> DataFrame:
    """Archive, expire, reject and store the log's messages; returns each day's counts from what was written."""
    work = work_dir or run_folder(spark, "telemetry-service")
    for query in jobs.telemetry_service(
        spark, _source(data_dir), f"{work}/archive", f"{work}/messages", f"{work}/_checkpoint", ttl_seconds
    ):
        sinks.run_to_end(query)
    archived = sinks.read_avro_archive(spark, f"{work}/archive").select(
        utc_date("enqueued_time").alias("day"), F.lit("archived").alias("outcome")
    )
    others = spark.read.parquet(f"{work}/messages").select(F.col("date_enqueued").alias("day"), "outcome")
    return archived.unionByName(others).groupBy("day").agg(
        *[F.count_if(F.col("outcome") == name).alias(f"n_{name}") for name in ("archived", "expired", "rejected", "stored")]
    )


def archive_then_live_ingest(spark: SparkSession, archive: str, source: str, work_dir: str | None = None) -> DataFrame:
    """A new curated table from the raw archive and, after its end, from the log."""
    work = work_dir or run_folder(spark, "archive-then-live")
    table = f"{work}/curated"
    sinks.run_to_end(handover.archive_then_live(spark, archive, source, table, f"{work}/_checkpoint"))
    return spark.read.schema(f"origin string, {CURATED}").parquet(table).select("origin", *curated_table(spark, table).columns)


def live_model_upgrade(spark: SparkSession, source: str, registry: str, name: str = clf.MODEL_NAME, work_dir: str | None = None) -> DataFrame:
    """The log's readings, each scored with the newest model version of its arrival time."""
    work = work_dir or run_folder(spark, "model-upgrade")
    sinks.run_to_end(
        live_scoring.score_with_upgrades(spark, source, registry, f"{work}/scored", f"{work}/rejects", f"{work}/_checkpoint", name)
    )
    return spark.read.parquet(f"{work}/scored").drop(*live_scoring.BY_DATE, partitions.BATCH)


def live_start_stop_gate(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The samples that pass the gate after samples and commands have both been read as streams."""
    work = work_dir or run_folder(spark, "live-gate")
    logs = [tables.table_path(data_dir, name) for name in ("sensor_samples", "device_commands")]
    sinks.run_to_end(live_gate.gate_samples(spark, *logs, f"{work}/passing", f"{work}/arrived", f"{work}/_checkpoint"))
    passing = spark.read.schema(tables.SENSOR_SAMPLES).parquet(f"{work}/passing")
    return passing.select("sample_id", "device_id", "sampled_at", "temperature", "humidity")
