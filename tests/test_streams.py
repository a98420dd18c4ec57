"""Streaming jobs: a restart on the same checkpoint adds nothing; streams equal their batch forms."""

import tempfile

from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_root
from thermohub.plans import telemetry
from thermohub.sources import sinks, tables
from thermohub.streaming import jobs
from thermohub.streaming.changelog import current_state, read_changelog


def _src():
    return tables.table_path(str(data_root() / "sf0.01"), "hub_messages")


def test_message_count_restart_counts_nothing_twice(spark):
    work = tempfile.mkdtemp(prefix="count-")
    sinks.run_to_end(jobs.count_messages(spark, _src(), f"{work}/out", f"{work}/ck"))
    first = current_state(read_changelog(spark, f"{work}/out"), ["partition", "input_name"]).collect()
    sinks.run_to_end(jobs.count_messages(spark, _src(), f"{work}/out", f"{work}/ck"))
    second = current_state(read_changelog(spark, f"{work}/out"), ["partition", "input_name"]).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, second))
    assert sum(r.n_messages for r in first) == tables.hub_messages(spark, str(data_root() / "sf0.01")).count()


def test_archive_restart_adds_no_rows(spark):
    work = tempfile.mkdtemp(prefix="archive-")
    sinks.run_to_end(jobs.archive_raw(spark, _src(), f"{work}/a", f"{work}/ck"))
    n1 = sinks.read_avro_archive(spark, f"{work}/a").count()
    sinks.run_to_end(jobs.archive_raw(spark, _src(), f"{work}/a", f"{work}/ck"))
    assert sinks.read_avro_archive(spark, f"{work}/a").count() == n1


def test_alert_counts_stream_equals_batch(spark):
    data_dir = str(data_root() / "sf0.01")
    work = tempfile.mkdtemp(prefix="alerts-")
    sinks.run_to_end(jobs.count_alerts(spark, _src(), f"{work}/out", f"{work}/ck"))
    streamed = current_state(read_changelog(spark, f"{work}/out"), ["device_id", "hour_start"])
    from thermohub.operators.readings import readings
    from thermohub.functions.envelope import hour_start

    batch = (
        readings(tables.hub_messages(spark, data_dir)).where("temperature > 30")
        .groupBy("device_id", hour_start("enqueued_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n_alerts"), F.max("temperature").alias("max_temperature"))
    )
    assert_same(streamed.collect(), batch.select(*streamed.columns).collect(), streamed.columns, "alerts")


def test_monitor_buffers_equal_batch_last_n(spark):
    data_dir = str(data_root() / "sf0.01")
    from thermohub.plans import streams

    streamed = streams.monitor_last_points_stream(spark, data_dir)
    batch = telemetry.last_n_per_device(spark, data_dir)
    assert_same(streamed.collect(), batch.select(*streamed.columns).collect(), streamed.columns, "monitor")


def test_edge_scoring_stream_matches_batch_scoring(spark):
    import json

    from thermohub.functions.payload import is_reading, parse_fields, reading_fields
    from thermohub.functions.envelope import body_text, device_id
    from thermohub.functions.scoring import TELEMETRY_FEATURES, confidence, prediction
    from thermohub.operators import model as clf
    from thermohub.plans import streams

    data_dir = str(data_root() / "sf0.01")
    out = streams.edge_scoring_stream(spark, data_dir)
    model = clf.resolve_model(tables.model_registry(spark, data_dir), "temp_anomaly_clf")
    p = parse_fields(body_text(), reading_fields())
    batch = (
        tables.hub_messages(spark, data_dir).where(F.col("input_name") == "telemetryInput")
        .select("partition", "offset", device_id().alias("device_id"), p.alias("p"))
        .where(is_reading(F.col("p")))
        .select("partition", "offset", "device_id", F.col("p.temperature").alias("temperature"),
                F.col("p.humidity").alias("humidity"))
    )
    m = model.margin(TELEMETRY_FEATURES)
    batch = batch.select("*", prediction(m).alias("prediction"), confidence(m).alias("probability"))
    cols = ["partition", "offset", "device_id", "temperature", "humidity", "prediction", "probability"]
    assert_same(out.select(*cols).collect(), batch.select(*cols).collect(), cols, "edge scoring")
    ids = [r.out_message_id for r in out.select("out_message_id").collect()]
    assert len(ids) == len(set(ids))


def test_forwarded_bodies_parse_back(spark):
    import json

    from thermohub.operators import model as clf

    data_dir = str(data_root() / "sf0.01")
    work = tempfile.mkdtemp(prefix="scoring-")
    model = clf.resolve_model(tables.model_registry(spark, data_dir), "temp_anomaly_clf")
    for q in jobs.score_stream(spark, _src(), model, f"{work}/m", f"{work}/r", f"{work}/c", f"{work}/ck"):
        sinks.run_to_end(q)
    rows = spark.read.parquet(f"{work}/m").select("body", "temperature", "humidity", "prediction", "probability", "timestamp").collect()
    for r in rows[:500]:
        doc = json.loads(r.body)
        assert set(doc) == {"timestamp", "temperature", "humidity", "prediction", "probability"}
        assert doc["prediction"] == r.prediction and doc["timestamp"] == r.timestamp
        assert abs(doc["probability"] - r.probability) < 1e-12
    rejects = spark.read.parquet(f"{work}/r")
    assert rejects.where("reason is null").count() == 0


def _landing(spark, files=4):
    """The log rewritten as several files by row position, so copies of a message may land in different files."""
    landing = tempfile.mkdtemp(prefix="landing-") + "/log"
    hub = tables.hub_messages(spark, str(data_root() / "sf0.01"))
    tagged = hub.withColumn("_f", F.pmod(F.monotonically_increasing_id(), F.lit(files)))
    for i in range(files):
        tagged.where(F.col("_f") == i).drop("_f").coalesce(1).write.mode("append").parquet(landing)
    return landing


def test_stateful_jobs_across_many_batches_equal_batch(spark):
    from thermohub.functions.envelope import device_id, hour_start
    from thermohub.operators.readings import readings

    data_dir = str(data_root() / "sf0.01")
    landing = _landing(spark)
    work = tempfile.mkdtemp(prefix="multi-")
    q = jobs.count_alerts(spark, landing, f"{work}/alerts", f"{work}/ck1", max_files_per_trigger=1)
    sinks.run_to_end(q)
    assert len([p for p in q.recentProgress if p["numInputRows"] > 0]) >= 4
    streamed = current_state(read_changelog(spark, f"{work}/alerts"), ["device_id", "hour_start"])
    batch = (
        readings(tables.hub_messages(spark, data_dir)).where("temperature > 30")
        .groupBy("device_id", hour_start("enqueued_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n_alerts"), F.max("temperature").alias("max_temperature"))
    )
    assert_same(streamed.collect(), batch.select(*streamed.columns).collect(), streamed.columns, "alerts multi-batch")

    sinks.run_to_end(jobs.track_last_seen(spark, landing, f"{work}/seen", f"{work}/ck2", max_files_per_trigger=1))
    seen = current_state(read_changelog(spark, f"{work}/seen"), ["device_id"])
    hub = tables.hub_messages(spark, data_dir).select("partition", "offset", "enqueued_time", device_id().alias("device_id"))
    want = (
        hub.where("device_id is not null").distinct().groupBy("device_id")
        .agg(F.min("enqueued_time").alias("first_seen"), F.max("enqueued_time").alias("last_seen"), F.count(F.lit(1)).alias("n_messages"))
    )
    assert_same(seen.collect(), want.select(*seen.columns).collect(), seen.columns, "last seen multi-batch")

    from thermohub.streaming.changelog import current_snapshots

    sinks.run_to_end(jobs.monitor_buffers(spark, landing, f"{work}/buf", f"{work}/ck3", max_files_per_trigger=1))
    buffers = current_snapshots(read_changelog(spark, f"{work}/buf"), ["device_id"]).select(
        "device_id", "rank", "partition", "offset", "enqueued_time", "point_time", "temperature", "humidity"
    )
    last_n = telemetry.last_n_per_device(spark, data_dir)
    assert_same(buffers.collect(), last_n.select(*buffers.columns).collect(), buffers.columns, "buffers multi-batch")


def test_bounded_dedup_state_with_a_wide_horizon_loses_nothing(spark):
    from thermohub.functions.envelope import hour_start
    from thermohub.operators.readings import readings

    data_dir = str(data_root() / "sf0.01")
    landing = _landing(spark)
    work = tempfile.mkdtemp(prefix="horizon-")
    sinks.run_to_end(jobs.count_alerts(spark, landing, f"{work}/a", f"{work}/ck", dedup_horizon="40 days",
                                       max_files_per_trigger=1))
    streamed = current_state(read_changelog(spark, f"{work}/a"), ["device_id", "hour_start"])
    batch = (
        readings(tables.hub_messages(spark, data_dir)).where("temperature > 30")
        .groupBy("device_id", hour_start("enqueued_time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n_alerts"), F.max("temperature").alias("max_temperature"))
    )
    assert_same(streamed.collect(), batch.select(*streamed.columns).collect(), streamed.columns, "bounded dedup")


def test_archive_runs_beside_the_ingest_on_one_source(spark):
    work = tempfile.mkdtemp(prefix="beside-")
    ingest = jobs.ingest_curated(spark, _src(), f"{work}/curated", f"{work}/ck-ingest")
    archive = jobs.archive_raw(spark, _src(), f"{work}/archive", f"{work}/ck-archive")
    sinks.run_to_end(ingest)
    sinks.run_to_end(archive)
    n = tables.hub_messages(spark, str(data_root() / "sf0.01")).count()
    assert spark.read.parquet(f"{work}/curated").count() == n
    assert sinks.read_avro_archive(spark, f"{work}/archive").count() == n


def test_routing_on_the_stream_equals_the_table(spark):
    from thermohub.operators.routing import edge_message_routing
    from thermohub.sources.hub import hub_stream

    data_dir = str(data_root() / "sf0.01")
    routes = tables.message_routes(spark, data_dir)
    work = tempfile.mkdtemp(prefix="routing-")
    stream = edge_message_routing(hub_stream(spark, _src()), routes)
    q = (
        stream.writeStream.format("parquet").option("checkpointLocation", f"{work}/ck")
        .trigger(availableNow=True).start(f"{work}/out")
    )
    sinks.run_to_end(q)
    streamed = spark.read.parquet(f"{work}/out")
    batch = edge_message_routing(tables.hub_messages(spark, data_dir), routes)
    assert_same(streamed.collect(), batch.select(*streamed.columns).collect(), streamed.columns, "routing stream")


def test_window_averages_restart_adds_no_window(spark):
    work = tempfile.mkdtemp(prefix="windows-")
    sinks.run_to_end(jobs.window_averages(spark, _src(), f"{work}/w", f"{work}/ck"))
    first = sorted(map(repr, spark.read.parquet(f"{work}/w").collect()))
    sinks.run_to_end(jobs.window_averages(spark, _src(), f"{work}/w", f"{work}/ck"))
    assert sorted(map(repr, spark.read.parquet(f"{work}/w").collect())) == first


def test_chart_buffers_resume_after_restart_with_new_files(spark):
    from thermohub.streaming.changelog import current_snapshots

    data_dir = str(data_root() / "sf0.01")
    landing = tempfile.mkdtemp(prefix="arrive-") + "/log"
    tagged = tables.hub_messages(spark, data_dir).withColumn("_f", F.pmod(F.monotonically_increasing_id(), F.lit(2)))
    work = tempfile.mkdtemp(prefix="resume-buffers-")
    tagged.where("_f = 0").drop("_f").write.parquet(landing)
    sinks.run_to_end(jobs.monitor_buffers(spark, landing, f"{work}/buf", f"{work}/ck"))
    tagged.where("_f = 1").drop("_f").write.mode("append").parquet(landing)
    sinks.run_to_end(jobs.monitor_buffers(spark, landing, f"{work}/buf", f"{work}/ck"))
    buffers = current_snapshots(read_changelog(spark, f"{work}/buf"), ["device_id"]).select(
        "device_id", "rank", "partition", "offset", "enqueued_time", "point_time", "temperature", "humidity"
    )
    want = telemetry.last_n_per_device(spark, data_dir)
    assert_same(buffers.collect(), want.select(*buffers.columns).collect(), buffers.columns, "resumed buffers")


def test_scored_ingest_and_anomaly_feed_restart_add_nothing(spark):
    work = tempfile.mkdtemp(prefix="file-sinks-")
    for _ in range(2):
        sinks.run_to_end(jobs.ingest_scored(spark, _src(), f"{work}/scored", f"{work}/ck1"))
        sinks.run_to_end(jobs.anomaly_feed(spark, _src(), f"{work}/feed", f"{work}/ck2"))
    scored = spark.read.parquet(f"{work}/scored")
    feed = spark.read.parquet(f"{work}/feed")
    from thermohub.operators.readings import scored_telemetry

    assert scored.count() == scored_telemetry(tables.hub_messages(spark, str(data_root() / "sf0.01"))).count()
    assert feed.count() == feed.select("partition", "offset").distinct().count() > 0


def test_edge_scoring_restart_forwards_nothing_twice(spark):
    from thermohub.operators import model as clf

    data_dir = str(data_root() / "sf0.01")
    model = clf.resolve_model(tables.model_registry(spark, data_dir), "temp_anomaly_clf")
    work = tempfile.mkdtemp(prefix="scoring-restart-")
    counts = []
    for _ in range(2):
        for q in jobs.score_stream(spark, _src(), model, f"{work}/m", f"{work}/r", f"{work}/c", f"{work}/ck"):
            sinks.run_to_end(q)
        counts.append((spark.read.parquet(f"{work}/m").count(), spark.read.parquet(f"{work}/r").count()))
    assert counts[0] == counts[1]
    received = current_state(read_changelog(spark, f"{work}/c"), ["input_name"]).first()
    n_input = tables.hub_messages(spark, data_dir).where("input_name = 'telemetryInput'").count()
    assert received.n_received == n_input == sum(counts[0])


def test_curated_table_format_is_a_parameter(spark):
    from thermohub.plans import streams

    data_dir = str(data_root() / "sf0.001")
    parquet = streams.hub_to_curated_ingest(spark, data_dir)
    orc = streams.hub_to_curated_ingest(spark, data_dir, fmt="orc")
    assert sorted(map(repr, orc.collect())) == sorted(map(repr, parquet.collect()))
